"""Column expressions for codes and labels."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any Unicode whitespace, such as tabs and non-breaking spaces. Spark's trim only removes ASCII spaces.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def normalize_code(code: Column) -> Column:
    """Lowercase a code and strip leading and trailing Unicode whitespace."""
    return F.lower(
        F.regexp_extract(
            code, rf"(?s)\A{_WHITESPACE_PATTERN}*+(.*[^{_WHITESPACE_PATTERN}])?", 1
        )
    )


def matches_code(code: Column, *normalized_codes: str) -> Column:
    """Return whether a code normalizes to any given ASCII value. One regex match is cheaper than normalizing."""
    alternatives = "|".join(map(re.escape, normalized_codes))
    return code.rlike(
        rf"(?i)\A{_WHITESPACE_PATTERN}*+(?:{alternatives}){_WHITESPACE_PATTERN}*+\z"
    )


def strip_token(text: Column, token: str) -> Column:
    """Remove all occurrences of ``token`` from the text."""
    return F.replace(text, F.lit(token), F.lit(""))


def add_prefix(value: Column, prefix: str) -> Column:
    """Cast a value to string and prepend ``prefix``, preserving nulls."""
    return F.concat(F.lit(prefix), value.cast("string"))


def relabel_except(
    label: Column, allowed_labels: Sequence[str], default: str
) -> Column:
    """Replace nulls and labels outside ``allowed_labels`` with ``default``."""
    return F.when(label.isin(*allowed_labels), label).otherwise(default)


def coalesce_false(condition: Column) -> Column:
    """Treat a null condition as false, so filtering on its negation keeps rows with nulls."""
    return condition.eqNullSafe(True)
