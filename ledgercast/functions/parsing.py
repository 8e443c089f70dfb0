"""Strict parsers for string columns. Malformed values become null instead of failing the job.

A plain cast is too lenient for control totals: it accepts padding, exponents, 'NaN' and 'yes'.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^(-?[0-9]+)(?:\.[0-9]+)?\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?"


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse a string column as ``sql_type``.

    Numbers are ASCII digits with an optional minus sign and fractional part; integers truncate and decimals
    round half up. Dates must be valid and formatted as yyyy-MM-dd, and timestamps may add a time of day.
    Booleans are true for 'true' (case-insensitive) and false for anything else, including null.
    """
    if sql_type == "boolean":
        return text.rlike(r"(?i)^true\z").eqNullSafe(True)
    if sql_type in ("int", "bigint"):
        return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast(sql_type)
    if sql_type == "double" or sql_type.startswith("decimal"):
        pattern = _NUMBER_PATTERN
    elif sql_type == "date":
        pattern = rf"{_DATE_PATTERN}\z"
    elif sql_type == "timestamp_ntz":
        pattern = rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"
    else:
        raise ValueError(f"cannot parse text as {sql_type}")
    return F.when(text.rlike(pattern), text.try_cast(sql_type))
