"""Calendar quarter utilities.

Internally, a quarter is encoded as an integer *period*: ``year * 4 + quarter - 1``. The same quarter of the
prior year is then ``period - 4``, as range frames and feature windows require.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that identify the quarter in a quarterly table.
QUARTER_COLUMNS = ("ledger_year", "ledger_quarter")

_WIDE_COLUMN_PATTERN = re.compile(
    r"(?P<feature>.+)_year_(?P<year_offset>\d+)_[qQ](?P<quarter>[1-4])"
)


class Quarter(NamedTuple):
    """A calendar quarter; ``number`` ranges from 1 to 4."""

    year: int
    number: int

    @classmethod
    def of_period(cls, period: int) -> "Quarter":
        return cls(period // 4, period % 4 + 1)

    @property
    def period(self) -> int:
        return self.year * 4 + self.number - 1

    def earlier(self, quarters: int) -> "Quarter":
        return self.of_period(self.period - quarters)

    def __str__(self) -> str:
        return f"{self.year}Q{self.number}"


class WideColumn(NamedTuple):
    """A wide-format column holding one feature for one quarter, such as ``renewal_revenue_year_1_q3``."""

    feature: str
    year_offset: int
    quarter: int

    @classmethod
    def parse(cls, name: str) -> "WideColumn | None":
        """Parse a column name. Return None if it has no period suffix, as with key columns."""
        match = _WIDE_COLUMN_PATTERN.fullmatch(name)
        return match and cls(
            match["feature"], int(match["year_offset"]), int(match["quarter"])
        )

    @property
    def name(self) -> str:
        return f"{self.feature}_year_{self.year_offset}_q{self.quarter}"


def quarter_of(month: Column) -> Column:
    """Return the quarter (1 to 4) for a month number."""
    return ((month + 2) / 3).cast("int")


def year_of_period(period: Column) -> Column:
    return (period / 4).cast("int")


def quarter_of_period(period: Column) -> Column:
    return period % 4 + 1


def with_quarter(df: DataFrame) -> DataFrame:
    """Derive ``ledger_quarter`` from ``ledger_month``. Quarterly data, which has no month, is returned unchanged."""
    if "ledger_month" not in df.columns:
        return df
    return df.withColumn("ledger_quarter", quarter_of(F.col("ledger_month")))


def row_period() -> Column:
    """Compute a row's period from its ``QUARTER_COLUMNS``."""
    return F.expr("ledger_year * 4 + ledger_quarter - 1")


def booked_by(as_of: Quarter) -> Column:
    """Return whether a line was booked in or before ``as_of``. Uses plain comparisons for predicate pushdown."""
    year = F.col("ledger_year")
    return (year < as_of.year) | (
        (year == as_of.year) & (F.col("ledger_month") <= as_of.number * 3)
    )


def forecast_calendar(as_of: Quarter) -> list[Column]:
    """Derive ``forecast_year`` and ``forecast_quarter`` from ``horizon``, where 0 is the quarter after ``as_of``."""
    period = F.col("horizon") + (as_of.period + 1)
    return [
        year_of_period(period).alias("forecast_year"),
        F.concat(F.lit("Q"), quarter_of_period(period).cast("string")).alias(
            "forecast_quarter"
        ),
    ]
