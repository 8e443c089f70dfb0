"""Determine which quarters are closed.

A quarter is complete once each of its three months has a line. The latest complete one is the *as-of*
quarter, and it and all earlier ones are closed. Only closed quarters feed models and revenue reports.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.config import HISTORY_YEARS
from ledgercast.functions.ledger import is_csr, line_totals
from ledgercast.functions.numeric import total
from ledgercast.functions.periods import Quarter

# Sentinel that precedes every booking, so filters return no rows for a ledger without a complete quarter.
NOTHING_CLOSED = Quarter(0, 1)


@dataclass(frozen=True)
class LedgerCalendar:
    """The distinct (year, month) pairs in a ledger: at most twelve per year, regardless of ledger size.

    Collecting them up front lets downstream queries filter on literals, which prunes entire yearly sources.
    """

    months: frozenset[tuple[int, int]]

    @classmethod
    def of(cls, lines: DataFrame) -> "LedgerCalendar":
        return cls(
            frozenset(
                map(
                    tuple,
                    lines.select("ledger_year", "ledger_month").distinct().collect(),
                )
            )
        )

    @property
    def years(self) -> list[int]:
        return sorted({year for year, _ in self.months})

    @property
    def quarters(self) -> list[Quarter]:
        """The quarters with at least one line."""
        return sorted({Quarter(year, (month + 2) // 3) for year, month in self.months})

    @property
    def latest_year(self) -> int:
        return max(self.months, default=(0, 0))[0]

    @property
    def latest_month(self) -> int:
        """The last month with data in the latest year."""
        return max(self.months, default=(0, 0))[1]

    @property
    def as_of(self) -> Quarter:
        """The latest complete quarter, or ``NOTHING_CLOSED``."""
        month_counts = Counter(
            Quarter(year, (month + 2) // 3) for year, month in self.months
        )
        return max(
            (quarter for quarter, count in month_counts.items() if count == 3),
            default=NOTHING_CLOSED,
        )

    @property
    def closed_years(self) -> list[int]:
        """The years that have lines in closed quarters."""
        as_of = self.as_of
        return [year for year in self.years if year <= as_of.year]

    @property
    def closed_quarters(self) -> list[Quarter]:
        """All closed quarters in ``closed_years``, latest year first."""
        as_of = self.as_of
        return [
            quarter
            for quarter in quarters_of(self.closed_years[::-1])
            if quarter <= as_of
        ]


def quarters_of(years: list[int] | range) -> list[Quarter]:
    return [Quarter(year, number) for year in years for number in (1, 2, 3, 4)]


def history_quarters(base_year: int) -> list[Quarter]:
    """Return all quarters in the ``HISTORY_YEARS`` years ending with ``base_year``, latest year first."""
    return quarters_of(range(base_year, base_year - HISTORY_YEARS, -1))


def monthly_totals(
    lines: DataFrame, by: Sequence[str] = ("fcs_department_cd",)
) -> DataFrame:
    """Aggregate line count, net and CSR revenue by month and department, for calendars and control totals."""
    by_month = lines.groupBy("ledger_year", "ledger_month", *by)
    return by_month.agg(
        *line_totals(), total("net_revenue", is_csr()).alias("csr_revenue")
    )


def closing_status(lines: DataFrame) -> DataFrame:
    """Return the latest year and latest closed quarter for the whole ledger and for each department."""
    level = F.when(F.grouping("fcs_department_cd") == 1, "ledger").otherwise(
        "department"
    )
    yearly_masks = lines.groupingSets(
        [["ledger_year"], ["ledger_year", "fcs_department_cd"]],
        "ledger_year",
        "fcs_department_cd",
    ).agg(
        level.alias("level_name"),
        F.expr("bit_or(shiftleft(1, ledger_month - 1)) AS month_bits"),
    )

    def quarter_if_complete(quarter: int) -> Column:
        mask = 0b111 << 3 * (quarter - 1)
        return F.when(F.col("month_bits").bitwiseAND(mask) == mask, quarter)

    last_full_quarter = F.greatest(*map(quarter_if_complete, (1, 2, 3, 4)))
    closed_year = F.when(last_full_quarter.isNotNull(), F.col("ledger_year"))
    return yearly_masks.groupBy("level_name", "fcs_department_cd").agg(
        F.max("ledger_year").alias("latest_year"),
        F.coalesce(F.max_by(last_full_quarter, "ledger_year"), F.lit(0)).alias(
            "latest_full_quarter"
        ),
        F.max(closed_year).alias("closed_year"),
        F.max_by(last_full_quarter, closed_year).alias("closed_quarter"),
    )
