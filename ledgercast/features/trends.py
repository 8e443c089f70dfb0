"""Period-over-period trend features at the client, product and client-product levels.

Window functions run over quarterly totals, never ledger lines, so each window partition has at most one row per
product and quarter. Frames use period ranges rather than row offsets, so inactive quarters count as gaps.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.features.definitions import CLIENT, CLIENT_PRODUCT, PRODUCT
from ledgercast.functions.ledger import revenue_totals
from ledgercast.functions.numeric import (
    clamp_or_zero,
    round_half_even,
    round_to_whole_units,
)
from ledgercast.functions.periods import (
    QUARTER_COLUMNS,
    Quarter,
    row_period,
    with_quarter,
)
from ledgercast.operators.joins import join_null_safe

RATIO_BOUND = 20.0
GROWTH_BOUND = 200.0
LEVELS = ("client", "product", "client_product")


@dataclass(frozen=True)
class TrendGroup:
    """The window partition keys and quarterly total columns used to compute trends at one level."""

    keys: Sequence[str]
    revenue: str = "csr_revenue"
    renewal: str = "renewal_revenue"

    def earlier(self, value: Column | str, lag_quarters: int) -> Column:
        """Return the group's value exactly ``lag_quarters`` quarters earlier, or null if that quarter has no rows."""
        window = Window.partitionBy(*self.keys).orderBy("period")
        return F.max(value).over(window.rangeBetween(-lag_quarters, -lag_quarters))

    def history(self) -> dict[str, Column]:
        """Return the group's revenue in whole units for the current quarter and at lags of one and four quarters.

        Formulas reference these as columns because Spark recomputes a window expression each time it is repeated.
        """
        rounded_revenue = round_to_whole_units(F.col(self.revenue))
        return {
            "units_now": rounded_revenue,
            "units_quarter_ago": self.earlier(rounded_revenue, 1),
            "units_year_ago": self.earlier(rounded_revenue, 4),
        }


@dataclass(frozen=True)
class Trend:
    """A trend formula applied at all three levels. ``{}`` in the name is a placeholder for the level.

    ``base`` returns the latest quarter that a given quarter can be compared with, or None if there is none.
    """

    name: str
    formula: Callable[[TrendGroup], Column]
    base: Callable[[Quarter], Quarter | None] = lambda quarter: quarter.earlier(4)

    @property
    def columns(self) -> list[str]:
        return [self.name.format(level) for level in LEVELS]


def growth_rate(current: Column, base: Column) -> Column:
    """Return clamped percentage growth. Divides by the absolute base, so recovery from a loss counts as growth."""
    return clamp_or_zero(
        round_half_even(F.try_divide(current - base, F.abs(base)) * 100), GROWTH_BOUND
    )


def _renewal_ratio(group: TrendGroup) -> Column:
    ratio = F.try_divide(round_to_whole_units(F.col(group.renewal)), "units_year_ago")
    return clamp_or_zero(round_half_even(ratio), RATIO_BOUND)


def _quarter_growth(group: TrendGroup, across_years: bool = False) -> Column:
    base = F.col("units_quarter_ago")
    return growth_rate(
        F.col("units_now"),
        base if across_years else F.when(F.col("ledger_quarter") > 1, base),
    )


def _year_growth(group: TrendGroup) -> Column:
    return growth_rate(F.col("units_now"), F.col("units_year_ago"))


def _growth_since_last_active_year(group: TrendGroup) -> Column:
    same_quarter_window = Window.partitionBy(*group.keys, "ledger_quarter").orderBy(
        "ledger_year"
    )
    base = F.last(group.revenue).over(
        same_quarter_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        F.try_divide((F.col(group.revenue) - base).cast("double"), base.cast("double"))
        * 100
    )


RENEWAL_RATIO = Trend("renewal_revenue_ratio_{}", _renewal_ratio)
QUARTER_GROWTH = Trend(
    "qq_growth_rate_{}",
    _quarter_growth,
    lambda quarter: quarter.earlier(1) if quarter.number > 1 else None,
)
QUARTER_GROWTH_ACROSS_YEARS = Trend(
    "qq_growth_rate_{}",
    partial(_quarter_growth, across_years=True),
    lambda quarter: quarter.earlier(1),
)
YEAR_GROWTH = Trend("yy_growth_rate_{}", _year_growth)
GROWTH_SINCE_LAST_ACTIVE_YEAR = Trend("{}_growth", _growth_since_last_active_year)


def add_client_trends(
    panel: DataFrame, trends: Sequence[Trend], within: Sequence[str] = ()
) -> DataFrame:
    """Add client and client-product trends to a ``panel`` of ``revenue_totals`` per client, product and quarter.

    Both levels share one shuffle, or need none if the panel is already partitioned by client. Client is the leading
    window key, so the output is sorted by client and a downstream sort-merge join on it needs no extra sort.
    """
    client_group = TrendGroup((*CLIENT, *within), "client_revenue", "client_renewal")
    client_totals = {
        client_group.revenue: "csr_revenue",
        client_group.renewal: "renewal_revenue",
    }
    same_period_window = (
        Window.partitionBy(*client_group.keys).orderBy("period").rangeBetween(0, 0)
    )
    return (
        panel.withColumn("period", row_period())
        .withColumns(
            {
                name: F.sum(source).over(same_period_window)
                for name, source in client_totals.items()
            }
        )
        .transform(_add_level_trends, trends, "client", client_group)
        .transform(
            _add_level_trends,
            trends,
            "client_product",
            TrendGroup((*CLIENT, *within, *PRODUCT)),
        )
        .drop("period", *client_totals)
    )


def add_product_trends(
    panel: DataFrame,
    lines: DataFrame,
    trends: Sequence[Trend],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute product-level trends from ``lines`` as a separate small table and join it to ``panel``."""
    product_group = TrendGroup((*within, *PRODUCT))
    product_trends = (
        _aggregate_quarterly_revenue(lines, product_group.keys)
        .withColumn("period", row_period())
        .transform(_add_level_trends, trends, "product", product_group)
        .drop("period", product_group.revenue, product_group.renewal)
    )
    return join_null_safe(
        panel, product_trends, [*product_group.keys, *QUARTER_COLUMNS]
    )


def compute_trend_features(lines: DataFrame, trends: Sequence[Trend]) -> DataFrame:
    """Compute only the trend features, for each client, product and quarter present in ``lines``."""
    panel = add_client_trends(
        _aggregate_quarterly_revenue(lines, CLIENT_PRODUCT), trends
    )
    trend_columns = (name for trend in trends for name in trend.columns)
    return add_product_trends(panel, lines, trends).select(
        *CLIENT_PRODUCT, *QUARTER_COLUMNS, *trend_columns
    )


def _add_level_trends(
    rows: DataFrame, trends: Sequence[Trend], level: str, group: TrendGroup
) -> DataFrame:
    history_columns = group.history()
    trend_columns = {trend.name.format(level): trend.formula(group) for trend in trends}
    return (
        rows.withColumns(history_columns)
        .withColumns(trend_columns)
        .drop(*history_columns)
    )


def _aggregate_quarterly_revenue(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_quarter(lines).groupBy(*keys, *QUARTER_COLUMNS).agg(*revenue_totals())
