"""Feature matrices for the forecast and renewal models.

Both use the same panel of 30 features per client, product and quarter. The forecast matrix computes it
per sales zone, and the renewal matrix separately for recurring and non-recurring business.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.config import PRODUCT_CSR_COLUMNS
from ledgercast.features.breadth import (
    BREADTH_FEATURES,
    add_book_shares,
    client_holdings,
)
from ledgercast.features.catalogue import build_billing_volume_features, revenue_mix
from ledgercast.features.definitions import (
    CLIENT_PRODUCT,
    Feature,
    aggregate_quarterly_features,
)
from ledgercast.features.trends import (
    QUARTER_GROWTH,
    RENEWAL_RATIO,
    YEAR_GROWTH,
    add_client_trends,
    add_product_trends,
)
from ledgercast.functions.ledger import is_csr, model_segment, product_bucket
from ledgercast.functions.numeric import round_half_even, total
from ledgercast.functions.periods import (
    QUARTER_COLUMNS,
    Quarter,
    booked_by,
    with_quarter,
)
from ledgercast.operators.cleaning import CLIENT_BOOK_KEYS
from ledgercast.operators.closing import LedgerCalendar
from ledgercast.operators.frames import select_matching
from ledgercast.operators.grouping import group_modes
from ledgercast.operators.joins import join_within_clients
from ledgercast.operators.lookups import COMPANY_ATTRIBUTES
from ledgercast.operators.planning import HOLDING_KEYS
from ledgercast.operators.reshaping import to_wide
from ledgercast.schemas import TOTAL_TYPE

# The grain of a forecast. A holding splits into multiple entities if its client changes industry or segment.
ENTITY_KEYS = (*HOLDING_KEYS, *COMPANY_ATTRIBUTES)

_TRENDS = (RENEWAL_RATIO, QUARTER_GROWTH, YEAR_GROWTH)

_SUMMARY_KEYS = (
    *HOLDING_KEYS,
    "company_number",
    "product_subgroup_nm",
    "production_code",
    "non_recurring_flag",
)


def summarize_bookings(consolidated: DataFrame, as_of: Quarter) -> DataFrame:
    """Aggregate closed CSR bookings by quarter and ``_SUMMARY_KEYS`` into the source table for both matrices.

    Each row can be treated as a ledger line, with the total ``net_revenue`` and minimum ``load_order`` of its
    group. It also includes the ``bookings`` count, revenue mix and billing volumes.
    """
    base_measures = [
        Feature("net_revenue", F.col("net_revenue")),
        Feature("load_order", F.col("load_order"), F.min),
        Feature("bookings", F.lit(1), F.count),
    ]
    closed_bookings = consolidated.filter(is_csr() & booked_by(as_of))
    return aggregate_quarterly_features(
        closed_bookings,
        [*revenue_mix(), *build_billing_volume_features(), *base_measures],
        _SUMMARY_KEYS,
    )


def build_feature_panel(
    summary: DataFrame,
    within: Sequence[str],
    client_attributes: DataFrame | None = None,
) -> DataFrame:
    """Compute the 30 features per client, product and quarter, separately for each ``within`` group.

    ``client_attributes`` provides extra columns per client and quarter. Client-level steps run first, so a summary
    bucketed by client is not shuffled until the company and product joins.
    """
    keys = (*within, *CLIENT_PRODUCT, *QUARTER_COLUMNS)
    sums = {feature.name: total(feature.name) for feature in revenue_mix()}
    sums |= {
        feature.name: F.sum(feature.name) for feature in build_billing_volume_features()
    }
    panel = summary.groupBy(*keys).agg(
        *(column.alias(name) for name, column in sums.items()),
        total("net_revenue").alias("csr_revenue")
    )
    panel = add_client_trends(panel, _TRENDS, within)
    join_keys = (*within, *QUARTER_COLUMNS)
    for client_df in filter(
        None, (client_holdings(summary, within), client_attributes)
    ):
        panel = join_within_clients(panel, client_df, join_keys)
    attribute_columns = (
        get_feature_names(client_attributes, keys) if client_attributes else ()
    )
    return (
        panel.transform(add_book_shares, summary, within)
        .transform(add_product_trends, summary, _TRENDS, within)
        .fillna(0, BREADTH_FEATURES)
        .select(
            *keys,
            *attribute_columns,
            *sums,
            *BREADTH_FEATURES,
            *(name for trend in _TRENDS for name in trend.columns)
        )
    )


def can_vary(feature: str, quarter: Quarter, known: Collection[Quarter]) -> bool:
    """Return whether a feature can be non-zero in a quarter. Trend features require their base quarter in ``known``."""
    return all(
        trend.base(quarter) in known for trend in _TRENDS if feature in trend.columns
    )


def compute_client_attributes(summary: DataFrame) -> DataFrame:
    """Return each client's most frequent industry and segment per zone and quarter, weighted by booking count."""
    attributes = group_modes(
        summary,
        ["client_number", "sales_zone", *QUARTER_COLUMNS],
        COMPANY_ATTRIBUTES,
        weight="bookings",
    )
    return attributes.withColumn("market_segment", model_segment())


def join_client_attributes(holdings: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join client industry and segment to quarterly holdings to complete the entity key."""
    joined = holdings.join(
        compute_client_attributes(summary),
        ["sales_zone", "client_number", *QUARTER_COLUMNS],
        "left",
    )
    return joined.select(
        *HOLDING_KEYS,
        *QUARTER_COLUMNS,
        *COMPANY_ATTRIBUTES,
        *get_feature_names(holdings, HOLDING_KEYS)
    )


def forecast_matrix(summary: DataFrame) -> DataFrame:
    """Build the forecast feature matrix, with one row per entity and quarter in the booking summary."""
    return build_feature_panel(
        summary, ["sales_zone"], compute_client_attributes(summary)
    )


def renewal_matrix(summary: DataFrame) -> DataFrame:
    """Build the renewal feature matrix, with one row per client, recurring flag and quarter in the booking summary.

    All features, including ratios, are summed over the client's product buckets, so they also reflect how many
    buckets the client holds. CSR revenue has one column per bucket, since labels and sizes are derived from it.
    """
    accounts = summary.withColumns(
        {"product_line_nm": product_bucket(), "recurring": ~F.col("non_recurring_flag")}
    )
    panel = build_feature_panel(accounts, ["recurring"])
    dtypes = dict(panel.dtypes)

    def sum_feature(name: str) -> Column:
        if dtypes[name] == TOTAL_TYPE:
            return total(name)
        needs_rounding = dtypes[name] == "double" and name != "client_nr_percentage"
        return round_half_even(F.sum(name)) if needs_rounding else F.sum(name)

    features = get_feature_names(panel, ["recurring", *CLIENT_PRODUCT])
    csr_revenue = F.expr(
        "renewal_revenue + new_business_revenue + expanded_services_revenue"
    )
    return panel.groupBy(*CLIENT_BOOK_KEYS, *QUARTER_COLUMNS).agg(
        *(sum_feature(name).alias(name) for name in features),
        *_totals_by_product(csr_revenue)
    )


def build_product_csr_panel(account_lines: DataFrame, as_of: Quarter) -> DataFrame:
    """Compute only the renewal matrix's CSR revenue per product bucket, directly from ledger lines."""
    closed_lines = with_quarter(account_lines.filter(is_csr() & booked_by(as_of)))
    return closed_lines.groupBy(*CLIENT_BOOK_KEYS, *QUARTER_COLUMNS).agg(
        *_totals_by_product(F.col("net_revenue"))
    )


def pivot_feature_matrix(
    matrix: DataFrame, keys: Sequence[str], calendar: LedgerCalendar
) -> DataFrame:
    """Pivot a matrix to wide format, with one row per key and one column per feature and closed quarter."""
    return to_wide(
        matrix,
        keys,
        get_feature_names(matrix, keys),
        calendar.closed_quarters,
        calendar.as_of.year,
    )


def pivot_product_csr(matrix: DataFrame, calendar: LedgerCalendar) -> DataFrame:
    """Pivot only the renewal matrix's CSR revenue per product bucket to wide format."""
    return pivot_feature_matrix(
        select_matching(matrix, "_csr_revenue$", (*CLIENT_BOOK_KEYS, *QUARTER_COLUMNS)),
        CLIENT_BOOK_KEYS,
        calendar,
    )


def get_feature_names(panel: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return a quarterly table's column names, excluding the key and quarter columns."""
    return [name for name in panel.columns if name not in (*keys, *QUARTER_COLUMNS)]


def _totals_by_product(amount: Column) -> list[Column]:
    product = F.col("product_line_nm")
    return [
        total(amount, product == bucket).alias(name)
        for bucket, name in PRODUCT_CSR_COLUMNS.items()
    ]
