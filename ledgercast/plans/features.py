"""Queries for individual feature families, the forecast and renewal matrices, and planner overrides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.book import Book
from ledgercast.config import PRODUCT_CSR_COLUMNS
from ledgercast.features import catalogue, matrices, trends
from ledgercast.features.breadth import client_breadth
from ledgercast.features.definitions import (
    CLIENT,
    CLIENT_PRODUCT,
    OVERALL,
    PRODUCT,
    Feature,
    aggregate_features_by_level,
    last_value,
    aggregate_quarterly_features,
)
from ledgercast.functions.ledger import is_renewal
from ledgercast.functions.numeric import total
from ledgercast.functions.periods import QUARTER_COLUMNS, booked_by
from ledgercast.operators import planning
from ledgercast.operators.cleaning import (
    CLIENT_BOOK_KEYS,
    filter_csr_lines,
    fill_missing_clients,
)
from ledgercast.operators.clients import attach_group_totals
from ledgercast.operators.closing import history_quarters
from ledgercast.operators.reshaping import to_wide
from ledgercast.sources.folders import output_folder
from ledgercast.sources.published import publish_parquet


def revenue_mix_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quarterly revenue per client and product, split by code, recurrence, basis and policy length."""
    book = Book(spark, folder)
    return book.revenue_mix(book.ledger)


def billing_volume_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count journals and each type of billing per client, product and quarter."""
    lines = filter_csr_lines(Book(spark, folder).ledger)
    return aggregate_quarterly_features(
        lines, catalogue.build_billing_volume_features(), CLIENT_PRODUCT
    )


def billing_date_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lags of invoice, billing and coverage dates from the start of each quarter."""
    return aggregate_quarterly_features(
        filter_csr_lines(Book(spark, folder).ledger),
        catalogue.build_date_lag_features(),
        OVERALL,
    )


def client_breadth_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute subproduct count, company share of product lines and non-recurring share per client and quarter."""
    book = Book(spark, folder)
    features = (
        "num_client_subproducts",
        "client_avg_stickiness",
        "client_nr_percentage",
    )
    return client_breadth(book.flag(filter_csr_lines(book.ledger))).select(
        *CLIENT, *QUARTER_COLUMNS, "company_number", *features
    )


def renewal_ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of renewal revenue to total CSR revenue in the same quarter of the prior year."""
    return _compute_trend_features(spark, folder, trends.RENEWAL_RATIO)


def quarter_growth_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quarter-over-quarter growth within each year."""
    return _compute_trend_features(spark, folder, trends.QUARTER_GROWTH)


def year_growth_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-over-year growth for each quarter."""
    return _compute_trend_features(spark, folder, trends.YEAR_GROWTH)


def growth_since_last_active_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute growth against the same quarter of the most recent prior year with lines in that quarter."""
    return _compute_trend_features(spark, folder, trends.GROWTH_SINCE_LAST_ACTIVE_YEAR)


def custom_features_at_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three custom features (a sum, a count and a last value) at four aggregation levels."""
    book = Book(spark, folder)
    levels = (OVERALL, CLIENT, PRODUCT, CLIENT_PRODUCT)
    features = [
        Feature(
            "reversal_revenue",
            F.when(F.col("net_revenue") < 0, F.col("net_revenue")),
            total,
            levels,
        ),
        Feature("invoiced_lines", F.col("invoice_date"), F.count, levels),
        Feature("last_billing_type", F.col("billing_type"), last_value, levels),
    ]
    return aggregate_features_by_level(
        fill_missing_clients(book.ledger), features, book.calendar.latest_year
    )


def line_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's amount with its quarterly client, product and client-product totals."""
    total_columns = ("client_total", "product_total", "client_product_total")
    return attach_group_totals(Book(spark, folder).ledger).select(
        "load_order", "net_revenue", *total_columns
    )


def revenue_by_period_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot renewal revenue and line counts per client and product into five years of quarterly columns."""
    book = Book(spark, folder)
    as_of = book.calendar.as_of
    features = [
        Feature("renewal_revenue", F.when(is_renewal(), F.col("net_revenue"))),
        Feature("line_count", F.lit(1), F.count),
    ]
    panel = aggregate_quarterly_features(
        filter_csr_lines(book.ledger.filter(booked_by(as_of))), features, CLIENT_PRODUCT
    )
    feature_names = [feature.name for feature in features]
    return to_wide(
        panel, CLIENT_PRODUCT, feature_names, history_quarters(as_of.year), as_of.year
    )


def product_csr_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot closed CSR revenue per client and recurring flag into one column per product bucket and quarter."""
    book = Book(spark, folder)
    as_of = book.calendar.as_of
    panel = matrices.build_product_csr_panel(book.by_account(book.ledger), as_of)
    return to_wide(
        panel,
        CLIENT_BOOK_KEYS,
        list(PRODUCT_CSR_COLUMNS.values()),
        history_quarters(as_of.year),
        as_of.year,
    )


def regression_matrix(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return forecast features per entity and quarter, and write them in long and wide formats."""
    book = Book(spark, folder)
    output_dir = output_folder(spark, output)
    matrix = publish_parquet(
        matrices.forecast_matrix(book.stored_summary), output_dir / "forecast_matrix"
    ).read()
    wide_matrix = matrices.pivot_feature_matrix(
        matrix, matrices.ENTITY_KEYS, book.zoned_calendar
    )
    publish_parquet(wide_matrix, output_dir / "forecast_matrix_wide")
    return matrix


def classification_matrix(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return renewal features per client, recurring flag and quarter, and write them in long and wide formats."""
    book = Book(spark, folder)
    output_dir = output_folder(spark, output)
    matrix = publish_parquet(
        matrices.renewal_matrix(book.stored_summary), output_dir / "renewal_matrix"
    ).read()
    wide_matrix = matrices.pivot_feature_matrix(
        matrix, CLIENT_BOOK_KEYS, book.zoned_calendar
    )
    publish_parquet(wide_matrix, output_dir / "renewal_matrix_wide")
    return matrix


def override_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot planner overrides per zone, client and product into five years of quarterly columns."""
    book = Book(spark, folder)
    overrides = planning.quarterly_overrides(book.cleaned_plan)
    year = book.zoned_calendar.latest_year
    return to_wide(
        overrides, planning.HOLDING_KEYS, ["adjustments"], history_quarters(year), year
    )


def apply_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast matrix's non-recurring revenue before and after applying planner overrides."""
    book = Book(spark, folder)
    booked_revenue = book.holding_revenue.select(
        *planning.HOLDING_KEYS, *QUARTER_COLUMNS, "non_recurring_revenue"
    )
    overrides = planning.quarterly_overrides(book.cleaned_plan)
    return planning.apply_overrides(
        booked_revenue, overrides, book.zoned_calendar.as_of
    )


def _compute_trend_features(
    spark: SparkSession, folder: str, trend: trends.Trend
) -> DataFrame:
    return trends.compute_trend_features(
        filter_csr_lines(Book(spark, folder).ledger), [trend]
    )
