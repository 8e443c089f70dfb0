"""Business rules for revenue lines, as column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast import config
from ledgercast.functions.numeric import total
from ledgercast.functions.text import matches_code, coalesce_false, relabel_except


def is_csr() -> Column:
    """Return whether the production code exactly matches renewal, new business or expanded services."""
    return F.col("production_code").isin(*config.CSR_CODES)


def is_renewal() -> Column:
    return F.col("production_code") == config.RENEWAL


def is_accrual_journal() -> Column:
    """Return whether a line is a journal entry flagged as an accrual. Never returns null."""
    return coalesce_false(
        (F.col("accrual_type_us") == "Y")
        & matches_code(F.col("entry_mode"), "journal entry")
    )


def client_or_missing() -> Column:
    """Return the client number, replacing nulls with a single placeholder client."""
    return F.coalesce("client_number", F.lit(config.MISSING_CLIENT))


def product_bucket(main_products: Sequence[str] = config.MAIN_PRODUCTS) -> Column:
    """Return the product line, mapping nulls and values outside ``main_products`` to ``OTHER_PRODUCTS``."""
    return relabel_except(
        F.col("product_line_nm"), main_products, config.OTHER_PRODUCTS
    )


def model_segment() -> Column:
    """Return the market segment, mapping rare and missing values to ``OTHER_SEGMENT``."""
    return relabel_except(
        F.col("market_segment"), config.MAIN_SEGMENTS, config.OTHER_SEGMENT
    )


def model_industry() -> Column:
    """Return the industry, mapping nulls and the missing-value sentinel to ``OTHER_INDUSTRY``."""
    industry = F.col("industry")
    return F.when(industry != config.MISSING, industry).otherwise(config.OTHER_INDUSTRY)


def recurring_label() -> Column:
    """Map the non-recurring flag to the label used in the planning data."""
    return F.when(F.col("non_recurring_flag"), config.NON_RECURRING).otherwise(
        config.RECURRING
    )


def client_size(
    yearly_revenue: Column,
    medium_above: int = config.MEDIUM_CLIENT_REVENUE,
    large_above: int = config.LARGE_CLIENT_REVENUE,
) -> Column:
    """Return the client size tier for annual CSR revenue. Revenue equal to a threshold gets the lower tier."""
    return (
        F.when(yearly_revenue > large_above, "large")
        .when(yearly_revenue > medium_above, "medium")
        .otherwise("small")
    )


def renewal_label(yearly_revenue: Column) -> Column:
    """Return 1 if annual CSR revenue for a product rounds to at least one whole unit, otherwise 0."""
    return (F.bround(yearly_revenue, 0) > 0).cast("int")


def revenue_totals() -> list[Column]:
    """Return the CSR and renewal revenue aggregations used in the revenue reports."""
    return [
        total("net_revenue", is_csr()).alias("csr_revenue"),
        total("net_revenue", is_renewal()).alias("renewal_revenue"),
    ]


def line_totals() -> list[Column]:
    """Return the line count and net revenue aggregations."""
    return [F.count("*").alias("line_count"), total("net_revenue").alias("net_revenue")]
