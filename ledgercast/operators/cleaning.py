"""Clean and consolidate raw revenue lines.

All steps up to ``clean_ledger`` are stateless, so they also work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast import config
from ledgercast.functions.ledger import client_or_missing, is_csr, product_bucket
from ledgercast.functions.numeric import total
from ledgercast.functions.text import add_prefix, coalesce_false
from ledgercast.operators.frames import filter_by_values, require_columns
from ledgercast.operators.joins import fits_broadcast, join_lookup, join_skewed
from ledgercast.operators.lookups import (
    COMPANY_ATTRIBUTES,
    build_company_lookup,
    build_zone_lookup,
)
from ledgercast.schemas import AMOUNT_TYPE, LINE_DATES, REVENUE_LINE

# Grain for tracking and predicting renewals: client, product bucket and recurring flag.
ACCOUNT_KEYS = ("client_number", "product_line_nm", "recurring")

# Groups a client's recurring or non-recurring accounts across all products.
CLIENT_BOOK_KEYS = ("client_number", "recurring")

# Grouping key for consolidation: lines that match on all of these columns form one booking.
DESCRIPTIVE_COLUMNS = (
    "ledger_year",
    "ledger_month",
    "client_number",
    "product_line_cd",
    "product_line_nm",
    "production_code",
    "fcs_department_nr",
    "revenue_id",
    "duration_cd",
    "company_number",
    "product_subgroup_nm",
    "billing_type",
    "entry_mode",
    "basis_code",
    "accrual_type_us",
    "invoice_date",
    "bill_effective_dt",
    "cv_effective_dt",
    "cv_expiration_dt",
    "non_recurring_flag",
    "sales_zone",
    *COMPANY_ATTRIBUTES,
)

SENTINELS = {
    "client_number": config.MISSING_CLIENT,
    **dict.fromkeys(
        ("entry_mode", "basis_code", "accrual_type_us", *COMPANY_ATTRIBUTES),
        config.MISSING,
    ),
}


def attach_zone(
    rows: DataFrame, zone_map: DataFrame, department: str = "fcs_department_cd"
) -> DataFrame:
    """Add the ``zone_name`` of each row's department, or null if it has none. No rows are filtered out."""
    zones = build_zone_lookup(zone_map).withColumnRenamed("department_code", department)
    return join_lookup(rows, zones, [department])


def keep_sales_zones(
    rows: DataFrame,
    zone_map: DataFrame,
    department: str = "fcs_department_cd",
    zones: Sequence[str] = config.SALES_ZONES,
) -> DataFrame:
    """Filter to rows whose department is in one of ``zones``, and add that zone as ``sales_zone``."""
    with_zone = attach_zone(rows, zone_map, department).withColumnRenamed(
        "zone_name", "sales_zone"
    )
    return filter_by_values(with_zone, "sales_zone", zones)


def flag_non_recurring(lines: DataFrame, nr_subgroups: DataFrame) -> DataFrame:
    """Add ``non_recurring_flag``: true if the product subgroup is in ``nr_subgroups`` or the policy does not renew."""
    subgroup_lookup = (
        nr_subgroups.select("product_subgroup_cd")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    is_non_recurring = coalesce_false(
        F.col("listed") | (F.col("duration_cd") == config.NON_RENEWING_DURATION)
    )
    joined = join_lookup(lines, subgroup_lookup, ["product_subgroup_cd"])
    return joined.withColumn("non_recurring_flag", is_non_recurring).drop("listed")


def attach_company_attributes(
    lines: DataFrame, company_map: DataFrame, aggregated: bool = False
) -> DataFrame:
    """Add the ``industry`` and ``market_segment`` of each line's company.

    Uses a skew join if the map is too large to broadcast. Hot key detection needs an extra pass, so it is skipped for
    streams, which cannot be scanned in advance, and for rows ``aggregated`` by client, which are not worth recomputing.
    """
    companies = build_company_lookup(company_map).drop("load_order")
    if aggregated or lines.isStreaming or fits_broadcast(company_map):
        return join_lookup(
            lines, companies, ["company_number"], spread_nulls_by="client_number"
        )
    salt_cols = [
        name
        for name in ("load_order", "revenue_id", "client_number")
        if name in lines.columns
    ]
    return join_skewed(lines, companies, "company_number", salt_cols)


def clean_ledger(
    lines: DataFrame,
    zone_map: DataFrame,
    nr_subgroups: DataFrame,
    company_map: DataFrame,
) -> DataFrame:
    """Filter to sales zones and add the non-recurring flag, zone, industry and segment. Duplicates are kept."""
    return (
        require_columns(lines, REVENUE_LINE, "the ledger")
        .transform(flag_non_recurring, nr_subgroups)
        .transform(keep_sales_zones, zone_map)
        .transform(attach_company_attributes, company_map)
        .withColumn(
            "fcs_department_nr",
            add_prefix(F.col("fcs_department_nr"), config.DEPARTMENT_PREFIX),
        )
    )


def fill_sentinels(lines: DataFrame) -> DataFrame:
    """Replace nulls with the sentinel values used by reports and models, skipping missing columns."""
    return lines.fillna(
        {
            name: sentinel
            for name, sentinel in SENTINELS.items()
            if name in lines.columns
        }
    )


def consolidate(
    cleaned: DataFrame,
    drop_null_keys: bool = False,
    without: Sequence[str] = (),
    control_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per booking, so that split and duplicate lines count once in billing volumes.

    Total revenue is preserved unless ``drop_null_keys`` drops lines with a null code that has no sentinel.
    Both correction columns are set to 0; plan data is added by ``merge_manual_adjustments``.
    ``without`` lists descriptive columns that are functionally dependent on the others and are joined later.

    With ``control_by``, the same pass also computes control totals over all input lines, grouped by that subset of the
    descriptive columns. An extra ``input_lines`` column holds the line count on control rows and is null on bookings.
    """
    lines = fill_sentinels(cleaned)
    keys = [name for name in DESCRIPTIVE_COLUMNS if name not in without]
    if control_by:
        grouped = lines.groupingSets([keys, control_by], *keys)
        n_lines = F.when(F.grouping_id() > 0, F.count("*"))
    else:
        grouped = lines.groupBy(*keys)
        n_lines = F.lit(None)
    aggregated = grouped.agg(
        F.min("load_order").alias("load_order"),
        total("net_revenue").alias("net_revenue"),
        n_lines.alias("input_lines"),
    )
    if drop_null_keys:
        keys_not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in keys if name not in LINE_DATES
        )
        aggregated = aggregated.filter(f"input_lines IS NOT NULL OR {keys_not_null}")
    corrections = dict.fromkeys(
        ("manual_adjustments", "restatements"), F.lit(0).cast(AMOUNT_TYPE)
    )
    result = aggregated.select(
        "load_order", *keys, "net_revenue", "input_lines"
    ).withColumns(corrections)
    return result if control_by else result.drop("input_lines")


def fill_missing_clients(lines: DataFrame) -> DataFrame:
    """Fill missing client numbers with the placeholder, so that their revenue is not lost in joins."""
    return lines.withColumn("client_number", client_or_missing())


def filter_csr_lines(lines: DataFrame) -> DataFrame:
    """Return the CSR revenue lines used to build features, with missing client numbers filled."""
    return fill_missing_clients(lines.filter(is_csr()))


def by_account(
    flagged_lines: DataFrame, main_products: Sequence[str] = config.MAIN_PRODUCTS
) -> DataFrame:
    """Derive the three non-null ``ACCOUNT_KEYS`` columns for lines that have ``non_recurring_flag``."""
    return flagged_lines.withColumns(
        {
            "client_number": client_or_missing(),
            "product_line_nm": product_bucket(main_products),
            "recurring": ~F.col("non_recurring_flag"),
        }
    )
