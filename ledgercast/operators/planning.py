"""Map plan data to ledger keys and apply it as overrides or adjustments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast import config
from ledgercast.functions.ledger import recurring_label
from ledgercast.functions.numeric import coalesce_zero, total
from ledgercast.functions.periods import (
    QUARTER_COLUMNS,
    Quarter,
    quarter_of,
    row_period,
)
from ledgercast.functions.plan import (
    account_production_code,
    account_recurring_label,
    label_month,
    plan_year,
)
from ledgercast.functions.text import strip_token
from ledgercast.operators.cleaning import keep_sales_zones, fill_missing_clients
from ledgercast.operators.frames import union_by_name
from ledgercast.operators.joins import join_lookup
from ledgercast.operators.lookups import build_product_name_lookup

# Grain of planner overrides. A holding is a client's business in one product and zone.
HOLDING_KEYS = ("sales_zone", "client_number", "product_line_nm")


def clean_plan(
    plan: DataFrame, zone_map: DataFrame, zoned_lines: DataFrame, current_year: int
) -> DataFrame:
    """Filter plan rows to the sales zones and add the ledger's key columns."""
    product_names = build_product_name_lookup(zoned_lines).withColumnRenamed(
        "product_line_cd", "product_code"
    )
    joined = join_lookup(
        keep_sales_zones(plan, zone_map, "department_code"),
        product_names,
        ["product_code"],
    )
    account = F.col("account_name")
    month = label_month(F.col("time_label"))
    return joined.withColumns(
        {
            "client_number": strip_token(
                F.col("client_code"), config.PLAN_CLIENT_SUFFIX
            ),
            "product_line_nm": F.coalesce(
                "product_line_nm", F.lit(config.UNKNOWN_PRODUCT)
            ),
            "plan_year": plan_year(F.col("planning_year"), account, current_year),
            "plan_quarter": quarter_of(month),
            "plan_month": month,
            "production_code": account_production_code(account),
            "recurring_label": account_recurring_label(account),
        }
    )


def quarterly_overrides(cleaned_plan: DataFrame) -> DataFrame:
    """Sum non-recurring revenue overrides into ``adjustments`` per holding and quarter."""
    return (
        cleaned_plan.dropna(subset=["client_number", "plan_year", "plan_quarter"])
        .withColumnsRenamed(
            {"plan_year": "ledger_year", "plan_quarter": "ledger_quarter"}
        )
        .groupBy(*HOLDING_KEYS, *QUARTER_COLUMNS)
        .agg(total("nr_override").alias("adjustments"))
    )


def apply_overrides(
    matrix: DataFrame,
    overrides: DataFrame,
    as_of: Quarter,
    inherited_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``adjustments`` and ``adjusted_non_recurring_revenue`` to a matrix of holdings and quarters.

    Overrides for the as-of quarter are not final, so they appear in ``adjustments`` but are not applied.
    An override for a quarter in which an existing holding had no activity inserts a row with all features set to 0.
    Its ``inherited_cols`` are copied from the holding's latest row, so it belongs to exactly one entity.
    """
    period = row_period()
    actuals = matrix.withColumn(
        "traits", F.struct(period.alias("period"), *inherited_cols)
    )
    joined = actuals.join(
        overrides.filter(period <= as_of.period),
        [*HOLDING_KEYS, *QUARTER_COLUMNS],
        "full",
    )
    latest_attributes = F.max("traits").over(Window.partitionBy(*HOLDING_KEYS))
    known_holdings = joined.withColumn(
        "traits", F.coalesce("traits", latest_attributes)
    ).filter("traits IS NOT NULL")

    adjustment = F.when(period < as_of.period, F.col("adjustments")).otherwise(0)
    return (
        known_holdings.withColumns(
            {name: F.col(f"traits.{name}") for name in inherited_cols}
        )
        .drop("traits")
        .fillna(0)
        .withColumn(
            "adjusted_non_recurring_revenue",
            coalesce_zero(F.col("non_recurring_revenue") + adjustment),
        )
    )


def merge_manual_adjustments(
    flagged_lines: DataFrame, cleaned_plan: DataFrame
) -> DataFrame:
    """Return monthly booked revenue, the plan's manual adjustments and restatements, and their sum."""
    keys = (
        *HOLDING_KEYS,
        "production_code",
        "recurring_type",
        "ledger_year",
        "ledger_month",
    )
    correction_cols = ("manual_adjustments", "restatements")
    actuals = flagged_lines.withColumn("recurring_type", recurring_label()).select(
        *keys, "net_revenue"
    )
    plan_label = account_recurring_label(F.col("account_name"), strict=False)
    plan_corrections = (
        cleaned_plan.dropna(subset=["plan_year", "plan_month"])
        .withColumnsRenamed({"plan_year": "ledger_year", "plan_month": "ledger_month"})
        .withColumn("recurring_type", F.coalesce(plan_label, F.lit(config.MISSING)))
        .select(*keys, *correction_cols)
    )
    return (
        fill_missing_clients(union_by_name([actuals, plan_corrections]))
        .groupBy(*keys)
        .agg(*(total(name).alias(name) for name in ("net_revenue", *correction_cols)))
        .withColumn(
            "adjusted_revenue",
            coalesce_zero(F.expr("net_revenue + manual_adjustments + restatements")),
        )
    )
