"""Streaming jobs that consume revenue lines, reusing the batch operators where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgercast.features.definitions import CLIENT
from ledgercast.features.trends import growth_rate
from ledgercast.functions.ledger import is_renewal, revenue_totals
from ledgercast.functions.numeric import row_sum, total, round_to_whole_units
from ledgercast.functions.periods import QUARTER_COLUMNS, with_quarter
from ledgercast.operators.cleaning import ACCOUNT_KEYS, filter_csr_lines
from ledgercast.operators.renewals import renewals_by_month, standing_month
from ledgercast.schemas import INPUT_TABLES, TOTAL_TYPE, to_ddl
from ledgercast.sources.folders import Location
from ledgercast.sources.keyed_tables import BATCH_COLUMN, KeyedTable
from ledgercast.sources.published import PublishedTable
from ledgercast.streaming.sinks import upsert_small_aggregate, upsert_large_aggregate

FILES_PER_BATCH = 10_000

# Grouping keys for the two trackers whose state grows with the number of clients.
ACCOUNT_YEAR_KEYS = (*ACCOUNT_KEYS, "ledger_year")
CLIENT_QUARTER_KEYS = (*CLIENT, *QUARTER_COLUMNS)


def stream_ledger(
    landing_dir: Location, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream revenue lines from the Parquet files that land in a folder or its subfolders."""
    reader = landing_dir.spark.readStream.schema(to_ddl(INPUT_TABLES["revenue_ledger"]))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(landing_dir.uri)


def track_zone_revenue(
    zoned_lines_df: DataFrame, table: PublishedTable
) -> DataStreamWriter:
    """Track line count, CSR revenue and renewal revenue, with one state row per zone, product and quarter."""
    keys = ("sales_zone", "product_line_nm", *QUARTER_COLUMNS)
    totals_df = (
        with_quarter(zoned_lines_df)
        .groupBy(*keys)
        .agg(F.count("*").alias("line_count"), *revenue_totals())
    )
    return upsert_small_aggregate(totals_df, table, keys)


def track_quarter_close(
    zoned_lines_df: DataFrame, table: PublishedTable
) -> DataStreamWriter:
    """Track quarter completeness per zone, with the load order at completion and that of the latest posting."""
    keys = ("sales_zone", *QUARTER_COLUMNS)
    first_load_orders = (
        F.min(F.when(F.col("ledger_month") % 3 == month, F.col("load_order")))
        for month in range(3)
    )
    quarterly_df = (
        with_quarter(zoned_lines_df)
        .groupBy(*keys)
        .agg(
            F.array_compact(F.array(*first_load_orders)).alias("openers"),
            F.max("load_order").alias("last_load_order"),
        )
    )
    status_df = quarterly_df.selectExpr(
        *keys,
        "size(openers) AS months_seen",
        "size(openers) = 3 AS is_complete",
        "if(size(openers) = 3, array_max(openers), NULL) AS completed_at",
        "last_load_order",
    )
    return upsert_small_aggregate(status_df, table, keys)


def track_renewal_months(
    account_lines_df: DataFrame,
    table: KeyedTable,
    change_log: PublishedTable | None = None,
) -> DataStreamWriter:
    """Track each account's renewal month and revenue per year. The state keeps monthly totals to handle reversals.

    If ``change_log`` is given, each batch's ``renewal_month_changes`` are written to it.
    """
    accounts_df = renewals_by_month(account_lines_df.filter(is_renewal()))
    monthly_totals = F.col("monthly")
    renewal_columns = (
        standing_month(monthly_totals).alias("renewal_month"),
        row_sum(monthly_totals, TOTAL_TYPE).alias("renewal_revenue"),
    )
    change_logs = [(change_log, renewal_month_changes)] if change_log else []
    return upsert_large_aggregate(
        accounts_df.select(*ACCOUNT_YEAR_KEYS, *renewal_columns), table, change_logs
    )


def renewal_month_changes(changes: DataFrame) -> DataFrame:
    """Return the account changes in which the renewal month was ``set``, ``moved`` or ``withdrawn``."""
    old_month = F.col("before.renewal_month")
    new_month = F.col("after.renewal_month")
    change_type = (
        F.when(old_month.isNull(), "set")
        .when(new_month.isNull(), "withdrawn")
        .otherwise("moved")
    )
    change_columns = (
        change_type.alias("change_type"),
        old_month.alias("previous_month"),
        new_month,
        "after.renewal_revenue",
    )
    return changes.filter(~old_month.eqNullSafe(new_month)).select(
        *ACCOUNT_YEAR_KEYS, BATCH_COLUMN, *change_columns
    )


def track_year_growth(lines_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Track each client's quarterly CSR revenue and year-over-year growth.

    Each line contributes to its own quarter and to the baseline for the same quarter of the next year. A late-arriving
    line therefore updates only those two state rows, and no self-join is needed.
    """
    is_base = F.col("years_on") == 1
    yoy_growth = growth_rate(
        round_to_whole_units(F.col("csr_revenue")),
        round_to_whole_units(F.col("base_revenue")),
    )
    quarterly_df = (
        with_quarter(filter_csr_lines(lines_df))
        .withColumn("years_on", F.explode(F.lit([0, 1])))
        .withColumn("ledger_year", F.col("ledger_year") + F.col("years_on"))
        .groupBy(*CLIENT_QUARTER_KEYS)
        .agg(
            F.when(F.bool_or(~is_base), total("net_revenue", ~is_base)).alias(
                "csr_revenue"
            ),
            F.when(F.bool_or(is_base), total("net_revenue", is_base)).alias(
                "base_revenue"
            ),
        )
    )
    return upsert_large_aggregate(
        quarterly_df.dropna(subset="csr_revenue").withColumn(
            "yy_growth_rate_client", yoy_growth
        ),
        table,
    )
