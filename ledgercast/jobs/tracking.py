"""Scheduled streaming jobs. Each processes the available data in an inbox folder, checkpoints and stops."""

from pyspark.sql import DataFrame

from ledgercast.book import Book
from ledgercast.schemas import REVENUE_LINE, to_ddl
from ledgercast.session import derive_session
from ledgercast.sources import exports
from ledgercast.sources.folders import Location
from ledgercast.sources.keyed_tables import BATCH_COLUMN, KeyedTable
from ledgercast.sources.published import PublishedTable
from ledgercast.streaming import trackers
from ledgercast.streaming.sinks import (
    append_to_parquet,
    append_to_tables,
    run_available_now,
)

# Per-zone aggregation state is only a few thousand rows, regardless of input size.
_STATE_PARTITIONS = 8

# Per-client state never expires, so store it on executor disks (RocksDB) and checkpoint only each batch's changes.
STATE_PARTITIONS_SETTING = "spark.ledgercast.statePartitions"
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def ingest_exports(
    inbox: Location, output: Location, packed: bool = False
) -> DataFrame:
    """Append valid lines from new export files to a table partitioned by year, and quarantine invalid records.

    The source is a folder of raw files or, if ``packed`` is set, a table with one row per file.
    """
    read_stream = (
        exports.stream_export_table if packed else exports.stream_export_folder
    )
    parse = exports.parse_export_files if packed else exports.parse_export_lines
    lines_table = PublishedTable(
        output / "ingested_lines", partition_by=("ledger_year", BATCH_COLUMN)
    )
    quarantine_table = PublishedTable(
        output / "ingest_quarantine", partition_by=(BATCH_COLUMN,)
    )
    stream_df = read_stream(inbox.spark, inbox.uri, trackers.FILES_PER_BATCH)
    run_available_now(
        append_to_tables(
            stream_df,
            parse,
            [
                (lines_table, exports.accepted_lines),
                (quarantine_table, exports.rejected_records),
            ],
        )
    )
    return (
        inbox.spark.read.schema(to_ddl(REVENUE_LINE))
        .parquet(lines_table.folder.uri)
        .select(*REVENUE_LINE)
    )


def clean_new_lines(book: Book, inbox: Location, output: Location) -> DataFrame:
    """Clean new revenue lines and append them to the output table."""
    cleaned_df = book.clean(trackers.stream_ledger(inbox))
    target = output / "live_cleaned_lines"
    run_available_now(append_to_parquet(cleaned_df, target))
    return inbox.spark.read.schema(cleaned_df.schema).parquet(target.uri)


def update_zone_revenue(book: Book, inbox: Location, output: Location) -> DataFrame:
    """Incrementally update revenue totals by zone, product and quarter."""
    table = PublishedTable(output / "live_zone_revenue")
    run_available_now(
        trackers.track_zone_revenue(_read_small_state_zone_stream(book, inbox), table)
    )
    return table.read()


def update_quarter_close(book: Book, inbox: Location, output: Location) -> DataFrame:
    """Record which quarters have closed, based on new revenue lines."""
    table = PublishedTable(output / "live_quarter_close")
    run_available_now(
        trackers.track_quarter_close(_read_small_state_zone_stream(book, inbox), table)
    )
    return table.read()


def update_renewal_months(
    book: Book, inbox: Location, output: Location, log: PublishedTable | None = None
) -> DataFrame:
    """Insert, update or retract renewal months based on new revenue lines."""
    table = KeyedTable(output / "live_renewal_months", trackers.ACCOUNT_YEAR_KEYS)
    run_available_now(
        trackers.track_renewal_months(
            book.by_account(_read_large_state_stream(inbox)), table, log
        )
    )
    return table.read()


def log_renewal_changes(book: Book, inbox: Location, output: Location) -> DataFrame:
    """Update renewal months and write every change to a changelog. Run instead of ``update_renewal_months``."""
    log = PublishedTable(output / "renewal_changes", partition_by=(BATCH_COLUMN,))
    update_renewal_months(book, inbox, output, log)
    return log.read()


def update_year_growth(_book: Book, inbox: Location, output: Location) -> DataFrame:
    """Update year-over-year growth for each client and quarter affected by new revenue lines."""
    table = KeyedTable(output / "live_year_growth", trackers.CLIENT_QUARTER_KEYS)
    run_available_now(
        trackers.track_year_growth(_read_large_state_stream(inbox), table)
    )
    return table.read()


def _read_large_state_stream(inbox: Location) -> DataFrame:
    """Stream revenue lines with one state partition per core, unless ``STATE_PARTITIONS_SETTING`` overrides it.

    The partition count is fixed when a streaming query first starts.
    """
    spark = inbox.spark
    num_partitions = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    session = derive_session(
        spark, {**_LARGE_STATE_CONF, "spark.sql.shuffle.partitions": num_partitions}
    )
    return trackers.stream_ledger(Location(session, inbox.uri))


def _read_small_state_zone_stream(book: Book, inbox: Location) -> DataFrame:
    """Stream revenue lines for the sales zones, capping shuffle partitions at ``_STATE_PARTITIONS``.

    Spark keeps one state store per shuffle partition and commits all of them in every micro-batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if int(inbox.spark.conf.get(conf_key)) > _STATE_PARTITIONS:
        inbox = Location(
            derive_session(inbox.spark, {conf_key: str(_STATE_PARTITIONS)}), inbox.uri
        )
    return book.in_sales_zones(trackers.stream_ledger(inbox))


# Jobs that consume an inbox of revenue lines, keyed by CLI name. Each returns the contents of its output table.
LINE_JOBS = {
    "cleaned-lines": clean_new_lines,
    "zone-revenue": update_zone_revenue,
    "quarter-close": update_quarter_close,
    "renewal-months": update_renewal_months,
    "renewal-changes": log_renewal_changes,
    "year-growth": update_year_growth,
}
