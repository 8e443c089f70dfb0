"""Queries that replay historical data through the streaming jobs.

The data is replayed in several batches. The stream stops after each batch and resumes from its checkpoint,
as it does in scheduled runs. Each query returns the stream's final stored output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.book import Book
from ledgercast.functions.ledger import line_totals
from ledgercast.jobs import tracking
from ledgercast.sources.folders import Location, scratch_folder
from ledgercast.streaming.replay import split_by_quantiles, split_equal_width, replay


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each export file once as it arrives and return monthly totals of the resulting ledger."""
    files = Book(spark, folder).table("ledger_exports")
    output_dir = scratch_folder(spark, "output")
    lines = replay(
        split_by_quantiles(files, "file_id"),
        lambda input_dir: tracking.ingest_exports(input_dir, output_dir, packed=True),
    )
    line_count, net_revenue = line_totals()
    lines_by_month = lines.groupBy("ledger_year", "ledger_month")
    return lines_by_month.agg(
        line_count, F.count("net_revenue").alias("amount_count"), net_revenue
    )


def stream_clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and enrich revenue lines as they arrive."""
    line_columns = (
        "load_order",
        "ledger_year",
        "ledger_month",
        "client_number",
        "fcs_department_nr",
        "net_revenue",
    )
    cleaned = _replay_ledger(Book(spark, folder), tracking.clean_new_lines)
    return cleaned.select(
        *line_columns, "non_recurring_flag", "sales_zone", "industry", "market_segment"
    )


def stream_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate revenue by zone, product and quarter, including late-arriving postings."""
    return _replay_ledger(Book(spark, folder), tracking.update_zone_revenue)


def stream_quarter_close(spark: SparkSession, folder: str) -> DataFrame:
    """Track when each zone's quarters become complete, which is when a forecast can run."""
    return _replay_ledger(Book(spark, folder), tracking.update_quarter_close)


def stream_renewal_months(spark: SparkSession, folder: str) -> DataFrame:
    """Track each account's renewal month per year, updating or retracting it as reversals arrive."""
    return _replay_ledger(Book(spark, folder), tracking.update_renewal_months)


def stream_renewal_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a changelog of the renewal months each batch set, updated or retracted, with their previous values."""
    book = Book(spark, folder)
    output_dir = scratch_folder(spark, "output")
    batches = split_equal_width(book.ledger, "load_order")
    return replay(
        batches,
        lambda input_dir: tracking.log_renewal_changes(book, input_dir, output_dir),
    )


def stream_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Track each client's year-over-year growth, updating both affected years when a line arrives late."""
    return _replay_ledger(Book(spark, folder), tracking.update_year_growth)


def _replay_ledger(
    book: Book, job: Callable[[Book, Location, Location], DataFrame]
) -> DataFrame:
    output_dir = scratch_folder(book.folder.spark, "output")
    return replay(
        split_by_quantiles(book.ledger, "load_order"),
        lambda input_dir: job(book, input_dir, output_dir),
    )
