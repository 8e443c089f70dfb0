"""Monthly refresh and snapshot backfill jobs for the prediction report."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgercast.book import Book
from ledgercast.errors import DataQualityError
from ledgercast.operators.renewals import (
    MONTHS,
    monthly_snapshots,
    prediction_years,
    refresh_report,
)
from ledgercast.sources.exports import accepted_lines, read_export_folder
from ledgercast.sources.folders import Location
from ledgercast.sources.prediction_report import ReportSnapshotStore, read_report

log = logging.getLogger(__name__)

SNAPSHOTS = "report_snapshots"


def run_monthly_refresh(
    spark: SparkSession,
    input_folder: str,
    report_folder: str,
    export_folder: str,
    output_folder: str,
    run_date: date,
    strict: bool = False,
) -> DataFrame:
    """Refresh the report with renewals from the latest export and save it as the snapshot for the run month.

    Does not train a model or modify the stored report. If the report has multiple prediction years, each row
    is refreshed against its own year, or ``DataQualityError`` is raised when ``strict`` is set.
    """
    report_df = read_report(Location(spark, report_folder))
    years = prediction_years(report_df)
    if len(years) != 1:
        message = f"the report should have one prediction year but has {years}"
        if strict:
            raise DataQualityError(message)
        log.warning(message)

    book = Book(spark, input_folder)
    lines_df = book.by_account(
        book.in_sales_zones(accepted_lines(read_export_folder(spark, export_folder)))
    )
    refreshed_df = refresh_report(report_df, lines_df, years).selectExpr(
        "*", f"{run_date.year} AS snapshot_year", f"{run_date.month} AS snapshot_month"
    )
    store = ReportSnapshotStore(Location(spark, output_folder) / SNAPSHOTS)
    store.replace(refreshed_df, [(run_date.year, run_date.month)])
    return store.read(run_date.year, run_date.month)


def run_snapshot_backfill(
    spark: SparkSession, input_folder: str, output_folder: str
) -> ReportSnapshotStore:
    """Backfill missing monthly snapshots for the report's prediction years from the ledger."""
    book = Book(spark, input_folder)
    store = ReportSnapshotStore(Location(spark, output_folder) / SNAPSHOTS)
    existing_partitions = set(store.table.partitions())
    missing = [
        (year, month) for year in prediction_years(book.report) for month in MONTHS
    ]
    missing = [
        partition for partition in missing if partition not in existing_partitions
    ]
    if missing or not store.table.exists():
        store.replace(
            monthly_snapshots(book.report, book.by_account(book.ledger), missing),
            missing,
        )
    return store
