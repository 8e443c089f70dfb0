"""Queries that ingest source files and upsert into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.book import Book
from ledgercast.jobs.ledger_load import screen_export
from ledgercast.jobs.upserts import (
    FeatureStore,
    get_company_table,
    upsert_company_batch,
)
from ledgercast.sources.delimited import unpack_files
from ledgercast.sources.exports import audit_export_files, read_export_folder
from ledgercast.sources.folders import Location, output_folder, scratch_folder
from ledgercast.sources.plan_files import read_plan_folder, with_extension
from ledgercast.sources.prediction_report import read_report
from ledgercast.sources.published import publish_csv, publish_parquet
from ledgercast.streaming.replay import split_by_quantiles


def unpack_exports(book: Book) -> Location:
    """Unpack the ``ledger_exports`` table into files in a scratch folder and return its location."""
    folder = scratch_folder(book.folder.spark, "exports") / "files"
    unpack_files(book.table("ledger_exports"), folder)
    return folder


def unpack_report(book: Book) -> Location:
    """Write the stored prediction report as CSV to a scratch folder and return its location."""
    return publish_csv(
        book.table("stored_predictions"), scratch_folder(book.folder.spark, "report")
    ).folder


def read_ledger_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse export files into typed revenue lines, write them as Parquet and quarantine invalid records."""
    output_dir = output_folder(spark, output)
    records = read_export_folder(spark, unpack_exports(Book(spark, folder)).uri)
    return publish_parquet(
        screen_export(records, output_dir), output_dir / "export_lines"
    ).read()


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each export file before ingestion, reporting what would be loaded and rejected."""
    return audit_export_files(Book(spark, folder).table("ledger_exports"))


def read_plan_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read the plan files of all years and both layouts into one typed table and quarantine invalid records."""
    plan_dir = scratch_folder(spark, "plans") / "files"
    unpack_files(
        with_extension(Book(spark, folder).table("plan_files")), plan_dir, ["extension"]
    )
    return read_plan_folder(
        spark, plan_dir.uri, output_folder(spark, output) / "plan_quarantine"
    )


def read_prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the prediction report from CSV, converting its string columns to the declared types."""
    return read_report(unpack_report(Book(spark, folder)))


def publish_ledger_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the ledger as CSV. Empty strings become null because reporting tools cannot distinguish the two."""
    ledger = Book(spark, folder).ledger.replace("", None)
    return publish_csv(ledger, output_folder(spark, output) / "ledger").read()


def company_attributes_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the company map into the company lookup table in batches and return the updated table."""
    table = get_company_table(output_folder(spark, output) / "company_attributes")
    for batch in split_by_quantiles(
        Book(spark, folder).table("company_map"), "load_order"
    ):
        upsert_company_batch(table, batch)
    return table.read()


def feature_table_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the revenue feature table, upsert the new export's current-year features and return the result."""
    book = Book(spark, folder)
    store = FeatureStore(output_folder(spark, output) / "revenue_features")
    store.build(book.revenue_mix(book.ledger))
    year = book.calendar.latest_year
    incoming_lines = book.export_lines.filter(F.col("ledger_year") == year)
    if not incoming_lines.isEmpty():
        store.merge_year(book.revenue_mix(incoming_lines), year)
    return store.table.read()
