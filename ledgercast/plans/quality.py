"""Data quality checks for the ledger, the export and the feature matrices."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.book import Book
from ledgercast.features.matrices import (
    ENTITY_KEYS,
    forecast_matrix,
    renewal_matrix,
    pivot_product_csr,
)
from ledgercast.operators import quality
from ledgercast.operators.closing import closing_status
from ledgercast.sources.folders import materialize


def as_of_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest complete quarter for the whole ledger and for each department."""
    return closing_status(Book(spark, folder).months)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly line counts and revenue for the raw, cleaned and consolidated ledger."""
    book = Book(spark, folder)
    return quality.control_totals({"raw": book.months}).unionByName(
        quality.consolidation_totals(book.cleaned)
    )


def dropped_department_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue dropped during cleaning because its department has no sales zone."""
    book = Book(spark, folder)
    return quality.dropped_revenue(book.ledger, book.table("department_zones"))


def forbidden_zone_check(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Check each year for lines in the forbidden zone. If ``strict``, raise an error when any are found."""
    book = Book(spark, folder)
    result = quality.forbidden_zone_check(book.ledger, book.table("department_zones"))
    return _run_check(result, "forbidden zone check", strict) if strict else result


def export_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, deletes and updates the new export would make to the ledger's current year."""
    book = Book(spark, folder)
    return quality.find_restatements(
        book.ledger, book.export_lines, book.calendar.latest_year
    )


def export_month_movements(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Compare the current year's monthly line counts and revenue between the ledger and the new export."""
    book = Book(spark, folder)
    result = quality.month_movements(
        book.months, book.export_lines, book.calendar.latest_year
    )
    return (
        _run_check(result, "completeness of the export", strict) if strict else result
    )


def reconcile_renewal(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Reconcile the forecast matrix's renewal revenue against the ledger by year."""
    book = Book(spark, folder)
    matrix = forecast_matrix(book.stored_summary)
    result = quality.reconcile_renewal(
        book.zoned, matrix, ENTITY_KEYS, book.zoned_calendar.as_of
    )
    return _run_check(result, "renewal revenue of the forecast matrix", strict)


def reconcile_csr(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Reconcile the wide renewal matrix's CSR revenue against the ledger by year and product."""
    book = Book(spark, folder)
    wide_matrix = pivot_product_csr(
        renewal_matrix(book.stored_summary), book.zoned_calendar
    )
    result = quality.reconcile_csr(book.zoned, wide_matrix, book.zoned_calendar)
    return _run_check(result, "CSR revenue of the renewal matrix", strict)


def _run_check(result: DataFrame, name: str, strict: bool) -> DataFrame:
    """Report and return a check's result, materializing it first so that it is computed only once."""
    result = materialize(result, "check")
    quality.report_check_result(result, name, strict)
    return result
