"""Reports on revenue, renewals and past forecasts."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.book import Book
from ledgercast.operators import forecasts, ranking, renewals, revenue_reports
from ledgercast.operators.cleaning import ACCOUNT_KEYS
from ledgercast.operators.clients import yearly_renewals
from ledgercast.plans.features import product_csr_wide
from ledgercast.sources.folders import materialize, output_folder
from ledgercast.sources.prediction_report import publish_report, read_report
from ledgercast.sources.published import publish_csv


def zone_revenue_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish and return CSR and renewal revenue by sales zone, product and closed quarter."""
    book = Book(spark, folder)
    report = revenue_reports.zone_revenue(book.zoned, book.zoned_calendar.as_of)
    return publish_csv(report, output_folder(spark, output) / "zone_revenue").read()


def client_revenue_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish and return yearly CSR and renewal revenue per account, with the client's size."""
    book = Book(spark, folder)
    report = revenue_reports.client_revenue(
        book.by_account(book.zoned), book.report, book.zoned_calendar
    )
    return publish_csv(report, output_folder(spark, output) / "client_revenue").read()


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each past run's forecasts with actual renewal revenue per zone and closed quarter."""
    book = Book(spark, folder)
    as_of = book.zoned_calendar.as_of
    actuals = revenue_reports.zone_revenue(book.zoned, as_of)
    return forecasts.forecast_accuracy(book.table("forecast_history"), actuals, as_of)


def renewal_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's first booking month in the prior year and its renewal month in the current year."""
    book = Book(spark, folder)
    months = renewals.renewal_months(
        book.by_account(book.ledger), [book.calendar.latest_year]
    )
    return months.select(
        *ACCOUNT_KEYS, "py_renewal_month", "cy_renewal_month", "py_voided", "cy_voided"
    )


def prediction_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish and return the stored scores, enriched with names and renewal months from the ledger."""
    book = Book(spark, folder)
    report_dir = output_folder(spark, output) / "prediction_report"
    years = renewals.prediction_years(book.report)
    publish_report(
        renewals.assemble_report(book.report, book.by_account(book.zoned), years),
        report_dir,
    )
    return read_report(report_dir)


def predictions_with_yearly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stored prediction to five years of its account's CSR revenue."""
    predictions = Book(spark, folder).report.select(
        *ACCOUNT_KEYS, "prediction_probability"
    )
    return revenue_reports.attach_yearly_revenue(
        predictions, product_csr_wide(spark, folder)
    )


def prediction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each stored prediction with the ledger's actuals to date."""
    book = Book(spark, folder)
    years = renewals.prediction_years(book.report)
    return renewals.prediction_outcomes(
        book.report, book.by_account(book.ledger), years
    )


def overdue_renewals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's 25 largest recurring accounts that are overdue for renewal."""
    book = Book(spark, folder)
    return renewals.overdue_renewals(
        book.by_account(book.ledger), book.report, book.calendar
    )


def client_percentile_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client's exact yearly percentile ranks by total renewal revenue and by largest renewal."""
    percentile_columns = {
        "renewal_revenue": "renewal_percentile",
        "largest_renewal": "largest_percentile",
    }
    clients = materialize(_load_yearly_renewals(spark, folder), "yearly-renewals")
    return ranking.percentile_ranks(
        clients, ["ledger_year"], percentile_columns, "client_number"
    )


def approx_client_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client's approximate percentile rank by yearly renewal revenue."""
    clients = _load_yearly_renewals(spark, folder).drop("largest_renewal")
    return ranking.approximate_percentile_ranks(
        clients, ["ledger_year"], "renewal_revenue", "renewal_percentile"
    )


def _load_yearly_renewals(spark: SparkSession, folder: str) -> DataFrame:
    book = Book(spark, folder)
    return yearly_renewals(book.ledger, book.calendar.years)
