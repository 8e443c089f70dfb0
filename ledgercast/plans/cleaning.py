"""Queries that clean the ledger and plan data and build the supporting lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast import config
from ledgercast.book import Book
from ledgercast.functions.ledger import is_accrual_journal
from ledgercast.operators import cleaning, clients, planning, quality
from ledgercast.operators.frames import drop_values, exclude_where
from ledgercast.operators.grouping import deduplicate_with_counts, first_non_null
from ledgercast.operators.lookups import build_layered_zone_lookup
from ledgercast.sources.folders import output_folder
from ledgercast.sources.published import publish_csv, publish_parquet


def clean_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the sales zones' lines, enriched with zone, non-recurring flag, industry and segment."""
    return publish_parquet(
        Book(spark, folder).cleaned, output_folder(spark, output) / "cleaned_lines"
    ).read()


def consolidate_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Consolidate the cleaned ledger to one row per booking and write it with yearly totals before and after."""
    book = Book(spark, folder)
    output_dir = output_folder(spark, output)
    bookings = publish_parquet(
        cleaning.consolidate(book.cleaned), output_dir / "bookings"
    ).read()
    totals = quality.control_totals({"cleaned": book.zoned, "consolidated": bookings})
    publish_csv(totals, output_dir / "consolidation_totals")
    return bookings


def clean_plan_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return planner overrides keyed by the ledger's zones, clients, product names and calendar."""
    return Book(spark, folder).cleaned_plan.select(
        "load_order",
        *planning.HOLDING_KEYS,
        "plan_year",
        "plan_quarter",
        "plan_month",
        "production_code",
        "recurring_label",
        "nr_override",
    )


def manual_adjustment_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Add the planners' manual adjustments and restatements to monthly booked revenue."""
    book = Book(spark, folder)
    return planning.merge_manual_adjustments(book.flag(book.zoned), book.cleaned_plan)


def layered_zone_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's zone and revenue. Zone precedence is manual overrides, plan, then base mapping."""
    book = Book(spark, folder)
    layers = {
        "extra": book.table("zone_overrides"),
        "plan": book.table("plan_extract").withColumnRenamed("plan_zone", "zone_name"),
        "base": book.table("department_zones"),
    }
    return quality.add_department_revenue(
        build_layered_zone_lookup(layers), book.ledger
    )


def exclude_listed_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out lines with a non-recurring subgroup or the unknown production code."""
    book = Book(spark, folder)
    columns = (
        "load_order",
        "revenue_id",
        "client_number",
        "product_subgroup_cd",
        "production_code",
        "net_revenue",
    )
    return (
        book.ledger.select(*columns)
        .transform(drop_values, "product_subgroup_cd", book.table("nr_subgroups"))
        .transform(drop_values, "production_code", [config.UNKNOWN_PRODUCTION])
    )


def exclude_accrual_journals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the ledger without accrual journals and return the monthly exclusion totals."""
    ledger = Book(spark, folder).ledger
    non_accrual_lines = exclude_where(ledger, is_accrual_journal())
    publish_parquet(
        non_accrual_lines, output_folder(spark, output) / "lines_without_accruals"
    )
    return quality.exclusion_totals(ledger, is_accrual_journal())


def distinct_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate ledger lines, keeping the first occurrence of each with its occurrence count."""
    return deduplicate_with_counts(Book(spark, folder).ledger)


def client_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return one name and one company per client, with the number of variants in the ledger."""
    return clients.client_directory(Book(spark, folder).ledger)


def client_first_known_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's first non-null name, company and hierarchy codes, possibly from different lines."""
    attribute_columns = (
        "client_nm",
        "company_number",
        "client_level2_cd",
        "client_level3_cd",
    )
    lines = cleaning.fill_missing_clients(Book(spark, folder).ledger)
    return first_non_null(
        lines.select("client_number", *attribute_columns, "load_order"),
        ["client_number"],
    )


def client_profile_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's most frequent zone, industry and segment per quarter."""
    book = Book(spark, folder)
    return clients.client_profiles(
        cleaning.attach_company_attributes(book.zoned, book.table("company_map"))
    )
