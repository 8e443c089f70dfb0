"""The book of business: an input folder and the shared DataFrames that jobs and queries derive from it."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.features.catalogue import revenue_mix
from ledgercast.features.definitions import CLIENT_PRODUCT, aggregate_quarterly_features
from ledgercast.features.matrices import summarize_bookings
from ledgercast.functions.periods import booked_by
from ledgercast.operators import cleaning
from ledgercast.operators.closing import NOTHING_CLOSED, LedgerCalendar, monthly_totals
from ledgercast.operators.frames import estimated_bytes
from ledgercast.operators.lookups import COMPANY_ATTRIBUTES
from ledgercast.operators.planning import HOLDING_KEYS, clean_plan
from ledgercast.sources.exports import accepted_lines, parse_export_files
from ledgercast.sources.folders import Location, materialize_buckets, split_bytes
from ledgercast.sources.ledger_store import LedgerStore, SourceWindow
from ledgercast.sources.prediction_report import cast_report_types
from ledgercast.sources.tables import (
    LEDGER_STORE,
    find_ledger_store,
    read_ledger,
    read_plan,
    read_table,
    table_location,
)

# Each bucket's task runs several sorts and aggregations at once, so a bucket summarises only half an input split of
# the ledger. The second value is Spark's maximum bucket count.
_BUCKETS_PER_SPLIT, _MOST_BUCKETS = 2, 100_000


class Book:
    """Provides the shared DataFrames. Each is built lazily and joins only the lookup tables it needs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: LedgerStore | SourceWindow | None = None,
        plan_quarantine: Location | None = None,
    ):
        """``source`` is a store to read the ledger from, or a retention window to apply to the ledger in ``folder``."""
        self.folder = Location(spark, str(folder))
        self._source = source
        self._plan_quarantine = plan_quarantine
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def for_job(
        cls, input_folder: str, output: Location, store_folder: str | None = None
    ) -> "Book":
        """Create a book with the retention window shared by both model jobs.

        A ledger store, whether passed explicitly or found in the input folder, provides its own window. For a plain
        ledger table, the window is persisted in the output folder.
        """
        spark = output.spark
        folder = (
            Location(spark, store_folder)
            if store_folder
            else Location(spark, input_folder) / LEDGER_STORE
        )
        store = LedgerStore(folder)
        source = (
            store
            if store_folder or store.table.exists()
            else SourceWindow(output / "source_window")
        )
        return cls(spark, input_folder, source, output / "plan_quarantine")

    @property
    def window(self) -> SourceWindow | None:
        return (
            self._source.window
            if isinstance(self._source, LedgerStore)
            else self._source
        )

    def without_retired_years(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``ledger_year`` is within the retention window."""
        return df.filter(self._source.retains()) if self._source else df

    def source_summary(self) -> DataFrame:
        """Summarise a run's input: the line count per ledger year and the as-of quarter."""
        as_of = self.zoned_calendar.as_of
        as_of_values = (None, None) if as_of == NOTHING_CLOSED else as_of
        as_of_columns = {
            name: F.lit(value).cast("int")
            for name, value in zip(("as_of_year", "as_of_quarter"), as_of_values)
        }
        return (
            self.months.groupBy("ledger_year")
            .agg(F.sum("line_count").alias("line_count"))
            .withColumns(as_of_columns)
        )

    def has_table(self, name: str) -> bool:
        return table_location(self.folder, name).exists()

    def table(self, name: str) -> DataFrame:
        """Return an input table with its declared schema."""
        if name not in self._tables:
            self._tables[name] = read_table(self.folder, name)
        return self._tables[name]

    @cached_property
    def ledger(self) -> DataFrame:
        """Raw revenue lines for all departments, limited to the retention window."""
        if isinstance(self._source, LedgerStore):
            return self._source.ordered_lines()
        return self.without_retired_years(read_ledger(self.folder))

    @cached_property
    def months(self) -> DataFrame:
        """Raw line counts and revenue per month and department. A store provides these without a ledger scan."""
        store = (
            self._source
            if isinstance(self._source, LedgerStore)
            else find_ledger_store(self.folder)
        )
        if store is None:
            return monthly_totals(self.ledger)
        return self.without_retired_years(
            store.monthly_totals().filter(store.retains())
        )

    @cached_property
    def calendar(self) -> LedgerCalendar:
        """Calendar of the months in the raw ledger."""
        return LedgerCalendar.of(self.months)

    @cached_property
    def zoned(self) -> DataFrame:
        """Ledger lines in the sales zones: the same rows as ``cleaned``, but with only ``sales_zone`` added."""
        return self.in_sales_zones(self.ledger)

    @cached_property
    def zoned_calendar(self) -> LedgerCalendar:
        """Calendar of the months in the cleaned ledger, which determines the model jobs' as-of quarter."""
        return LedgerCalendar.of(self.in_sales_zones(self.months))

    @cached_property
    def cleaned(self) -> DataFrame:
        """Ledger lines in the sales zones, enriched with the non-recurring flag, zone, industry and segment."""
        return self.clean(self.ledger)

    @cached_property
    def booking_summary(self) -> DataFrame:
        """Closed, consolidated CSR bookings, aggregated to the grain that the feature matrices need.

        Industry and segment depend only on the company, so they are joined after aggregation reduces the row count.
        """
        consolidated = cleaning.consolidate(
            self.flag(self.zoned), without=COMPANY_ATTRIBUTES
        )
        summary = summarize_bookings(consolidated, self.zoned_calendar.as_of)
        enriched = cleaning.attach_company_attributes(
            summary, self.table("company_map"), aggregated=True
        )
        return cleaning.fill_sentinels(enriched)

    @cached_property
    def stored_summary(self) -> DataFrame:
        """The booking summary, materialised and bucketed by client so that both matrices share one ledger scan."""
        spark = self.folder.spark
        target_buckets = (
            _BUCKETS_PER_SPLIT * estimated_bytes(self.ledger) // split_bytes(spark)
        )
        num_buckets = min(
            max(target_buckets, spark.sparkContext.defaultParallelism), _MOST_BUCKETS
        )
        repartitioned = self.booking_summary.repartition(num_buckets, "client_number")
        return materialize_buckets(
            repartitioned, "booking-summary", "client_number", buckets=num_buckets
        )

    @cached_property
    def holding_revenue(self) -> DataFrame:
        """Only the forecast matrix's revenue features. Much cheaper to compute, since sums need no consolidation."""
        return self.revenue_mix(
            self.zoned.filter(booked_by(self.zoned_calendar.as_of)), HOLDING_KEYS
        )

    @cached_property
    def plan(self) -> DataFrame:
        """Raw planning rows."""
        return read_plan(self.folder, self._plan_quarantine)

    @cached_property
    def cleaned_plan(self) -> DataFrame:
        """Planning rows in the sales zones, with keys conformed to the ledger."""
        return clean_plan(
            self.plan,
            self.table("department_zones"),
            self.zoned,
            self.zoned_calendar.latest_year,
        )

    @cached_property
    def export_lines(self) -> DataFrame:
        """Accepted revenue lines from the incoming export."""
        return accepted_lines(parse_export_files(self.table("ledger_exports")))

    @cached_property
    def report(self) -> DataFrame:
        """The stored prediction report, with columns cast to their expected types."""
        return cast_report_types(self.table("stored_predictions"))

    def in_sales_zones(self, lines: DataFrame) -> DataFrame:
        """Filter to lines whose department maps to a sales zone."""
        return cleaning.keep_sales_zones(lines, self.table("department_zones"))

    def flag(self, lines: DataFrame) -> DataFrame:
        """Add the non-recurring flag using the ``nr_subgroups`` lookup table."""
        return cleaning.flag_non_recurring(lines, self.table("nr_subgroups"))

    def by_account(self, lines: DataFrame) -> DataFrame:
        """Return the lines with their three account key columns."""
        return cleaning.by_account(self.flag(lines))

    def clean(self, lines: DataFrame) -> DataFrame:
        """Clean batch or streaming ledger lines using the book's lookup tables."""
        lookups = map(self.table, ("department_zones", "nr_subgroups", "company_map"))
        return cleaning.clean_ledger(lines, *lookups)

    def revenue_mix(
        self, lines: DataFrame, keys: Sequence[str] = CLIENT_PRODUCT
    ) -> DataFrame:
        """Aggregate raw lines into the eight revenue features per key and quarter."""
        return aggregate_quarterly_features(
            self.flag(cleaning.filter_csr_lines(lines)), revenue_mix(), keys
        )
