"""Parquet ledger storage partitioned by year, and the rolling retention window of years that jobs read."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.config import HISTORY_YEARS
from ledgercast.operators.closing import monthly_totals
from ledgercast.operators.frames import conform_to_schema, union_by_name
from ledgercast.schemas import INPUT_TABLES, REVENUE_LINE
from ledgercast.sources.folders import Location
from ledgercast.sources.published import Partition, PublishedTable

_BASE_YEAR_PREFIX = "base_year="


@dataclass(frozen=True)
class SourceWindow:
    """Tracks the base year (year 0) of the retention window after a year-end close.

    It stores a calendar year rather than a rollover count, so rolling to the same year is idempotent.
    """

    folder: Location

    def base_year(self) -> int:
        """Return the latest base year, or 0 if the window has never been rolled forward."""
        markers = self.folder.names(f"{_BASE_YEAR_PREFIX}*")
        return max(
            (int(marker.removeprefix(_BASE_YEAR_PREFIX)) for marker in markers),
            default=0,
        )

    def roll_to(self, base_year: int) -> None:
        (self.folder / f"{_BASE_YEAR_PREFIX}{base_year}").make_folder()

    def retains(self) -> Column:
        """Return a predicate for rows whose year is still within the retention window."""
        return F.col("ledger_year") > self.base_year() - HISTORY_YEARS


class LedgerStore:
    """The stored ledger. Each row records its ``origin``, and each year can be overwritten independently.

    Every load also writes an index of its monthly totals, which is published together with its lines.
    """

    def __init__(self, folder: Location):
        self.table = PublishedTable(folder, partition_by=("ledger_year",))
        self.window = SourceWindow(folder / "_window")
        self._indexes = folder / "_monthly_totals"

    def latest_year(self) -> int:
        """Return the latest stored year. Exports may overwrite it, even if closed, until the next year has lines."""
        return max((year for (year,) in self.table.partitions()), default=0)

    def current_year(self) -> int:
        """Return the window's most recent year: the latest stored year, or the following one once it is closed."""
        return max(self.window.base_year(), self.latest_year())

    def retains(self) -> Column:
        """Return a predicate for rows within the retention window ending in the current year."""
        return F.col("ledger_year") > self.current_year() - HISTORY_YEARS

    def replace_years(self, lines_df: DataFrame, origin: str) -> None:
        """Overwrite the year partitions present in ``lines_df``. Missing columns are stored as null."""
        load_order = (
            F.col("load_order")
            if "load_order" in lines_df.columns
            else _generate_load_order()
        )
        ledger_df = conform_to_schema(
            lines_df, INPUT_TABLES["revenue_ledger"]
        ).withColumns({"origin": F.lit(origin), "place": load_order})
        self.table.replace_partitions(ledger_df, describe=self._index)

    def monthly_totals(self) -> DataFrame:
        """Return ``monthly_totals`` for all stored years, including expired ones. Only unindexed years are scanned."""
        index_by_year = self.table.properties().get("indexes", {})
        year_col = F.col("ledger_year")
        unindexed_df = monthly_totals(
            self.table.read().filter(~year_col.isin(*map(int, index_by_year)))
        )
        reader = self._indexes.spark.read.schema(unindexed_df.schema)
        years_by_index = {
            name: [int(year) for year in index_by_year if index_by_year[year] == name]
            for name in index_by_year.values()
        }
        indexed_dfs = [
            reader.parquet((self._indexes / name).uri).filter(year_col.isin(years))
            for name, years in years_by_index.items()
        ]
        return union_by_name(
            indexed_dfs
            if indexed_dfs and len(index_by_year) == len(self.table.partitions())
            else [*indexed_dfs, unindexed_df]
        )

    def active(self) -> DataFrame:
        """Return the rows within the retention window, with their ``year_offset`` from the current year."""
        active_df = self.table.read().filter(self.retains())
        return active_df.withColumn(
            "year_offset", self.current_year() - F.col("ledger_year")
        )

    def ordered_lines(self) -> DataFrame:
        """Return the active ledger lines, each with the unique ``load_order`` that "first seen" logic requires."""
        return conform_to_schema(
            self.active().withColumn("load_order", F.col("place")),
            INPUT_TABLES["revenue_ledger"],
        )

    def _index(
        self, written_df: DataFrame, year_partitions: Sequence[Partition]
    ) -> dict:
        """Write monthly totals for the newly loaded years and return the updated year-to-index table property."""
        index_name = uuid.uuid4().hex
        index_by_year = self.table.properties().get("indexes", {})
        if year_partitions:
            monthly_totals(written_df).write.parquet((self._indexes / index_name).uri)
        return {
            "indexes": index_by_year
            | {str(year): index_name for (year,) in year_partitions}
        }


def _generate_load_order() -> Column:
    """Generate a unique load order for lines exported without one, ordered by month and then by content hash.

    Each month is numbered in 16,384 hash buckets. Duplicate lines get consecutive numbers, deterministic across runs.
    """
    content_hash = F.expr(f"xxhash64({', '.join(REVENUE_LINE)})")
    bucket_id = F.expr("bigint(ledger_year) * 12 + ledger_month") * 2**14 + F.pmod(
        content_hash, F.lit(2**14)
    )
    return (
        2**62
        + bucket_id * 2**30
        + F.row_number().over(Window.partitionBy(bucket_id).orderBy(content_hash))
    )
