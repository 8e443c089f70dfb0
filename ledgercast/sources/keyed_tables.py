"""Merge-on-read tables keyed by client or company, where upsert cost scales with the changes, not the table size.

Each batch of changed rows is appended as a partition, and reads return the latest row per key. Once enough batches
accumulate and the later ones together reach the size of the first, they are compacted into one. Compaction rewrites
at most twice the bytes ingested since the previous compaction.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.operators.grouping import last_row_per_group
from ledgercast.operators.joins import join_null_safe
from ledgercast.sources.folders import Location
from ledgercast.sources.published import PublishedTable

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class KeyedTable:
    """A table deduplicated on ``keys``, keeping the row with the highest ``version`` (by default, the latest batch)."""

    folder: Location
    keys: Sequence[str]
    version: str = BATCH_COLUMN
    batches_before_folding: int = 16

    @property
    def batches(self) -> PublishedTable:
        return PublishedTable(self.folder, partition_by=(BATCH_COLUMN,))

    def read(self) -> DataFrame:
        return last_row_per_group(self.batches.read(), self.keys, self.version).drop(
            BATCH_COLUMN
        )

    def changes(self, start_batch_id: int = 0) -> DataFrame:
        """Return the change feed from ``start_batch_id`` on: the keys and their row ``before`` and ``after`` each batch.

        ``before`` is null for inserts, and no-op updates are omitted. Compacted batches appear as a single batch of
        inserts, so requesting only part of the compacted range raises a ``LookupError``.
        """
        if (
            0
            < start_batch_id
            <= (compacted_through := self.batches.properties().get("folded_through", 0))
        ):
            raise LookupError(
                f"the batches of {self.folder.uri} up to {compacted_through} have been folded into one"
            )
        batches_df = self.batches.read()
        in_batch_range = F.col(BATCH_COLUMN) >= start_batch_id
        affected_df = join_null_safe(
            batches_df,
            batches_df.filter(in_batch_range).select(*self.keys),
            self.keys,
            "left_semi",
        )
        latest_row = F.max_by(
            F.struct(*batches_df.drop(*self.keys, BATCH_COLUMN).columns), self.version
        )
        running_window = Window.partitionBy(*self.keys).orderBy(BATCH_COLUMN)
        preceding_window = running_window.rangeBetween(Window.unboundedPreceding, -1)
        row_images = {
            "before": latest_row.over(preceding_window),
            "after": latest_row.over(running_window),
        }
        changes_df = affected_df.withColumns(row_images).filter(
            in_batch_range & ~F.col("before").eqNullSafe(F.col("after"))
        )
        return changes_df.select(*self.keys, BATCH_COLUMN, *row_images).distinct()

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Write rows as the next batch, or under a stream's increasing ``batch_id`` so that replays are idempotent."""
        stored_ids = [stored_id for (stored_id,) in self.batches.partitions()]
        batch_id = max(stored_ids, default=-1) + 1 if batch_id is None else batch_id
        if (
            batch_id not in stored_ids
            and len(stored_ids) >= self.batches_before_folding
        ):
            base_size, *delta_sizes = (
                (self.folder / f"{BATCH_COLUMN}={stored_id}").size()
                for stored_id in stored_ids
            )
            if sum(delta_sizes) >= base_size:
                compacted_df = self.read().withColumn(
                    BATCH_COLUMN, F.lit(stored_ids[-1]).cast("long")
                )
                self.batches.replace(compacted_df, folded_through=stored_ids[-1])
        self.batches.replace_partitions(
            updates_df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        )
