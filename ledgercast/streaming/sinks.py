"""Exactly-once sinks. Each stores its checkpoint alongside its data and returns a writer that is ready to start."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgercast.operators.frames import cached
from ledgercast.operators.joins import join_null_safe
from ledgercast.sources.folders import Location
from ledgercast.sources.keyed_tables import BATCH_COLUMN, KeyedTable
from ledgercast.sources.published import PublishedTable

Transform = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR = "_progress"


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. To keep running, set a trigger and call ``start`` instead."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_parquet(stream_df: DataFrame, folder: Location) -> DataStreamWriter:
    """Append to a Parquet folder. Spark's commit log hides the files of uncommitted batches from readers."""
    return stream_df.writeStream.format("parquet").options(
        path=folder.uri, checkpointLocation=(folder / _CHECKPOINT_DIR).uri
    )


def append_to_tables(
    stream_df: DataFrame,
    prepare: Transform,
    outputs: Sequence[tuple[PublishedTable, Transform]],
) -> DataStreamWriter:
    """Prepare each micro-batch once, then apply each output's transform and append the result to its table.

    The tables are partitioned by ``BATCH_COLUMN``, so a batch replayed after a restart overwrites its own partition.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(prepare(batch_df)) as prepared_df:
            for table, transform in outputs:
                table.replace_partitions(
                    transform(prepared_df).withColumn(
                        BATCH_COLUMN, F.lit(batch_id).cast("long")
                    )
                )

    return _build_foreach_batch_writer(stream_df, outputs[0][0], append_batch)


def upsert_small_aggregate(
    aggregate_df: DataFrame, table: PublishedTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert the changed rows of a small streaming aggregate by rewriting the table. The write is idempotent."""

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        with cached(updates_df) as df:
            if table.exists():
                df = df.unionByName(
                    join_null_safe(table.read(), updates_df, keys, "left_anti")
                )
            table.replace(df.hint("rebalance"))

    return _build_foreach_batch_writer(aggregate_df, table, upsert_batch).outputMode(
        "update"
    )


def upsert_large_aggregate(
    aggregate_df: DataFrame,
    table: KeyedTable,
    change_logs: Sequence[tuple[PublishedTable, Transform]] = (),
) -> DataStreamWriter:
    """Upsert a large streaming aggregate, writing only the rows that each micro-batch changed.

    Each table in ``change_logs`` is partitioned by ``BATCH_COLUMN`` and receives its transform of the batch's
    ``KeyedTable.changes``. This happens within the batch, so no change is compacted before it is logged, and a
    replayed batch overwrites its own entries.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, batch_id)
        for change_log, transform in change_logs:
            change_log.replace_partitions(transform(table.changes(batch_id)))

    return _build_foreach_batch_writer(
        aggregate_df, table.batches, upsert_batch
    ).outputMode("update")


def _build_foreach_batch_writer(
    stream_df: DataFrame,
    table: PublishedTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    return stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", (table.folder / _CHECKPOINT_DIR).uri
    )
