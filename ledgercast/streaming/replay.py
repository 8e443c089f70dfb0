"""Replay a stored table through an incremental job in arrival order to backfill the job's state."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.concurrency import map_concurrently
from ledgercast.sources.folders import Location, scratch_folder

DEFAULT_BATCH_COUNT = 3


def split_by_quantiles(
    df: DataFrame, order_column: str, count: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split ``df`` into up to ``count`` consecutive ranges of ``order_column`` with roughly equal row counts."""
    (quantiles,) = df.agg(
        F.percentile_approx(
            order_column, [(index + 1) / count for index in range(count)]
        )
    ).first()
    return _split_at_boundaries(df, order_column, sorted(set((quantiles or [])[:-1])))


def split_equal_width(
    df: DataFrame, order_column: str, count: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split ``df`` into ``count`` equal-width ranges of ``order_column``, using exact, deterministic boundaries."""
    low, high = (
        bound or 0 for bound in df.agg(F.min(order_column), F.max(order_column)).first()
    )
    return _split_at_boundaries(
        df,
        order_column,
        [low + (high - low) * index // count for index in range(1, count)],
    )


def replay(
    batches: Sequence[DataFrame], run_job: Callable[[Location], DataFrame]
) -> DataFrame:
    """Deliver batches to a landing folder one at a time, run the job after each, and return the last result.

    Each batch is staged and then moved in, as any producer must do, so the stream never reads a partial file.
    """
    spark = batches[0].sparkSession
    staging_dir = scratch_folder(spark, "staging")
    landing_dir = scratch_folder(spark, "inbox")
    batches_by_name = {
        f"delivery-{index}": batch_df for index, batch_df in enumerate(batches)
    }
    map_concurrently(
        spark,
        lambda name: batches_by_name[name].write.parquet((staging_dir / name).uri),
        batches_by_name,
    )
    for name in batches_by_name:
        (staging_dir / name).move_to(landing_dir / name)
        result_df = run_job(landing_dir)
    return result_df


def _split_at_boundaries(
    df: DataFrame, order_column: str, boundaries: Sequence[int]
) -> list[DataFrame]:
    batches, remaining_df = [], df
    for boundary in boundaries:
        batches.append(remaining_df.filter(F.col(order_column) <= boundary))
        remaining_df = df.filter(F.col(order_column) > boundary)
    return [*batches, remaining_df]
