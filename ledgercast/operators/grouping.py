"""Reduce each group to one row: the first, the last or the mode.

These use aggregations rather than window functions, so partial aggregation runs before the shuffle and
only a few rows per group reach the reducer, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_group(
    frame: DataFrame, keys: Sequence[str], order_col: str = "load_order"
) -> DataFrame:
    """Return the row with the lowest ``order_col`` in each group, preserving its null values."""
    return _select_row_per_group(frame, keys, order_col, F.min_by)


def last_row_per_group(
    frame: DataFrame, keys: Sequence[str], order_col: str = "load_order"
) -> DataFrame:
    """Return the row with the highest ``order_col`` in each group, preserving its null values."""
    return _select_row_per_group(frame, keys, order_col, F.max_by)


def _select_row_per_group(
    frame: DataFrame, keys: Sequence[str], order_col: str, agg_func
) -> DataFrame:
    values = F.struct(*(name for name in frame.columns if name not in keys))
    return (
        frame.groupBy(*keys)
        .agg(agg_func(values, order_col).alias("row"))
        .select(*keys, "row.*")
    )


def deduplicate_with_counts(
    frame: DataFrame, order_col: str = "load_order"
) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping the first row and counting occurrences in ``copies``."""
    dedup_cols = [name for name in frame.columns if name != order_col]
    deduplicated = frame.groupBy(*dedup_cols).agg(
        F.min(order_col).alias(order_col), F.count("*").alias("copies")
    )
    return deduplicated.select(*frame.columns, "copies")


def first_non_null(
    frame: DataFrame, keys: Sequence[str], order_col: str = "load_order"
) -> DataFrame:
    """Return one row per group with the first non-null value of each column, ordered by ``order_col``."""
    value_cols = [name for name in frame.columns if name not in (*keys, order_col)]
    return frame.groupBy(*keys).agg(
        *(
            F.min_by(name, F.when(F.col(name).isNotNull(), F.col(order_col))).alias(
                name
            )
            for name in value_cols
        )
    )


def group_modes(
    frame: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Return the most frequent non-null value of the string ``columns`` per group. Ties go to the lowest value.

    Rows are weighted by the ``weight`` column if given, and count once otherwise.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    counts = (
        frame.select(
            *keys,
            row_weight.alias("count"),
            F.posexplode(F.array(*columns)).alias("position", "value")
        )
        .groupBy(*keys, "position", "value")
        .agg(F.sum("count").alias("count"))
    )
    sort_key = F.when(F.col("value").isNotNull(), F.struct(-F.col("count"), "value"))
    return counts.groupBy(*keys).agg(
        *(
            F.min(F.when(F.col("position") == position, sort_key))["value"].alias(name)
            for position, name in enumerate(columns)
        )
    )
