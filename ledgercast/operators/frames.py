"""Generic DataFrame helpers for column selection, type casting and row filtering."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgercast.errors import MissingColumnsError
from ledgercast.functions.parsing import parse_as
from ledgercast.functions.text import coalesce_false


def require_columns(
    frame: DataFrame, columns: Iterable[str], table_label: str = "the table"
) -> DataFrame:
    """Return ``frame`` unchanged, or raise ``MissingColumnsError`` listing all missing ``columns``."""
    existing_cols = set(frame.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{table_label} lacks the columns: {', '.join(missing_cols)}"
        )
    return frame


def select_columns(
    frame: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Select ``columns`` in the given order. If not ``strict``, skip missing ones and keep the DataFrame's order."""
    if strict:
        return require_columns(frame, columns).selectExpr(
            *(f"`{name}`" for name in columns)
        )
    return select_columns(frame, [name for name in frame.columns if name in columns])


def select_matching(
    frame: DataFrame, pattern: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and any column whose name contains a match for the regex ``pattern``."""
    return select_columns(
        frame,
        [name for name in frame.columns if name in keep or re.search(pattern, name)],
    )


def normalize_column_names(
    frame: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Rename columns using a case-insensitive header-to-name mapping. Unmapped columns are lowercased."""
    by_header = {header.lower(): name for header, name in column_mapping.items()}
    return frame.toDF(
        *(by_header.get(column.lower(), column.lower()) for column in frame.columns)
    )


def conform_to_schema(frame: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Missing columns are added as nulls."""
    existing_cols = set(frame.columns)
    return frame.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


def coerce_types(
    frame: DataFrame, types: Mapping[str, str], bad_integer: int | None = None
) -> DataFrame:
    """Parse string columns as ``types``. Invalid values become null, or ``bad_integer`` in integer columns."""
    require_columns(frame, types)
    parsed = {
        name: parse_as(F.col(name), sql_type)
        for name, sql_type in types.items()
        if sql_type != "string"
    }
    typed = frame.withColumns(parsed)
    integer_cols = [
        name for name, sql_type in types.items() if sql_type in ("int", "bigint")
    ]
    return typed if bad_integer is None else typed.fillna(bad_integer, integer_cols)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def exclude_where(
    frame: DataFrame, condition: Column, observation: Observation | None = None
) -> DataFrame:
    """Drop rows where ``condition`` is true, keeping those where it is false or null.

    If given, ``observation`` records ``excluded_rows`` during the first action on the result, without a second pass.
    """
    if observation is not None:
        frame = frame.observe(observation, F.count_if(condition).alias("excluded_rows"))
    return frame.filter(~coalesce_false(condition))


def filter_by_values(frame: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows where ``column`` is in ``values``. Nulls never match."""
    return frame.filter(F.col(column).isin(*values))


def drop_values(
    frame: DataFrame, column: str, values: Sequence[str] | DataFrame
) -> DataFrame:
    """Drop rows where ``column`` is in ``values``, keeping nulls. A long list can be a DataFrame with that column."""
    if isinstance(values, DataFrame):
        return select_columns(
            frame.join(values.select(column), column, "left_anti"), frame.columns
        )
    return exclude_where(frame, F.col(column).isin(*values))


def estimated_bytes(stored: DataFrame) -> int:
    """Return the optimizer's size estimate for a stored table, without reading any data."""
    return int(str(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def use_all_cores(stored: DataFrame, spread_by: str) -> DataFrame:
    """Repartition a stored table by ``spread_by`` only if it has fewer input partitions than there are cores.

    Intended for rows that compress well but are expensive to process, such as whole text files.
    """
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return (
        stored
        if stored.rdd.getNumPartitions() >= cores
        else stored.repartition(cores, spread_by)
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lineage is kept, so it can be recomputed after executor loss."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
