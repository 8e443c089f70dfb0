"""Fit each model with MLlib from a table that holds the rows of many models.

The table is written once, partitioned by model and stage, so each model reads only its own files and a lost
executor costs only a re-read. Every fit is a distributed job whose task count scales with its row count.
Models are queued largest first, and several are fitted concurrently because a small model cannot
saturate the cluster on its own.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cached_property, partial
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.ml import vectors
from ledgercast.operators.frames import conform_to_schema, select_columns, union_by_name
from ledgercast.schemas import to_ddl
from ledgercast.sources.folders import Location, checkpoint, scratch_folder

# Approximate (min, max) rows per task. The minimum amortizes task startup overhead.
_ROWS_PER_TASK_RANGE = (10_000, 500_000)
_TARGET_TASK_COUNT = 32


@dataclass(frozen=True)
class Sample:
    """The dataset for one model and stage.

    ``label_totals`` holds the sum of each label. ``checksum`` covers all rows, excluding the model key columns.
    ``stored`` is the table of all models' samples, in which ``model_id`` and ``stage`` identify this partition.
    """

    folder: Location
    schema: StructType
    size: int = 0
    width: int = 0
    label_totals: Sequence[int | Decimal] = ()
    checksum: int = 0
    model_id: int = 0
    stage: str = ""
    stored: DataFrame | None = field(default=None, repr=False, compare=False)
    _ordering: Any = field(default_factory=Lock, repr=False, compare=False)

    def label_total(self, label_idx: int = 0) -> int | Decimal:
        return self.label_totals[label_idx] if self.size else 0

    def label_mean(self, label_idx: int = 0) -> float:
        return float(self.label_total(label_idx)) / max(self.size, 1)

    def rows(self) -> DataFrame:
        """Read the sample, converting ``features`` to an MLlib vector."""
        spark = self.folder.spark
        df = spark.read.schema(self.schema).parquet(
            *([self.folder.uri] if self.size else [])
        )
        return df.withColumn("features", vectors.as_vector(df))

    @property
    def tasks(self) -> int:
        """Number of partitions. MLlib samples per partition, so this depends on row count only, not cluster size."""
        max_tasks, min_tasks = (
            math.ceil(self.size / rows_per_task)
            for rows_per_task in _ROWS_PER_TASK_RANGE
        )
        return max(min_tasks, min(max_tasks, _TARGET_TASK_COUNT), 1)

    def for_fitting(self, *exprs: str) -> DataFrame:
        """Select the features and SQL ``exprs`` in a deterministic row order, so that seeded fits are reproducible.

        The rows are checkpointed once for all fits, because MLlib serializes their lineage for every tree level.
        """
        with self._ordering:
            return self._ordered.selectExpr("features", *exprs)

    @cached_property
    def _ordered(self) -> DataFrame:
        df = select_columns(
            self.rows(),
            ("row_hash", "features", "label", "labels", "fold"),
            strict=False,
        )
        partitioned_df = (
            df.repartition(self.tasks, "row_hash") if self.tasks > 1 else df.coalesce(1)
        )
        return checkpoint(partitioned_df.sortWithinPartitions("row_hash"))


@dataclass(frozen=True)
class ModelRows:
    """A model's key column values and its samples by stage."""

    key: Mapping[str, Any]
    samples: Mapping[str, Sample]
    no_rows: Sample

    def sample(self, stage: str) -> Sample:
        return self.samples.get(stage, self.no_rows)

    @property
    def content(self) -> frozenset[tuple[str, int, int]]:
        """Content fingerprint, equal for models with the same rows, features and labels in every stage."""
        return frozenset(
            (stage, sample.size, sample.checksum)
            for stage, sample in self.samples.items()
        )


def split_by_model(
    df: DataFrame,
    model_keys: Sequence[str],
    row_key: Sequence[str],
    labels: Sequence[Column] = (),
) -> list[ModelRows]:
    """Write ``df`` partitioned by model and stage, and list the models, largest first. ``row_key`` identifies a row."""
    folder = scratch_folder(df.sparkSession, "models") / "rows"
    df = df.withColumn("row_hash", row_hash(row_key))
    partition_cols = {"model_id": row_hash(model_keys), "sample": F.col("stage")}
    checksum = F.xxhash64(*(name for name in df.columns if name not in model_keys))
    stored_df = df.withColumns(
        {"width": vectors.width(df), "checksum": checksum, **partition_cols}
    )
    stored_df.hint("rebalance", *partition_cols).write.partitionBy(
        *partition_cols
    ).parquet(folder.uri)

    summary = F.struct(
        F.count("*").alias("size"),
        F.max("width").alias("width"),
        F.array(*map(F.sum, labels)).alias("label_totals"),
        F.bit_xor("checksum").alias("checksum"),
    )
    stored_df = df.sparkSession.read.schema(stored_df.schema).parquet(folder.uri)
    models = (
        stored_df.groupBy(F.struct(*model_keys).alias("key"), *partition_cols)
        .agg(summary.alias("summary"))
        .groupBy("key", "model_id")
        .agg(
            F.collect_list(F.struct("sample", "summary")).alias("samples"),
            F.sum("summary.size").alias("size"),
        )
        .collect()
    )

    def build_model_rows(model: Row) -> ModelRows:
        path = folder / f"model_id={model.model_id}"
        make_sample = partial(
            Sample, schema=df.schema, model_id=model.model_id, stored=stored_df
        )
        samples = {
            name: make_sample(path / f"sample={name}", stage=name, **stats.asDict())
            for name, stats in model.samples
        }
        return ModelRows(model.key.asDict(recursive=True), samples, make_sample(path))

    return [
        build_model_rows(model)
        for model in sorted(models, key=lambda model: (-model.size, model.model_id))
    ]


def group_equivalent_models(models: Iterable[ModelRows]) -> list[list[ModelRows]]:
    """Group models that differ only by key, preserving order. Fits are seeded, so each group needs only one fit.

    This happens, for example, when all of a zone's products are merged into a single cohort.
    """
    groups = defaultdict(list)
    for model in models:
        groups[model.content].append(model)
    return list(groups.values())


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the given columns, distinguishing which of them are null."""
    return F.xxhash64(F.to_json(F.struct(*columns)))


class ScoreCollector:
    """Collects the scores of many models in shared scratch storage, so each model can be released after scoring.

    The output schema is the columns of ``input_df`` followed by ``extra_columns``.
    """

    def __init__(self, input_df: DataFrame, extra_columns: Mapping[str, str]):
        self._folder = scratch_folder(input_df.sparkSession, "scores")
        self._schema = {**dict(input_df.dtypes), **extra_columns}

    def add(self, *score_dfs: DataFrame) -> None:
        combined_df = union_by_name(
            conform_to_schema(df, self._schema) for df in score_dfs
        )
        combined_df.write.parquet((self._folder / uuid.uuid4().hex).uri)

    def read(self) -> DataFrame:
        reader = self._folder.spark.read.schema(to_ddl(self._schema))
        return reader.parquet(self._folder.uri, recursiveFileLookup=True)


def build_model_metadata(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame of per-model metadata, such as hyperparameters or feature importances."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
