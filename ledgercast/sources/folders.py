"""Utilities for paths on any Spark-accessible file system and for the shared scratch space."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators.frames import estimated_bytes
from ledgercast.session import derive_session

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SPLIT_BYTES_SETTING = "spark.ledgercast.splitBytes"
_SPLIT_BYTES = 2**24


@dataclass(frozen=True)
class Location:
    """A path or URI, accessed through the session's Hadoop file systems and their credentials."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, which does not depend on the cluster's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """List the sorted names matching a glob, optionally only the ``last`` N. Empty if the folder is missing."""
        file_system, path = (self / pattern)._resolve()
        entries = file_system.globStatus(path) or ()
        start = 0 if last is None else max(len(entries) - last, 0)
        return [
            entries[index].getPath().getName() for index in range(start, len(entries))
        ]

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        if not file_system.mkdirs(path):
            raise OSError(f"cannot create {self.uri}")

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}")
        temp_file.write_bytes(text.encode())
        temp_file.move_to(self)

    def write_bytes(self, data: bytes) -> None:
        """Write a small file, failing if it already exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(data)
        finally:
            stream.close()


_scratch_scope: ContextVar[list[Location]] = ContextVar("scratch_scope")


def _scratch_root(spark: SparkSession) -> Location:
    """Return the configured shared checkpoint directory. Only local sessions fall back to a temporary one."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgercast-"))
        root = spark.sparkContext.getCheckpointDir()
    return Location(spark, root)


def scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty folder in the shared scratch space. It is deleted when the application exits."""
    folder = _scratch_root(spark) / f"ledgercast-{purpose}-{uuid.uuid4().hex}"
    folder.make_folder()
    file_system, path = folder._resolve()
    file_system.deleteOnExit(path)
    _scratch_scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within this context on exit.

    Long-running sessions can wrap each job in a scope. DataFrames materialized inside it cannot be read afterwards.
    """
    token = _scratch_scope.set(created_folders := [])
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for file_system, path in (folder._resolve() for folder in created_folders):
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


def split_bytes(spark: SparkSession) -> int:
    """Return the input split size: the on-disk bytes of a ledger or matrix that one task reads."""
    return int(spark.conf.get(SPLIT_BYTES_SETTING, str(_SPLIT_BYTES)))


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run ``read_fn`` with at most ``split_bytes`` or one row group per task, without changing the session config.

    Revenue lines and their features grow to about 15 times their on-disk size when a task groups or sorts them, so
    Spark's default splits of up to 128 MB cause spills.
    """
    df = read_fn(spark)
    max_split_bytes = split_bytes(spark)
    session_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if (
        min(
            session_split_bytes,
            estimated_bytes(df) // spark.sparkContext.defaultParallelism,
        )
        <= max_split_bytes
    ):
        return df
    # A scan uses the split config of the session that created it, and a union runs in the session of its first input.
    return df.limit(0).union(
        read_fn(
            derive_session(
                spark, {"spark.sql.files.maxPartitionBytes": str(max_split_bytes)}
            )
        )
    )


def materialize(
    frame: DataFrame, purpose: str, small_splits: bool = False
) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so several steps can reuse it.

    Unlike caching, this survives executor loss and truncates the lineage. Each consumer scans only the columns it
    needs, and Spark knows the actual size when deciding whether to broadcast the DataFrame.
    If ``small_splits`` is set, the data is read back with ``read_in_small_splits``.
    """
    target = scratch_folder(frame.sparkSession, purpose) / "rows"
    frame.write.parquet(target.uri)

    def read(spark: SparkSession) -> DataFrame:
        return spark.read.schema(frame.schema).parquet(target.uri)

    return (
        read_in_small_splits(frame.sparkSession, read)
        if small_splits
        else read(frame.sparkSession)
    )


def materialize_buckets(
    frame: DataFrame,
    purpose: str,
    bucket_key: str,
    compression: str = "snappy",
    buckets: int | None = None,
) -> DataFrame:
    """Like ``materialize``, but bucketed by ``bucket_key``, so grouping or joining on it does not shuffle these rows.

    Defaults to one bucket per shuffle partition. Every task writes one file for each bucket it has rows for, so the
    DataFrame should be partitioned by the key or have few keys per task.
    """
    spark = frame.sparkSession
    table_name = f"ledgercast_{uuid.uuid4().hex}"
    target = scratch_folder(spark, purpose) / "rows"
    writer = frame.write.bucketBy(
        buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), bucket_key
    )
    writer.saveAsTable(
        table_name, "parquet", path=target.qualified(), compression=compression
    )
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame retains the resolved catalog metadata, and dropping an external table does not delete its files.
        spark.sql(f"DROP TABLE {table_name}")


def estimate_bucket_count(frame: DataFrame, bucket_bytes: int) -> int:
    """Estimate the bucket count: one per ``bucket_bytes`` of source data, and at least one per shuffle partition.

    Uses plan statistics, so no data is read. Sources of unknown size are treated as empty.
    """
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    sources = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    estimated_buckets = (
        sum(size for size in sizes if size < sql_conf.defaultSizeInBytes())
        // bucket_bytes
    )
    return min(
        max(estimated_buckets, sql_conf.defaultNumShufflePartitions()),
        sql_conf.bucketingMaxBuckets(),
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory to the shared scratch space, unless one is already set."""
    sc = spark.sparkContext
    root = _scratch_root(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.uri)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared scratch space, truncating lineage but keeping partitions and their row order."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def output_folder(spark: SparkSession, uri: str | None) -> Location:
    """Return the folder at ``uri``, defaulting to scratch space for callers that only need the returned rows."""
    return Location(spark, uri) if uri else scratch_folder(spark, "output")
