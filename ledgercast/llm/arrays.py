"""Array helpers for executor-side code, and Arrow batch size configuration."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap, in buffers that outlive the task. A text that exceeds the
    limit is still delivered intact.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit`` each. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, bounding a task's working memory by byte size rather than row count.

    Workers are reused across tasks, so unused Arrow memory is released to the OS after the last slice.
    """
    yield from slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)
    pa.default_memory_pool().release_unused()


def run_starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run when the runs are concatenated."""
    return np.cumsum(sizes) - sizes


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index for each element of the concatenated runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def offsets_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return the offset within its run for each element of the concatenated runs."""
    return np.arange(sizes.sum()) - np.repeat(run_starts(sizes), sizes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and the byte length of each."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)
