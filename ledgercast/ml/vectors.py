"""MLlib vector helpers for DataFrames and executor-side code.

Most clients are inactive in most quarters, so the features are sparse.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPARSE_VECTOR_TAG = 0
_VECTOR_ARROW_TYPE = to_arrow_type(VectorUDT.sqlType())

# Bytes a task buffers before grouping its rows by model, and the maximum number of a model's rows densified at once.
_GATHERED_BYTES, _MATRIX_ROWS = 2**25, 10_000

# Entries of a batch in coordinate (COO) format: row indices, feature positions and values.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def has_vectors(rows: DataFrame) -> bool:
    """Return whether the ``features`` column holds vectors rather than arrays."""
    return isinstance(rows.schema["features"].dataType, VectorUDT)


def as_vector(rows: DataFrame) -> Column:
    return F.col("features") if has_vectors(rows) else array_to_vector("features")


def as_array(rows: DataFrame) -> Column:
    return vector_to_array("features") if has_vectors(rows) else F.col("features")


def features_for_arrow(rows: DataFrame) -> Column:
    """Return the ``features`` column in a format that ``to_feature_matrix`` accepts."""
    return (
        F.unwrap_udt("features")
        if has_vectors(rows)
        else F.col("features").cast("array<double>")
    )


def width(rows: DataFrame) -> Column:
    if not has_vectors(rows):
        return F.size("features")
    vector_struct = F.unwrap_udt("features")
    return F.coalesce(vector_struct["size"], F.size(vector_struct["values"]))


def explode_nonzero_features(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per nonzero feature, with its ``keys``, ``position`` and ``value``.

    Each input row also emits a sentinel at position -1 holding its feature count, so the same pass can count zeros.
    """
    vector_struct = F.unwrap_udt("features")
    values = vector_struct["values"] if has_vectors(rows) else F.col("features")
    positions = (
        vector_struct["indices"]
        if has_vectors(rows)
        else F.lit(None).cast("array<int>")
    )
    width_and_values = F.concat(F.array(width(rows)), values)
    entries_df = rows.select(
        *keys, positions.alias("positions"), width_and_values.alias("counted")
    )
    entries_df = entries_df.select(
        *keys, "positions", F.posexplode("counted").alias("place", "value")
    ).where("value != 0")
    return entries_df.select(
        *keys,
        F.expr("coalesce(get(positions, place - 1), place - 1) AS position"),
        "value",
    )


def compress(rows: DataFrame, size: int) -> DataFrame:
    """Convert feature arrays of length ``size`` to vectors, using the sparse format wherever it is smaller."""
    dense_col = array_to_vector("features").alias(
        "dense", metadata={"ml_attr": {"num_attrs": size}}
    )
    assembled_df = VectorAssembler(inputCols=["dense"], outputCol="compact").transform(
        rows.select("*", dense_col)
    )
    compact_col = F.col("compact").alias("features", metadata={"ml_attr": {}})
    return assembled_df.select(
        *(compact_col if name == "features" else name for name in rows.columns)
    )


def to_feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert equal-length arrays or vectors to a dense matrix with one row per feature. Runs on executors."""
    if not pa.types.is_struct(features.type):
        return features.flatten().to_numpy().reshape(len(features), -1).T.copy()
    type_tags, sizes, positions, values = features.flatten()
    counts = values.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(features)), counts)
    feature_indices = (
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices]
    )
    feature_indices[(type_tags.to_numpy() == _SPARSE_VECTOR_TAG)[row_indices]] = (
        positions.flatten().to_numpy()
    )
    matrix = np.zeros((sizes[0].as_py() or counts[0], len(features)))
    matrix[feature_indices, row_indices] = values.flatten().to_numpy()
    return matrix


def iter_matrices_by_model(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield all ``features`` as matrices of bounded size, each for a single ``model_key``. Runs on executors.

    See ``to_feature_matrix`` for the layout. A single batch has only a few rows for most models, so batches are
    coalesced first.
    """
    for table in _coalesce_batches(batches):
        models = table["model_key"].combine_chunks().dictionary_encode()
        features = table["features"].combine_chunks()
        codes = models.indices.to_numpy()
        for code, model in enumerate(models.dictionary.to_pylist()):
            row_indices = np.flatnonzero(codes == code)
            for start in range(0, len(row_indices), _MATRIX_ROWS):
                yield model, to_feature_matrix(
                    features.take(row_indices[start : start + _MATRIX_ROWS])
                )


def build_sparse_vectors(
    sizes: np.ndarray, chunks: Iterable[SparseEntries]
) -> pa.StructArray:
    """Build one sparse vector per element of ``sizes``. Runs on executors.

    Each row's entries must be ordered by position.
    """
    row_indices, positions, values = map(
        np.concatenate, zip((np.empty(0, int),) * 3, *chunks)
    )
    order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(len(sizes) + 1))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, column[order])
        for column in (positions, values)
    )
    fields = [np.full(len(sizes), _SPARSE_VECTOR_TAG), sizes, *list_arrays]
    return pa.StructArray.from_arrays(
        fields, [field.name for field in _VECTOR_ARROW_TYPE]
    ).cast(_VECTOR_ARROW_TYPE)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _GATHERED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
