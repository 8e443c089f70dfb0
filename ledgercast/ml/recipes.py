"""Fitted per-model preprocessing recipes and their application to feature windows.

A recipe is about the size of a feature list, so recipes are serialized in task closures, like fitted models. This
avoids a join and is unaffected by data skew between models. Model inputs are produced as sparse vectors.
"""

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.ml.vectors import (
    SparseEntries,
    to_feature_matrix,
    features_for_arrow,
    build_sparse_vectors,
)

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class InputSpec(NamedTuple):
    """A model input: the mean of the window features at indices ``members``, either raw, sparsity-encoded or banded.

    Bands are log-scale bins: two per factor of e, or about 64 between minus and plus ten million. MLlib only
    considers splits at quantiles. In a mostly zero column nearly all of those fall on the smallest amounts, so without
    banding the model could not distinguish between the large clients that dominate the total.
    """

    name: str
    members: Sequence[int]
    encoding: str | None = None
    p99: float | None = None

    def encode(self, means: np.ndarray) -> np.ndarray:
        if self.encoding is None:
            return means
        if self.encoding == "log":
            return np.log(np.abs(means) + 0.001) * np.sign(means + 0.0001)
        if self.encoding == "band":
            return np.sign(means) * np.ceil(np.log1p(np.abs(means)) * 2)
        in_tail = means > self.p99 if self.encoding in ("bins", "signed_bins") else 0
        return (means > 0) * (1.0 + in_tail) - (means < 0) * (
            self.encoding in ("sign", "signed_bins")
        )


@dataclass(frozen=True)
class Recipe:
    """A model's numeric ``inputs``, followed by the one-hot encoded ``levels`` of each categorical column."""

    inputs: Sequence[InputSpec] = ()
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Recipe":
        data = json.loads(text)
        return cls([InputSpec(**spec) for spec in data["inputs"]], data["levels"])

    def to_json(self) -> str:
        return json.dumps(
            {"inputs": [spec._asdict() for spec in self.inputs], "levels": self.levels}
        )

    @property
    def width(self) -> int:
        return len(self.inputs) + sum(map(len, self.levels.values()))

    def lineage(self, feature_names: Sequence[str]) -> list[dict]:
        """Return the sources and encoding of each input position, given the window's ``feature_names``."""
        numeric = [
            {**spec._asdict(), "sources": [feature_names[i] for i in spec.members]}
            for spec in self.inputs
        ]
        indicators = [
            {
                "name": f"{category}={level}",
                "encoding": "indicator",
                "sources": [category],
            }
            for category, levels in self.levels.items()
            for level in levels
        ]
        return [
            {"position": position, **entry}
            for position, entry in enumerate(numeric + indicators)
        ]

    def cells(
        self,
        windows: pa.Array,
        categories: Mapping[str, pa.Array],
        decimals: int | None,
    ) -> Iterator[SparseEntries]:
        """Yield the nonzero input entries. Null, baseline and unseen category levels produce no entry."""
        matrix = to_feature_matrix(windows)
        scale_factor = 10.0 ** (decimals or 0)
        if decimals is not None:
            matrix = np.rint(matrix * scale_factor)
        if self.inputs:
            yield _encode_means(
                self.inputs, _compute_means(self.inputs, matrix, scale_factor)
            )
        offset = len(self.inputs)
        for category, levels in self.levels.items():
            level_indices = (
                pc.index_in(categories[category], pa.array(levels, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            row_indices = np.flatnonzero(level_indices >= 0)
            yield row_indices, offset + level_indices[row_indices], np.ones(
                len(row_indices)
            )
            offset += len(levels)


def model_key(keys: Sequence[str]) -> Column:
    """Serialize the key columns that identify a row's model as JSON."""
    return F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}).alias("model_key")


def apply_recipes(
    df: DataFrame,
    recipes: Mapping[str, Recipe],
    key: Column,
    decimals: int | None = None,
) -> DataFrame:
    """Transform each row's ``features`` with the recipe for its ``key``. Rows without a recipe get an empty vector.

    If ``decimals`` is set, amounts are scaled to whole numbers before summing, so the sums are exact.
    """
    categories = sorted(
        {category for recipe in recipes.values() for category in recipe.levels}
    )

    def preprocess(
        keys: pa.Array, windows: pa.Array, *category_arrays: pa.Array
    ) -> pa.Array:
        models = keys.dictionary_encode()
        sizes = np.zeros(len(keys), int)
        chunks = []
        for code, model in enumerate(models.dictionary.to_pylist()):
            recipe, row_indices = recipes.get(model, Recipe()), np.flatnonzero(
                models.indices.to_numpy() == code
            )
            levels = {
                category: values.take(row_indices)
                for category, values in zip(categories, category_arrays)
            }
            chunks += [
                (row_indices[idx], *entries)
                for idx, *entries in recipe.cells(
                    windows.take(row_indices), levels, decimals
                )
            ]
            sizes[row_indices] = recipe.width
        return build_sparse_vectors(sizes, chunks)

    preprocess_udf = F.arrow_udf(preprocess, VectorUDT())
    return df.withColumn(
        "features", preprocess_udf(key, features_for_arrow(df), *categories)
    )


def _compute_means(
    inputs: Sequence[InputSpec], matrix: np.ndarray, scale_factor: float
) -> np.ndarray:
    """Return one row of means per input. Step n adds every input's n-th member, which preserves summation order."""
    sizes = np.array([len(spec.members) for spec in inputs])
    members = np.array([member for spec in inputs for member in spec.members])
    offsets = sizes.cumsum() - sizes
    sums = matrix[members[offsets]]
    for step in range(1, sizes.max()):
        active = np.flatnonzero(sizes > step)
        sums[active] += matrix[members[offsets[active] + step]]
    sums /= scale_factor
    sums /= sizes[:, None]
    return sums


def _encode_means(inputs: Sequence[InputSpec], means: np.ndarray) -> SparseEntries:
    """Encode the input means and return the nonzero entries. Only the log encoding maps zero to a nonzero value."""
    encodings = np.array([spec.encoding or "" for spec in inputs])
    p99 = np.array([spec.p99 for spec in inputs], float)
    flat_indices = np.flatnonzero((means != 0) | (encodings == "log")[:, None])
    (positions, row_indices), values = np.divmod(
        flat_indices, means.shape[1]
    ), means.take(flat_indices)
    # Use one spec per encoding to encode all of its entries at once, passing p99 as a per-entry array.
    for encoding, spec in {
        spec.encoding: spec for spec in inputs if spec.encoding
    }.items():
        indices = np.flatnonzero((encodings == encoding)[positions])
        values[indices] = spec._replace(p99=p99[positions[indices]]).encode(
            values[indices]
        )
    nonzero = np.flatnonzero(values != 0)
    return row_indices[nonzero], positions[nonzero], values[nonzero]
