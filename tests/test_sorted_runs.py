"""Vector profiles computed from sorted runs match the statistics from counting every value."""

import numpy as np
import pyarrow as pa
import pytest

from ledgercast.ml import vectors
from tests.support import collect_sorted_tuples

FEATURE_EXPRESSIONS = (
    "id",
    "-id",
    "0",
    "id % 5",
    "id div 1001",
    "if(id % 7 < 2, hash(id), 0)",
    "if(id % 11 < 5, abs(hash(id) % 900), 0)",
    "if(id % 11 < 5, hash(id) / 7, 0)",
    "if(id % 97 = 0, id, 0)",
    "if(id < 80, 1e9 + id, pmod(hash(id), 1000))",
)


@pytest.fixture(scope="module")
def rows(spark):
    """Feature rows skewed across models. Some features have all their highest values in one partition."""
    return spark.range(0, 6000, numPartitions=7).selectExpr(
        "CASE WHEN id = 0 THEN 'one' WHEN id < 9 THEN 'few' WHEN id % 3 = 0 THEN '' END AS model",
        "id % 2 = 0 AS trains",
        f"CAST(array({', '.join(FEATURE_EXPRESSIONS)}) AS array<double>) AS features",
    )


def test_groups_all_rows_into_bounded_chunks_by_model():
    row_ids = np.arange(45_000)
    features = pa.ListArray.from_arrays(
        np.arange(45_001) * 120, np.repeat(row_ids, 120).astype(float)
    )
    table = pa.table(
        {"model_key": np.where(row_ids % 9, "large", "small"), "features": features}
    )
    chunks = [
        (model, columns[0])
        for model, columns in vectors.iter_matrices_by_model(table.to_batches(1000))
    ]
    assert len(chunks) < 9 and max(len(values) for _, values in chunks) == 10_000
    for model_key, mask in (("large", row_ids % 9 > 0), ("small", row_ids % 9 == 0)):
        assert np.array_equal(
            np.concatenate([values for model, values in chunks if model == model_key]),
            row_ids[mask],
        )
