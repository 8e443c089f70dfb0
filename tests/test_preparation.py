"""Tests for feature windows, correlation groups and encodings against per-model brute-force implementations."""

import itertools
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import settings
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql import functions as F

from ledgercast.book import Book
from ledgercast.features.matrices import ENTITY_KEYS, build_product_csr_panel
from ledgercast.functions.periods import Quarter
from ledgercast.ml.recipes import InputSpec, Recipe, apply_recipes
from ledgercast.ml.windows import FeatureTable, renewal_windows
from ledgercast.plans import training
from ledgercast.plans.sql import load_statement
from ledgercast.sources.published import PublishedTable
from tests.support import (
    create_df,
    make_revenue_line,
    arrow_to_rows,
    run_sql,
    table,
    collect_sorted_tuples,
    values,
    group_connected_pairs,
    write_dataset,
)


@pytest.fixture(scope="module")
def window_values(awkward_book) -> dict:
    """Return the expected forecast windows from the reference SQL, with each row's values keyed by feature name."""
    windows = defaultdict(dict)
    for row in run_sql(load_statement("window_values"), awkward_book).to_pylist():
        windows[row["client_number"], row["product_line_nm"], row["stage"]][
            row["feature"]
        ] = row["amount"]
    return windows


@pytest.fixture(scope="module")
def expected_groups(awkward_book) -> dict:
    pairs_by_product = defaultdict(list)
    for row in run_sql(load_statement("correlated_pairs"), awkward_book).to_pylist():
        pairs_by_product[row["product_line_nm"]].append(
            (row["feature_a"], row["feature_b"])
        )
    return {
        product: group_connected_pairs(
            sorted(pairs, key=lambda pair: [(name[-1], name) for name in pair])
        )
        for product, pairs in pairs_by_product.items()
    }


@pytest.mark.query(training.forecast_training_windows, "awkward_book")
def test_forecast_windows_and_labels_match_reference(result, window_values):
    rows = result.rows.to_pylist()
    assert len(rows) == len(window_values)
    for row in rows:
        client, product, stage = (
            row.pop(key) for key in ("client_number", "product_line_nm", "stage")
        )
        next_year_window = window_values.get(
            (client, product, {"tune": "refit", "refit": "score"}.get(stage)), {}
        )
        for horizon in range(4):
            assert row.pop(f"label_h{horizon}") == next_year_window.get(
                f"renewal_revenue_p{3 - horizon}"
            )
        assert row == window_values[client, product, stage]


@pytest.mark.query(training.correlated_groups, "awkward_book")
def test_correlated_groups_match_reference(result, expected_groups):
    actual = arrow_to_rows(result.rows)
    expected = [
        (product, group_id, feature, len(group))
        for product, groups in expected_groups.items()
        for group_id, group in enumerate(groups, 1)
        for feature in group
    ]
    assert len(actual) == len(expected) and set(actual) == set(expected)


@pytest.mark.query(training.collapse_correlated, "awkward_book")
def test_collapse_correlated_uses_training_groups(
    result, window_values, expected_groups
):
    actual = arrow_to_rows(result.rows)
    expected = {
        (client, product, stage, group_id): float(sum(map(row.get, group))) / len(group)
        for (client, product, stage), row in window_values.items()
        for group_id, group in enumerate(expected_groups.get(product, []), 1)
        if stage != "tune"
    }
    assert (
        len(actual) == len(expected)
        and {row[:-1]: row[-1] for row in actual} == expected
    )
    lineage = (
        PublishedTable(result.output / "reduced_lineage")
        .read()
        .where("product_line_nm = 'Surety'")
        .collect()
    )
    assert len({source for row in lineage for source in row.sources}) == 64


def test_windows_do_not_leak_label_year_or_open_quarter(spark, tmp_path):
    closed_quarter_lines = [
        make_revenue_line(year, month, year)
        for year in range(2021, 2026)
        for month in (1, 2, 3)
    ]
    book = Book(
        spark,
        write_dataset(
            tmp_path,
            revenue_ledger=[*closed_quarter_lines, make_revenue_line(2025, 4, 9999)],
        ),
    )

    def get_years_by_stage(windows_df):
        return {
            row.stage: {amount / 3 for amount in row.features if amount}
            for row in windows_df.collect()
        }

    forecast = training.revenue_windows(book)
    renewal = training.csr_windows(book)
    assert get_years_by_stage(forecast.rows) == {
        "tune": {2022, 2023},
        "refit": {2023, 2024},
        "score": {2024, 2025},
    }
    assert get_years_by_stage(renewal.rows) == {
        "tune": {2021, 2022},
        "refit": {2022, 2023},
        "score": {2023, 2024},
    }


@pytest.mark.parametrize(
    ("size_from_features", "size"), [(False, "small"), (True, "large")]
)
def test_client_size_for_churned_client(spark, size_from_features, size):
    lines_df = table(
        spark, "revenue_ledger", [make_revenue_line(2023, 1, 300_000)]
    ).withColumn("recurring", F.lit(True))
    windows = renewal_windows(
        build_product_csr_panel(lines_df, Quarter(2025, 1)),
        2025,
        size_from_features=size_from_features,
    )
    assert collect_sorted_tuples(
        windows.stages("refit").rows, "client_size", "labels"
    ) == [(size, [0] * 5)]


def pad_with_zeros(*numbers) -> list[float]:
    return [*map(float, numbers), *[0.0] * (200 - len(numbers))]


ENCODING_CASES = [
    (pad_with_zeros(*range(1, 10)), None, "drop"),
    (pad_with_zeros(*[1, 2, 3, 4] * 40), None, "drop"),
    (pad_with_zeros(*range(1, 150)), pad_with_zeros(1, 2), "drop"),
    (pad_with_zeros(*range(1, 11)), None, "binary"),
    (pad_with_zeros(-1, *range(1, 79)), None, "sign"),
    (pad_with_zeros(*range(1, 81)), None, "log"),
    (pad_with_zeros(-1, *range(1, 81)), None, "signed_bins"),
    (pad_with_zeros(-1, *range(1, 120)), pad_with_zeros(*range(1, 121)), "bins"),
    (pad_with_zeros(*range(1, 121)), pad_with_zeros(*range(1, 50)), "binary"),
    (pad_with_zeros(*range(1, 122)), None, "log"),
]


def encode(column: np.ndarray, encoding: str, p99: float) -> np.ndarray:
    if encoding == "log":
        return np.log(np.abs(column) + 0.001) * np.sign(column + 0.0001)
    bins = (column > 0) * (1.0 + ((column > p99) & (encoding != "binary")))
    return bins - ((column < 0) & (encoding == "signed_bins"))


def test_windows_are_compressed_and_model_inputs_are_sparse(spark):
    rows = [
        ("idle", [0.0] * 6),
        ("b", [0.0, 0.0, 0.0, 8.0, 0.0, 0.0]),
        (None, [1.0, -1.0, 3.0, 4.0, 5.0, 6.0]),
    ]
    windows = FeatureTable(
        create_df(spark, "kind string, features array<double>", rows), tuple("uvwxyz")
    ).compress()
    assert list(map(type, values(windows.rows, "features"))) == [
        SparseVector,
        SparseVector,
        DenseVector,
    ]
    recipe = Recipe(
        [InputSpec("first", [0, 1]), InputSpec("second", [2, 3])], {"kind": ["a", "b"]}
    )
    input_vectors = values(
        apply_recipes(
            windows.rows, {"": Recipe.from_json(recipe.to_json())}, F.lit("")
        ),
        "features",
    )
    assert list(map(str, input_vectors)) == [
        "(4,[],[])",
        "(4,[1,3],[4.0,1.0])",
        "(4,[1],[3.5])",
    ]


@pytest.mark.query(training.prepared_model_inputs, "small_book")
def test_catalog_matches_stored_model_inputs(result):
    catalog_pdf = result.rows.to_pandas()
    assert set(catalog_pdf["family"]) == {"forecast", "renewal"}
    assert (
        catalog_pdf["sources"].map(len).min() >= 1
        and catalog_pdf["training_rows"].min() >= 1
    )
    national_pdf = catalog_pdf.query(
        "model_type == 'US Prediction' and phase == 'final'"
    ).sort_values("position")
    feature_families = {
        source[:-3] for sources in national_pdf["sources"] for source in sources
    }
    assert {
        "yy_growth_rate_product",
        "qq_growth_rate_product",
        "renewal_revenue_ratio_client",
    } <= feature_families
    inputs_df = PublishedTable(result.output / "forecast_inputs").read()
    scoring_vectors = values(
        inputs_df.where("stage = 'score' AND model.model_type = 'US Prediction'"),
        "features",
    )
    means = np.mean([vector.toArray() for vector in scoring_vectors], axis=0)
    np.testing.assert_allclose(means, national_pdf["scoring_mean"], atol=1e-12)
