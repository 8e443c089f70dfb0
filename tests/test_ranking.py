"""Check exact ranks and quantiles against pandas, and approximations against their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from ledgercast.plans import reports, training
from ledgercast.plans.sql import load_statement, with_dependencies
from tests.support import arrow_to_rows, run_sql


@pytest.fixture(scope="module")
def amounts() -> pd.DataFrame:
    """Heavy-tailed groups of skewed sizes, with many ties, negatives, nulls and a null group key."""
    rng = np.random.default_rng(3)
    groups = []
    for group, size in ((None, 30_000), ("medium", 700), ("small", 7), ("single", 1)):
        values = np.round(
            rng.lognormal(5, 3, size) * rng.choice([-1, 0, 0, 1, 1], size), 2
        )
        values[rng.random(size) < 0.2] = 99.0
        values[1:][rng.random(size - 1) < 0.05] = np.nan
        groups.append(pd.DataFrame({"group": group, "value": values}))
    return pd.concat(groups, ignore_index=True).reset_index(names="id")


def exact_percentiles(amounts: pd.DataFrame) -> pd.Series:
    return amounts.groupby("group", dropna=False)["value"].rank(pct=True) * 100


def assert_profile_is_close(estimate, values):
    values, last_index = sorted(map(float, values)), len(values) - 1
    assert (estimate.row_count, estimate.nonzero_count) == (
        len(values),
        np.count_nonzero(values),
    )
    assert estimate.distinct_estimate == pytest.approx(len(set(values)), rel=0.1, abs=2)
    assert (
        values[math.floor(0.985 * last_index)]
        <= estimate.p99_estimate
        <= values[math.ceil(0.995 * last_index)]
    )


@pytest.mark.query(training.approx_feature_profile, "awkward_book")
def test_approx_feature_profile_is_within_tolerance(result, awkward_book):
    amounts_sql = """-- uses: window_values
        SELECT product_line_nm, feature, list(amount) AS amounts
        FROM window_values WHERE stage = 'refit' GROUP BY ALL"""
    exact = run_sql(with_dependencies(amounts_sql), awkward_book).to_pylist()
    exact = {(row["product_line_nm"], row["feature"]): row["amounts"] for row in exact}
    for estimate in arrow_to_rows(result.rows):
        assert_profile_is_close(
            estimate, exact.pop((estimate.product_line_nm, estimate.feature))
        )
    assert not exact


@pytest.mark.query(reports.approx_client_percentiles, "awkward_book")
def test_approx_client_percentiles_are_within_tolerance(result, awkward_book):
    join_keys = ["client_number", "ledger_year", "renewal_revenue"]
    exact = run_sql(load_statement("client_percentile_ranks"), awkward_book).to_pandas()
    joined = result.rows.to_pandas().merge(exact, "outer", join_keys)
    assert len(joined) == len(exact)
    assert (joined["renewal_percentile_x"] - joined["renewal_percentile_y"]).abs().max(
        skipna=False
    ) < 0.25


@pytest.mark.query(training.approx_cohort_sizes, "awkward_book")
def test_approx_cohort_sizes_are_within_tolerance(result, awkward_book):
    sizes_sql = """-- uses: zoned_lines
        SELECT ['zone_product', 'zone', NULL, 'national'][grouping(sales_zone, product_line_nm) + 1],
            sales_zone, product_line_nm, count(*), count(DISTINCT client)
        FROM zoned_lines WHERE is_csr GROUP BY ROLLUP (sales_zone, product_line_nm)"""
    exact = arrow_to_rows(run_sql(with_dependencies(sizes_sql), awkward_book))
    estimates = {row[:-1]: row[-1] for row in arrow_to_rows(result.rows)}
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in exact}, rel=0.05, abs=2
    )
