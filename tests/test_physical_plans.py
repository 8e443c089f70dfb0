"""Tests for the physical plan properties that keep jobs fast on a large ledger."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from ledgercast.book import Book
from ledgercast.features.matrices import forecast_matrix, renewal_matrix
from ledgercast.features.trends import (
    LEVELS,
    QUARTER_GROWTH,
    RENEWAL_RATIO,
    YEAR_GROWTH,
    compute_trend_features,
)
from ledgercast.operators.cleaning import attach_company_attributes
from ledgercast.plans import features, training
from ledgercast.session import derive_session
from tests.support import table, collect_sorted_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FIXED_PARTITIONS_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df, lookup_column: str) -> float:
    """Return the fraction of rows in the largest partition. Counting ``lookup_column`` keeps its join in the plan."""
    row_counts = [
        row_count
        for _, row_count, _ in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count(lookup_column))
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


def skewed_lines(spark):
    """Build one quarter's ledger lines, a third of which share the same client, company, product and amount."""
    return spark.range(0, 600_000, numPartitions=8).selectExpr(
        "id AS load_order",
        "2025 AS ledger_year",
        "1 AS ledger_month",
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS client_number",
        "client_number AS company_number",
        "string(id % 3) AS product_line_nm",
        "CAST(if(id % 3 = 0, 0, id % 5000) AS decimal(18,2)) AS net_revenue",
    )


def many_companies(spark):
    """Build a company lookup table covering the hot key and most other keys in ``skewed_lines``."""
    attribute_exprs = (
        "'US' AS country_cd",
        "concat('I', id) AS industry",
        "'S' AS market_segment",
    )
    return spark.range(4000).selectExpr(
        "id AS load_order",
        "if(id = 0, 'hot', string(id)) company_number",
        *attribute_exprs,
    )


def test_aqe_splits_skewed_partition_when_lookup_is_too_large_to_broadcast(spark):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    session = derive_session(spark, {**NO_BROADCAST_CONF, **skew_join_conf})
    joined_df = attach_company_attributes(
        skewed_lines(session), many_companies(session), aggregated=True
    )
    joined_df = joined_df.agg(F.sum("load_order"), F.count("industry"))
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_hot_company_keys_do_not_skew_partitions_without_aqe(spark):
    session = derive_session(spark, FIXED_PARTITIONS_CONF)
    lines_df = skewed_lines(session)
    companies_df = many_companies(session)
    balanced_df, skewed_df = (
        attach_company_attributes(lines_df, companies_df, aggregated)
        for aggregated in (False, True)
    )
    assert (
        max_partition_fraction(balanced_df, "industry") < 0.12
        and max_partition_fraction(skewed_df, "industry") > 0.33
    )
    actual, expected = (
        collect_sorted_tuples(df.groupBy("company_number", "industry").count())
        for df in (balanced_df, skewed_df)
    )
    assert (
        balanced_df.columns == skewed_df.columns
        and actual == expected
        and ("hot", "I0", 200_000) in actual
    )


def test_null_company_keys_do_not_skew_partitions(spark):
    session = derive_session(spark, FIXED_PARTITIONS_CONF)
    company = {
        "country_cd": "US",
        "company_number": "1",
        "industry": "I",
        "market_segment": "S",
    }
    lines_df = session.range(90_000).selectExpr(
        "id AS client_number", "if(id % 3 > 0, string(id), NULL) company_number"
    )
    joined_df = attach_company_attributes(
        lines_df, table(session, "company_map", [company])
    )
    assert max_partition_fraction(joined_df, "industry") < 0.12


@pytest.mark.parametrize("matrix", [forecast_matrix, renewal_matrix])
def test_matrix_scans_bookings_once(spark, medium_book, matrix):
    book = Book(
        derive_session(spark, {"spark.sql.maxMetadataStringLength": "1000"}),
        medium_book,
    )
    assert get_physical_plan(book.booking_summary).count("revenue_ledger.parquet") == 1
    scans = [
        node
        for node in get_physical_plan(matrix(book.stored_summary)).splitlines()
        if "FileScan" in node
    ]
    assert all("booking-summary" in scan for scan in scans)
    assert sum("volume_of_journals" in scan for scan in scans) == 1


@pytest.mark.parametrize(
    ("matrix", "joins"), [(forecast_matrix, 2), (renewal_matrix, 1)]
)
def test_matrix_has_no_shuffle_below_client_join(spark, small_book, matrix, joins):
    def get_depth(node: str) -> int:
        return len(node) - len(node.lstrip(" :+-"))

    nodes = get_physical_plan(
        matrix(Book(spark, small_book).stored_summary)
    ).splitlines()
    join_index = next(
        index
        for index, node in enumerate(nodes)
        if "SortMergeJoin [client_number" in node
    )
    subtree = "".join(
        [
            nodes[join_index],
            *takewhile(
                lambda node: get_depth(node) > get_depth(nodes[join_index]),
                nodes[join_index + 1 :],
            ),
        ]
    )
    assert "Exchange" not in subtree and subtree.count("SortMergeJoin") == joins
    assert (
        "Window" in subtree
        and "sum(volume_of_journals" in subtree
        and "collect_set(product_subgroup_nm" in subtree
    )


def test_trend_features_reuse_prior_period_totals(spark, small_book):
    trends_df = compute_trend_features(
        Book(spark, small_book).ledger, [RENEWAL_RATIO, QUARTER_GROWTH, YEAR_GROWTH]
    )
    assert len(
        re.findall(r"max\(\S+\) windowspecdefinition", get_physical_plan(trends_df))
    ) == 2 * len(LEVELS)


def test_matrix_has_no_sort_between_trend_window_and_join(spark, small_book):
    plan = get_physical_plan(renewal_matrix(Book(spark, small_book).stored_summary))
    intermediate_nodes, window_match, _ = plan.partition(
        "SortMergeJoin [client_number"
    )[2].partition("Window")
    assert window_match and "Sort [" not in intermediate_nodes


def test_revenue_windows_sort_quarters_once(spark, small_book):
    assert (
        get_physical_plan(training.revenue_windows(Book(spark, small_book)).rows).count(
            "Sort ["
        )
        == 1
    )
