"""Task and file counts scale with the ledger while their sizes stay bounded."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgercast.book import Book
from ledgercast.operators import joins
from ledgercast.plans import cleaning, features
from ledgercast.plans.sql import load_statement
from ledgercast.session import derive_session
from ledgercast.sources.published import publish_csv
from tests.support import (
    assert_same_rows,
    make_revenue_line,
    run_sql,
    collect_sorted_tuples,
    write_dataset,
)

GROUP_ROWS = 50


@pytest.fixture(scope="module")
def groups(spark) -> int:
    return 2 * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def book(spark, groups, tmp_path_factory) -> Book:
    """A ledger with two Parquet row groups per core, each larger than an input split."""
    lines = [
        make_revenue_line(2025, n % 3 + 1, n % 5 - 1, client_number=f"C{n % 300}")
        for n in range(groups * GROUP_ROWS)
    ]
    zones = [{"department_code": "D1", "zone_name": "ACS"}]
    dataset_dir = write_dataset(
        tmp_path_factory.mktemp("groups"), revenue_ledger=lines, department_zones=zones
    )
    ledger_path = f"{dataset_dir}/revenue_ledger.parquet"
    pq.write_table(
        pq.read_table(ledger_path),
        ledger_path,
        row_group_size=GROUP_ROWS,
        compression="none",
    )
    split_bytes = pq.read_metadata(ledger_path).row_group(0).total_byte_size * 9 // 10
    return Book(
        derive_session(spark, {"spark.ledgercast.splitBytes": str(split_bytes)}),
        dataset_dir,
    )


def count_max_stage_tasks(book: Book, query) -> int:
    """Assert that a query matches its reference SQL and return the maximum task count across its stages."""
    spark = book.folder.spark
    query_name = query.__name__
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", query_name)
    try:
        assert_same_rows(
            query(spark, book.folder.uri),
            run_sql(load_statement(query_name), book.folder.uri),
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(query_name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        stage.numTasks for stage in filter(None, map(tracker.getStageInfo, stage_ids))
    )


def test_booking_summary_bucket_count_scales_with_ledger_size(book, groups):
    assert len(book.stored_summary.inputFiles()) >= groups


def test_wide_rows_are_joined_without_a_sort(spark):
    session = derive_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = session.range(3).selectExpr("nullif(id, 0) AS id")
    lookup_df = session.range(2).selectExpr("id", "7 AS added")
    joined_df = joins.join_wide(df, lookup_df, ["id"])
    assert "Sort" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_tuples(joined_df) == [(None, None), (1, 7), (2, None)]


def test_publish_csv_limits_rows_per_file_within_a_partition(spark, folder):
    published = publish_csv(spark.range(450_000, numPartitions=1), folder)
    files = [path.read_text().splitlines() for path in Path(folder.uri).glob("*.csv")]
    assert sorted(map(len, files)) == [50_001, 200_001, 200_001] and {
        lines[0] for lines in files
    } == {"id"}
    assert published.read().count() == 450_000


def test_features_at_levels_parallelism_scales_with_input_splits(book, groups):
    assert count_max_stage_tasks(book, features.custom_features_at_levels) >= groups


def test_deduplication_parallelism_scales_with_input_splits(book, groups):
    assert count_max_stage_tasks(book, cleaning.distinct_ledger_lines) >= groups
    assert book.ledger.sparkSession is book.folder.spark
