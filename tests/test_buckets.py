"""Tests for estimating the bucket count of intermediate tables."""

from ledgercast.operators.frames import estimated_bytes
from ledgercast.sources.folders import estimate_bucket_count, materialize


def test_bucket_count_uses_input_size_instead_of_join_estimate(spark):
    materialized_df = materialize(
        spark.range(50_000).selectExpr("id", "md5(string(id)) AS name"), "names"
    )
    bucket_bytes = estimated_bytes(materialized_df) // 20
    assert (
        estimate_bucket_count(materialized_df, bucket_bytes) == 20
        and estimate_bucket_count(
            materialized_df.join(materialized_df, "id"), bucket_bytes
        )
        == 40
    )
    assert (
        estimate_bucket_count(materialized_df, 2**30) == 8
        and estimate_bucket_count(materialized_df, 1) == 100_000
    )


def test_bucket_count_defaults_to_shuffle_partitions_when_size_is_unknown(spark):
    assert estimate_bucket_count(spark.createDataFrame([(1,)], "id long"), 1) == 8
