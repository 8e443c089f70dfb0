import re
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from ledgercast.llm import mixing
from ledgercast.llm.__main__ import main
from tests.llm.support import documents, max_partition_fraction, get_physical_plan
from tests.support import create_df, collect_sorted_tuples


def reference_schedule(weights: dict, num_slots: int) -> list:
    """Return the source for each slot, scheduling released blocks earliest deadline first."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in sorted(weights.items())
    }
    block_counts, schedule = Counter(), []
    for slot in range(num_slots):
        released = [
            source
            for source, share in shares.items()
            if floor(block_counts[source] / share) <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda source: ceil((block_counts[source] + 1) / shares[source]),
            )
        )
        block_counts[schedule[-1]] += 1
    return schedule


# With the second set of weights, sorting by deadline alone would put source "a" many blocks ahead of its target share.
@pytest.mark.parametrize(
    "weights", [{"a": 5, "b": 3, "c": 11}, {"a": 12, **dict.fromkeys("bcdefghijk", 1)}]
)
def test_mixture_matches_pfair_schedule(spark, weights):
    docs = documents(
        spark,
        [
            (doc_id, None, None, source)
            for doc_id, source in enumerate(list(weights) * 40)
        ],
    )
    rows = (
        mixing.mix_sources(docs, weights, block_size=3, total_blocks=100)
        .dropna(subset="position")
        .collect()
    )
    rows.sort(key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(300))
    assert [row.source for row in rows] == [
        source for source in reference_schedule(weights, 100) for _ in range(3)
    ]
    assert all(row.release <= row.slot < row.deadline for row in rows)

    for source, weight in weights.items():
        for num_slots in range(101):
            block_count = sum(row.source == source for row in rows[: 3 * num_slots : 3])
            assert (
                abs(block_count - Fraction(num_slots * weight, sum(weights.values())))
                < 1
            )
        samples = [(row.doc_id, row.epoch) for row in rows if row.source == source]
        assert len(set(samples)) == len(samples) and samples == [
            (samples[i % 40][0], i // 40) for i in range(len(samples))
        ]


def test_preserves_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, "x" * 10**6, None, "a"),
        (2, "", None, "a"),
        (None, "", None, "a"),
    ]
    docs = documents(
        spark, [*rows, (3, "", None, "unweighted"), (4, "", None, "unwanted")]
    )
    weights = {None: 1, "a": 1, "absent": 5, "unwanted": 0}
    mixed_df = mixing.mix_sources(docs, weights, block_size=1)
    assert collect_sorted_tuples(
        mixed_df, "source", "target_share", "position", "epoch", "rank"
    ) == [
        (None, 0.5, 0, 0, "own rank"),
        (None, 0.5, 2, 1, "own rank"),
        ("a", 0.5, None, None, "own rank"),
        ("a", 0.5, 1, 0, "own rank"),
        ("a", 0.5, 3, 0, "own rank"),
        ("unwanted", 0, None, None, "own rank"),
        ("unweighted", 0, None, None, "own rank"),
    ]
    assert mixed_df.columns.count("block") == 1


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mixing.mix_sources(docs, mixing.compute_temperature_weights(docs)).isEmpty()


@pytest.mark.parametrize("weight", [0.5, -1])
def test_rejects_fractional_and_negative_weights(spark, weight):
    with pytest.raises(ValueError, match="whole numbers"):
        mixing.mix_sources(
            create_df(spark, "doc_id long, source string", [(1, "a")]), {"a": weight}
        )


@pytest.mark.parametrize(
    ("weights", "slots"),
    [
        ({"a": 10**6, "b": 1, "c": 300_007, "d": 2}, 200),
        ({"a": 40_001, "b": 7, "c": 9_000, "d": 2_311}, 52_000),
    ],
)
def test_long_cycles_match_reference_schedule(spark, weights, slots):
    docs = create_df(spark, "doc_id long, source string", list(enumerate(weights)))
    mixed_pdf = mixing.mix_sources(
        docs, weights, block_size=1, total_blocks=slots
    ).toPandas()
    scheduled_pdf = mixed_pdf.dropna().sort_values("position")
    assert set(mixed_pdf["source"]) == set(weights) and list(
        scheduled_pdf["position"]
    ) == list(range(slots))
    assert list(scheduled_pdf["source"]) == reference_schedule(weights, slots)


def test_large_source_gets_target_share_among_many_small_sources(spark):
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", "if(id < 40000, 'large', string(id)) AS source"
    )
    mixed_pdf = mixing.mix_sources(
        docs, mixing.compute_temperature_weights(docs)
    ).toPandas()
    scheduled_pdf = mixed_pdf.dropna()
    target_share = 200 / (200 + 60_000)
    assert mixed_pdf["doc_id"].nunique() == 100_000 and sorted(
        scheduled_pdf["position"]
    ) == list(range(100_000))
    assert (
        (scheduled_pdf["release"] <= scheduled_pdf["slot"])
        & (scheduled_pdf["slot"] < scheduled_pdf["deadline"])
    ).all()
    assert abs((scheduled_pdf["source"] == "large").sum() - target_share * 100_000) < 8


def test_temperature_weights_flatten_source_distribution(spark):
    docs = create_df(spark, "source string", [("large",)] * 900 + [(None,)] * 100)
    assert collect_sorted_tuples(
        mixing.compute_temperature_weights(docs, resolution=100)
    ) == [(None, 25), ("large", 75)]


def test_skewed_source_is_spread_across_partitions_without_python_udfs(rigid_spark):
    docs = rigid_spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 3 > 0, 'hot', string(id % 7)) AS source"
    )
    mixed_df = mixing.mix_sources(
        docs, mixing.compute_temperature_weights(docs, exponent=1, resolution=100)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(mixed_df)
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*group", get_physical_plan(mixed_df)
            )
        )
        == 2
    )
    assert max_partition_fraction(mixed_df, "position") < 0.09


def test_cli_query_output_includes_every_document(spark, small_book, tmp_path):
    main(["source_mixture", "--input", small_book, "--output", str(tmp_path)])
    mixed_pdf = spark.read.parquet(str(tmp_path / "source_mixture")).toPandas()
    assert mixed_pdf["doc_id"].nunique() == 200 and sorted(
        mixed_pdf["position"].dropna()
    ) == list(range(200))
