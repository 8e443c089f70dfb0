"""Tests for helpers shared by multiple operators."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgercast.llm import rows, varints, words
from ledgercast.llm.arrays import BATCH_BYTES_SETTING, limit_batch_bytes, slice_by_size
from ledgercast.llm.components import connected_components
from ledgercast.session import derive_session
from tests.llm.support import (
    find_connected_components,
    documents,
    max_partition_fraction,
)
from tests.support import create_df, collect_sorted_tuples

HYPOTHESIS_SETTINGS = settings(database=None, deadline=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_input_once_and_respect_size_limit(sizes):
    chunks = [
        sizes[chunk_slice] for chunk_slice in slice_by_size(np.array(sizes, int), 20)
    ]
    assert sum(chunks, []) == sizes and all(
        len(chunk) == 1 or sum(chunk) <= 20 for chunk in chunks
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(126, 129))))
def test_varints_round_trip(sequences):
    values = np.array(sum(sequences, []), np.int64)
    sizes = np.array(list(map(len, sequences)), np.int64)
    decoded_values, decoded_sizes = varints.unpack(varints.pack(values, sizes))
    assert (
        decoded_values.tolist() == values.tolist()
        and decoded_sizes.tolist() == sizes.tolist()
    )


@HYPOTHESIS_SETTINGS
@given(
    st.text(
        alphabet="aZ9_ .\u2019\u00e9\u00d7\u0130\u0301 \u5546\u3042\u30fb\U0001f600\n"
    )
)
def test_word_spans_match_split_words(text):
    assert [
        text[start:end].lower().encode() for start, end in words.word_spans(text)
    ] == words.split_words(text)


def test_words_ignore_case_and_punctuation_and_split_unspaced_scripts():
    assert words.split_words("L’ÉTÉ, x2_商店") == [
        word.encode() for word in ("l", "été", "x2", "商", "店")
    ]


def test_tokens_keep_case_punctuation_and_line_breaks():
    assert words.split_tokens("Été!!! x,\n商店") == [
        token.encode() for token in "Été !!! x , ¶ 商 店".split()
    ]


def test_find_duplicate_groups_distributes_skewed_key(rigid_spark):
    skewed_df = rigid_spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -id ELSE id % 999 END key"
    )
    groups_df, members_df = rows.find_duplicate_groups(
        skewed_df, ["key"], spread_by="id"
    )
    assert (groups_df.count(), members_df.count()) == (
        334,
        60_000,
    ) and max_partition_fraction(members_df, "count") < 0.15


def test_salted_join_distributes_skewed_key(rigid_spark):
    skewed_df = rigid_spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = rows.salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], spread_by="id"
    )
    assert max_partition_fraction(joined_df, "count") < 0.09
    assert tuple(joined_df.agg(F.count("*"), F.max("count")).first()) == (
        90_000,
        30_000,
    )


def test_id_bloom_filter_has_low_false_positive_rate(spark):
    ids_df = spark.range(50_000).toDF("doc_id")
    candidates_df, unmatched_df = rows.IdBloomFilter(
        ids_df.filter("doc_id % 10 = 0")
    ).split(ids_df)
    assert (
        candidates_df.filter("doc_id % 10 = 0").count() == 5000
        and 44_990 <= unmatched_df.count() == 50_000 - candidates_df.count()
    )


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_saturated_id_bloom_filter_does_not_affect_results(spark, filter_words):
    session = derive_session(spark, {rows.FILTER_WORDS_SETTING: str(filter_words)})
    docs_df = documents(
        session,
        [*((doc_id, "a") for doc_id in range(200)), (0, "b"), (1, "a"), (None, None)],
    )
    to_drop_df = docs_df.filter(
        "doc_id % 2 = 0 AND text = 'a' OR doc_id IS NULL"
    ).withColumn("row_key", rows.row_key())
    expected = [(0, "b"), (1, "a"), *((doc_id, "a") for doc_id in range(1, 200, 2))]
    assert (
        collect_sorted_tuples(
            rows.drop_listed_docs(docs_df, to_drop_df), "doc_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("edges_per_task", [1, 100, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((-1, -leaf) for leaf in range(2, 500)),
        (900, 900),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(400, 700)) for _ in range(250)]
    components_df = connected_components(
        create_df(spark, "a long, b long", edges + edges[:9]), edges_per_task
    )
    actual = {
        frozenset(nodes)
        for _, nodes in components_df.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    ) - {frozenset([900])}


def test_long_chain_across_batches_forms_one_component(spark):
    chain_df = spark.range(50_000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    components_df = connected_components(
        chain_df.union(create_df(spark, "a long, b long", [(1, None), (None, None)]))
    )
    assert collect_sorted_tuples(
        components_df.agg(F.count("node"), F.count_distinct("component"))
    ) == [(50_001, 1)]


def test_limits_batch_bytes_without_splitting_texts(spark):
    session = spark.newSession()
    limit_batch_bytes(session)

    def measure_batch_sizes(batches):
        yield from (
            pa.record_batch({"size": [len("".join(batch[0].to_pylist()))]})
            for batch in batches
        )

    texts_df = session.range(30, numPartitions=1).selectExpr(
        "repeat('x', if(id = 0, 9000000, 1000000))"
    )
    sizes = [
        row.size
        for row in texts_df.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert sum(sizes) == 38_000_000 and max(sizes) == 9_000_000


def test_preserves_explicitly_configured_batch_size(spark):
    session = derive_session(spark, {BATCH_BYTES_SETTING: "32m"})
    limit_batch_bytes(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
