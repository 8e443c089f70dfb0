import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgercast.llm import queries, simhash
from tests.llm.support import (
    assert_columns_preserved,
    find_connected_components,
    documents,
    sort_nulls_first,
    generate_text,
)
from tests.support import create_df, collect_sorted_tuples


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius: int = 3) -> set[frozenset]:
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        "É x\x0by\x1cz Z",
        "a a a a b",
        generate_text(1, 40_000),
    ]
    fingerprints_df = documents(spark, enumerate(texts)).select(
        "doc_id", simhash.simhash(F.col("text"))
    )
    assert [
        value % 2**64 for _, value in collect_sorted_tuples(fingerprints_df)
    ] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    for fixed_bits in (0, simhash.build_covering_masks(3)[0]):
        masks = simhash.build_covering_masks(radius, fixed_bits)
        assert all(mask & fixed_bits == fixed_bits != mask for mask in masks)
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize("max_bucket", [8, 512])
def test_oversized_buckets_preserve_connected_components(spark, max_bucket):
    rng, fingerprints = random.Random(3), set()
    for cluster_size, num_noisy_bits in ((400, 18), (60, 12), (30, 64), *[(2, 6)] * 40):
        center, noisy_bits = rng.getrandbits(64), rng.sample(range(64), num_noisy_bits)
        fingerprints |= {
            (center ^ sum(rng.getrandbits(1) << bit for bit in noisy_bits)) - 2**63
            for _ in range(cluster_size)
        }
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = simhash.build_similarity_edges(fingerprints_df, 3, max_bucket).collect()
    assert find_connected_components(fingerprints, edges) == reference_components(
        fingerprints
    )


def test_groups_edge_case_rows_and_keeps_one_per_component(spark):
    long_text = generate_text(2, 20_000)
    other_text = generate_text(3, 50)
    rows = [
        (5, long_text),
        (2, long_text.upper() + " end"),
        (None, long_text),
        (7, None),
        (6, "\n"),
        (8, other_text),
        (8, other_text),
    ]
    docs = documents(spark, [*rows, (5, "same id, other text"), (None, "nameless")])
    assert collect_sorted_tuples(
        simhash.find_near_duplicates(docs), "doc_id", "component_id", "kept"
    ) == sort_nulls_first(
        [
            (5, 2, False),
            (2, 2, True),
            (None, 2, False),
            (7, 6, False),
            (6, 6, True),
            (8, 8, True),
            (8, 8, False),
        ]
        + [(5, 5, True), (None, None, True)]
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    deduped_rows = deduped_df.collect()
    assert {row[:2] for row in deduped_rows} == {
        rows[1],
        rows[4],
        rows[5],
        (5, "same id, other text"),
        (None, "nameless"),
    }
    assert len(deduped_rows) == 5
    assert_columns_preserved(deduped_df, docs, deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_book):
    docs = pq.read_table(f"{small_book}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
        for component in reference_components(list(fingerprints.values()))
        for member_ids in [
            [doc_id for doc_id in fingerprints if fingerprints[doc_id] in component]
        ]
        for doc_id in member_ids
    ]
    assert collect_sorted_tuples(
        queries.near_copies(spark, small_book).drop("kept")
    ) == sorted(expected)
