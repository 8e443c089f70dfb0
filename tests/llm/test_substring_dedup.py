import hashlib
import itertools
import random
from collections import defaultdict

import duckdb
import pytest

from ledgercast.llm import queries, substring_dedup
from ledgercast.llm.exchange import RoutingSettings
from ledgercast.llm.substring_dedup import (
    PrefixDoublingConfig,
    remove_repeated_passages,
    repetition_profile,
)
from ledgercast.operators.frames import estimated_bytes
from ledgercast.sources.folders import materialize
from tests.llm.support import (
    documents,
    sort_nulls_first,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def get_word_ngrams(text: str | None, size: int) -> list[tuple]:
    words = split_words(text)
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def reference_substring_dedup(rows, size: int) -> list[tuple]:
    """Return (doc_id, n_words, n_removed, retained words) for each row, using an in-memory n-gram index."""
    ranks = [(doc_id is None, doc_id or 0) for doc_id, _ in rows]
    min_rank_by_ngram = {}
    for rank, (_, text) in zip(ranks, rows):
        for ngram in get_word_ngrams(text, size):
            min_rank_by_ngram[ngram] = min(min_rank_by_ngram.get(ngram, rank), rank)
    expected = []
    for rank, (doc_id, text) in zip(ranks, rows):
        starts = [
            start
            for start, ngram in enumerate(get_word_ngrams(text, size))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_indices = {start + offset for start in starts for offset in range(size)}
        retained_words = [
            word
            for index, word in enumerate(split_words(text))
            if index not in removed_indices
        ]
        expected.append(
            (
                doc_id,
                len(retained_words) + len(removed_indices),
                len(removed_indices),
                retained_words,
            )
        )
    return sort_nulls_first(expected)


def generate_overlapping_documents(count: int) -> list[tuple]:
    """Generate documents that mix unique text with random slices of shared passages and irregular whitespace."""
    rng = random.Random(3)
    passages = [generate_text(1000 + i, 130).split() for i in range(6)]

    def generate_segment() -> list[str]:
        start = rng.randrange(60)
        shared_words = rng.choice(passages)[
            start : start + rng.choice([3, 24, 49, 50, 51, 70])
        ]
        return rng.choice(
            [
                shared_words,
                shared_words,
                generate_text(rng.random(), rng.randrange(9)).split(),
                ["la"] * 60,
            ]
        )

    def generate_document() -> str:
        words = [word for _ in range(rng.randrange(6)) for word in generate_segment()]
        return "".join(
            word + rng.choice([" ", " ", "\n", " \t\r\f\v"]) for word in words
        )

    return [
        (doc_id, generate_document()) for doc_id in rng.sample(range(-500, 500), count)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        PrefixDoublingConfig(),
        PrefixDoublingConfig(
            7, 1, block_bytes=3000, routing=RoutingSettings(500, fan_out=4)
        ),
        PrefixDoublingConfig(1, block_bytes=3000),
    ],
    ids=["standard", "through relays", "single words"],
)
def test_dedup_matches_reference_implementation(spark, settings):
    rows = generate_overlapping_documents(80)
    duplicate_text = generate_text(1, 70, "east")
    null_id_text = generate_text(2, 70, "south")
    rows += [
        (600, None),
        (601, ""),
        (602, " \n"),
        (603, duplicate_text),
        (603, duplicate_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    rows += [
        (None, duplicate_text),
        (-(2**63), rows[0][1]),
        (604, duplicate_text.upper()),
        (605, duplicate_text.replace(" ", " ")),
    ]
    actual = collect_sorted_tuples(
        remove_repeated_passages(documents(spark, rows), settings),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert sort_nulls_first(
        (*row[:3], split_words(row[3])) for row in actual
    ) == reference_substring_dedup(rows, settings.window_words)


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty\na  b c \n z\na b c"),
        (3, None),
        (4, "p q r p q r"),
    ]
    actual = collect_sorted_tuples(
        remove_repeated_passages(documents(spark, rows), PrefixDoublingConfig(3)),
        "doc_id",
        "removed",
        "text",
    )
    assert actual == [
        (1, [], "a b c"),
        (2, [(2, 5), (6, 9)], " x\ty\nz\n"),
        (3, [], None),
        (4, [], "p q r p q r"),
    ]


def test_removes_duplicate_passage_at_end_of_long_document_without_shuffling_text(
    spark,
):
    passage = generate_text(1, 50)
    rows = [(1, passage), (2, f"{generate_text(2, 300_000)} {passage}")]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), PrefixDoublingConfig(block_bytes=10_000)
    )
    assert "Exchange" not in get_physical_plan(deduped_df)
    assert collect_sorted_tuples(deduped_df, "doc_id", "n_words", "n_removed") == [
        (1, 50, 0),
        (2, 300_050, 50),
    ]


def test_bucket_count_scales_with_corpus_size_without_shuffling_text(spark):
    rows = generate_overlapping_documents(60)
    materialized_df = materialize(documents(spark, rows), "documents")
    settings = PrefixDoublingConfig(
        20, 20, block_bytes=1000, bucket_bytes=estimated_bytes(materialized_df) // 12
    )
    deduped_df = remove_repeated_passages(materialized_df, settings)
    assert "Exchange hashpartitioning(block" not in get_physical_plan(
        deduped_df
    ) and "12 out of 12" in get_physical_plan(deduped_df)
    actual = collect_sorted_tuples(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert sort_nulls_first(
        (*row[:3], split_words(row[3])) for row in actual
    ) == reference_substring_dedup(rows, 20)


def test_prefix_doubling_extends_only_repeated_ngrams_until_no_candidates_remain(
    spark, monkeypatch
):
    calls = []
    original_factory = substring_dedup._Level.of
    monkeypatch.setattr(
        substring_dedup._Level,
        "of",
        lambda *args: calls.append(args[1:3]) or original_factory(*args),
    )
    shared_text = " ".join(f"w{i}" for i in range(120))
    rows = [(1, shared_text), (2, shared_text), (3, generate_text(3, 5000))]
    assert collect_sorted_tuples(repetition_profile(documents(spark, rows))) == [
        (50, 2, 142),
        (100, 2, 42),
    ]
    assert calls == [(13, 2 * 108 + 4988), (25, 2 * 96), (50, 2 * 71), (100, 2 * 21)]


def test_repetition_profile_counts_shared_ngrams_per_length(spark):
    rows = generate_overlapping_documents(40)
    expected = []
    for size in (10 * 2**level for level in itertools.count()):
        doc_ids_by_ngram = defaultdict(list)
        for doc_id, text in rows:
            for ngram in get_word_ngrams(text, size):
                doc_ids_by_ngram[ngram].append(doc_id)
        matched_doc_ids = [
            doc_id
            for ids in doc_ids_by_ngram.values()
            if len(set(ids)) > 1
            for doc_id in ids
        ]
        if not matched_doc_ids:
            break
        expected.append((size, len(set(matched_doc_ids)), len(matched_doc_ids)))
    assert (
        len(expected) > 2
        and collect_sorted_tuples(
            repetition_profile(documents(spark, rows), PrefixDoublingConfig(10, 5))
        )
        == expected
    )


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    assert repetition_profile(documents(spark, [])).isEmpty()
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(spark, [(1, "a"), (2, "a")])), "n_removed"
    ) == [(0,), (0,)]


def test_query_returns_sha256_of_retained_words(spark, medium_book):
    rows = collect_sorted_tuples(
        queries.read_corpus_table(spark, medium_book, "documents"), "doc_id", "text"
    )
    expected = [
        (*row[:3], hashlib.sha256(b" ".join(row[3])).hexdigest())
        for row in reference_substring_dedup(rows, 50)
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, medium_book)
    ) == expected and any(row[2] for row in expected)


def test_query_matches_duckdb_reference_sql(spark, small_book):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_book}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(queries.repeated_passages(spark, small_book), expected)
