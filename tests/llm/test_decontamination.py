import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm import decontamination, queries, seeds
from ledgercast.llm.alignment import GAP, MATCH, MISMATCH, Stretches, align
from ledgercast.llm.arrays import run_starts
from ledgercast.llm.decontamination import LeakSettings
from ledgercast.llm.words import hash_words
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    sort_nulls_first,
    generate_text,
)
from tests.support import create_df, collect_sorted_tuples

BENCHMARK_ITEMS = [
    (item_id, generate_text(-1 - item_id, word_count))
    for item_id, word_count in enumerate([40, 16, 300, 6])
]
TOKEN_SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=20)
BROADCAST = LeakSettings()
JOINED = LeakSettings(broadcast_bytes=0)
PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "way", [BROADCAST, JOINED], ids=["broadcast", "joined"]
)


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id long, text string", items)


def reference_alignment_score(query, passage) -> int:
    scores = np.zeros((len(query) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(query), len(passage)):
        diagonal = scores[row, column] + (
            MATCH if query[row] == passage[column] else MISMATCH
        )
        scores[row + 1, column + 1] = max(
            0, diagonal, scores[row, column + 1] + GAP, scores[row + 1, column] + GAP
        )
    return scores.max()


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.tuples(TOKEN_SEQUENCES, TOKEN_SEQUENCES), min_size=1, max_size=6))
def test_alignments_match_smith_waterman_reference(pairs):
    def pack_sequences(sequences) -> Stretches:
        lengths = np.array(list(map(len, sequences)))
        return Stretches(np.concatenate(sequences), run_starts(lengths), lengths)

    for (query, passage), (score, start, end) in zip(
        pairs, align(*map(pack_sequences, zip(*pairs)))
    ):
        assert (
            score
            == reference_alignment_score(query, passage)
            == reference_alignment_score(query, passage[start:end])
        )


def perturb_text(text: str, seed: int) -> str:
    """Apply a random substitution, deletion or insertion to about 20% of the words."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["new", "", f"{word} new"]) if rng.random() < 0.2 else word
        for word in text.split()
    )


@PARAMETRIZE_JOIN_STRATEGY
def test_detects_copies_edits_and_excerpts_without_false_positives(spark, way):
    positives = {
        doc_id: (0, perturb_text(BENCHMARK_ITEMS[0][1], doc_id)) for doc_id in range(30)
    }
    positives[30] = (1, BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n"))
    positives[31] = (2, " ".join(BENCHMARK_ITEMS[2][1].split()[100:114]))
    positives[32] = (3, BENCHMARK_ITEMS[3][1])
    negatives = {
        33: (None, " ".join(BENCHMARK_ITEMS[0][1].split()[:6])),
        34: (None, " ".join(BENCHMARK_ITEMS[0][1].split()[::-1])),
    }
    passages = positives | negatives
    rows = [
        (
            n,
            f"{generate_text(n, 200)} {passages.get(n, (None, ''))[1]} {generate_text(n + 999, 200)}",
        )
        for n in range(300)
    ]
    leaks_df = decontamination.find_leaks(
        documents(spark, rows), create_benchmark_df(spark), way
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (doc_id, item_id) for doc_id, (item_id, _) in positives.items()
    ]


@PARAMETRIZE_JOIN_STRATEGY
def test_recall_matches_all_pairs_alignment(spark, way):
    def edit_every_nth_word(text: str, step: int, edit: str) -> str:
        return " ".join(
            edit.format(word) if n % step == step - 1 else word
            for n, word in enumerate(text.split())
        )

    items = [
        (item_id, generate_text(-50 - item_id, 20 + 3 * item_id))
        for item_id in range(15)
    ]
    periodic_variants = [
        edit_every_nth_word(text, step, edit)
        for _, text in items
        for step in (3, 4)
        for edit in ("new", "", "{} new")
    ]
    random_variants = [
        perturb_text(text, seed) for _, text in items for seed in range(6)
    ]
    doc_texts = [
        f"{generate_text(n, 30)} {passage} {generate_text(n + 999, 30)}"
        for n, passage in enumerate(periodic_variants + random_variants)
    ]

    def encode_texts(texts: list[str]) -> Stretches:
        word_hashes, lengths = hash_words(texts)
        return Stretches(word_hashes, run_starts(lengths), lengths)

    doc_ids, item_ids = np.indices((len(doc_texts), len(items))).reshape(2, -1)
    item_sequences = encode_texts([text for _, text in items]).pick(item_ids)
    is_leak = align(item_sequences, encode_texts(doc_texts).pick(doc_ids))[
        :, 0
    ] / MATCH >= LeakSettings().points_needed(item_sequences.lengths)
    expected = set(zip(doc_ids[is_leak].tolist(), item_ids[is_leak].tolist()))
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(doc_texts)), create_benchmark_df(spark, items), way
    )
    assert (
        len(expected) > 170
        and set(collect_sorted_tuples(leaks_df, "doc_id", "item_id")) == expected
    )


@PARAMETRIZE_JOIN_STRATEGY
def test_template_shared_by_many_items_is_excluded_from_seeds(spark, way):
    benchmark_df = create_benchmark_df(
        spark,
        [
            (item_id, f"{generate_text(-9, 14)} {generate_text(-100 - item_id, 10)}")
            for item_id in range(40)
        ],
    )
    docs_df = documents(
        spark,
        [
            (1, generate_text(-9, 14)),
            (2, generate_text(-100, 10)),
            *((n, generate_text(n, 9)) for n in range(3, 4000)),
        ],
    )
    assert collect_sorted_tuples(
        decontamination.find_leaks(docs_df, benchmark_df, way), "doc_id", "item_id"
    ) == [(2, 0)]


def test_join_strategies_scan_corpus_twice_and_agree_with_saturated_filter(
    spark, monkeypatch
):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(seeds, "MOST_FILTER_WORDS", 2)
    items = [
        (item_id, generate_text(-200 - item_id, 12 + item_id)) for item_id in range(60)
    ]
    copies = [perturb_text(items[n % 70 % 60][1], n) for n in range(140)]
    rows = [
        (n % 130, f"{copy} {generate_text(n, 2 * n)} {copy} {copies[n // 2]}")
        for n, copy in enumerate(copies)
    ]
    docs_df = documents(spark, rows + rows[:5]).select("doc_id", "text")
    results = []
    for strategy in (BROADCAST, JOINED):
        rows_read = spark.sparkContext.accumulator(0)
        results.append(
            decontamination.find_leaks(
                docs_df.mapInArrow(count_rows, docs_df.schema),
                create_benchmark_df(spark, items),
                strategy,
            )
        )
        assert rows_read.value == 2 * 145
    assert results[0].count() > 300 and collect_sorted_tuples(
        results[0]
    ) == collect_sorted_tuples(results[1])


def test_detects_item_present_in_every_document(spark):
    docs_df = documents(
        spark,
        [
            (
                doc_id,
                f"{generate_text(doc_id, 30)} {perturb_text(BENCHMARK_ITEMS[0][1], 0)}",
            )
            for doc_id in range(200)
        ],
    )
    assert (
        decontamination.find_leaks(docs_df, create_benchmark_df(spark)).count() == 200
    )


@PARAMETRIZE_JOIN_STRATEGY
def test_reports_and_filters_edge_case_rows(spark, way):
    item_text = BENCHMARK_ITEMS[1][1]
    prefix = "\U0001f600 É. " + generate_text(7, 100_000) + " «"
    rows = [
        (1, None),
        (2, ""),
        (3, f"{prefix}{item_text}»"),
        (3, "same id, clean"),
        (4, item_text),
        (4, item_text),
        (None, item_text),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = create_benchmark_df(
        spark, [(9, item_text), (8, item_text), (7, None), (6, ""), (None, "clean")]
    )
    report_df = decontamination.build_contamination_report(docs_df, benchmark_df, way)
    no_match = (False, 0, None, None, None, 0, 0)
    full_match = (True, 2, 8, 0, len(item_text), 16, 1)
    suffix_match = (True, 2, 8, len(prefix), len(prefix + item_text), 16, 1)
    expected = [
        no_match,
        no_match,
        suffix_match,
        no_match,
        full_match,
        full_match,
        full_match,
    ]
    assert collect_sorted_tuples(report_df) == sort_nulls_first(
        (row[0], *fields) for row, fields in zip(rows, expected)
    )

    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df, way)
    clean_rows = clean_df.collect()
    assert sort_nulls_first(row[:2] for row in clean_rows) == [
        rows[0],
        rows[1],
        rows[3],
    ]
    assert_columns_preserved(clean_df, docs_df, clean_rows)


@PARAMETRIZE_JOIN_STRATEGY
def test_empty_inputs_return_no_leaks(spark, way):
    assert decontamination.build_contamination_report(
        documents(spark, []), create_benchmark_df(spark), way
    ).isEmpty()
    assert decontamination.drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), create_benchmark_df(spark, []), way
    ).count() == len(BENCHMARK_ITEMS)
    assert decontamination.find_leaks(
        documents(spark, BENCHMARK_ITEMS),
        create_benchmark_df(spark, [(1, "seedless")]),
        way,
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, medium_book):
    def normalize_text(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    docs, items = (
        pq.read_table(f"{medium_book}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    normalized_items = list(map(normalize_text, items["text"]))
    expected = [
        any(item in text for item in normalized_items)
        for text in map(normalize_text, docs["text"])
    ]
    actual = collect_sorted_tuples(
        queries.benchmark_contamination(spark, medium_book), "doc_id", "contaminated"
    )
    assert any(expected) and actual == sorted(zip(docs["doc_id"], expected))
