import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgercast.llm import queries
from ledgercast.llm.exchange import RoutingSettings
from ledgercast.llm.lm_scoring import cross_entropy_difference
from tests.llm.support import documents, sort_nulls_first, generate_text
from tests.support import compute_roc_auc, collect_sorted_tuples


def score_rows(spark, rows, **options):
    """Score (doc_id, text, lang) rows, using the 'north' rows as the target set."""
    docs = documents(spark, rows).withColumn("wanted", F.col("lang") == "north")
    return cross_entropy_difference(docs, "wanted", **options)


def reference_scores(rows, order: int, prior: float) -> list[tuple]:
    """Compute each document's leave-one-out cross-entropy under the target and full-corpus models."""
    texts, target_mask = [(text or "").split() for _, text, _ in rows], [
        lang == "north" for *_, lang in rows
    ]
    texts = [[*words, "."] for words in texts]
    vocabulary = {word for words in texts for word in words}

    def get_ngrams(tokens):
        padded = ["."] * (order - 1) + tokens
        return [
            [tuple(padded[end - size : end + 1]) for size in range(order)]
            for end in range(order - 1, len(padded))
        ]

    def cross_entropy(doc_index: int, train_mask: list[bool]) -> float:
        train_texts = [
            text for i, text in enumerate(texts) if train_mask[i] and i != doc_index
        ]
        counts = Counter(
            ngram
            for text in train_texts
            for token_ngrams in get_ngrams(text)
            for ngram in token_ngrams
        )
        context_counts = Counter(ngram[:-1] for ngram in counts.elements())
        token_totals = [
            sum(len(text) for text, included in zip(texts, mask) if included)
            for mask in (target_mask, train_mask)
        ]
        scale, loss = token_totals[0] / token_totals[1], 0
        for unigram, *higher_order_ngrams in get_ngrams(texts[doc_index]):
            prob = (scale * counts[unigram] + 1) / (
                scale * context_counts[()] + len(vocabulary)
            )
            for ngram in higher_order_ngrams:
                prob = (scale * counts[ngram] + prior * prob) / (
                    scale * context_counts[ngram[:-1]] + prior
                )
            loss -= math.log2(prob)
        return loss / len(texts[doc_index])

    return [
        (
            row[0],
            target_mask[i],
            len(texts[i]),
            cross_entropy(i, target_mask),
            cross_entropy(i, [True] * len(rows)),
        )
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"),
    [(1, 2**20, 1024), (2, 300, 4), (3, 1000, 1024)],
)
def test_scores_match_leave_one_out_reference(spark, order, block_bytes, fan_out):
    rows = [
        (n, generate_text(n % 17, 10 + 3 * n, language), language)
        for n, language in enumerate(["north", "south"] * 12)
    ]
    rows += [
        (30, None, "north"),
        (31, "", None),
        (None, "th er th er", "north"),
        rows[0],
    ]
    actual = collect_sorted_tuples(
        score_rows(
            spark,
            rows,
            order=order,
            prior=3.0,
            block_bytes=block_bytes,
            routing=RoutingSettings(200, fan_out),
        )
    )
    assert len(actual) == len(rows)
    for row, expected in zip(
        actual, sort_nulls_first(reference_scores(rows, order, 3.0))
    ):
        assert row[:3] == expected[:3] and row[3:] == pytest.approx(
            (*expected[3:], expected[3] - expected[4])
        )


def test_rare_and_unseen_target_words_are_counted_separately(spark):
    rows = [(1, "once", None), (2, "often", None), (3, "never", None)]
    rows += [(4, "usual usual once", "north"), (5, "often " * 9, "south")]
    scores = [
        row[1]
        for row in collect_sorted_tuples(
            score_rows(spark, rows), "doc_id", "difference"
        )
    ]
    assert scores[0] < scores[2] < scores[1]
    assert scores == pytest.approx(
        [row[3] - row[4] for row in reference_scores(rows, 2, 200.0)]
    )


def test_unlabeled_in_domain_texts_score_lowest_regardless_of_length(spark):
    rows = [(None, generate_text(seed, 300), "north") for seed in range(40)]
    rows += [
        (
            n,
            generate_text(
                100 + n, 200_000 if n < 2 else 100, ("north", "south")[n % 2]
            ),
            None,
        )
        for n in range(60)
    ]
    actual = collect_sorted_tuples(
        score_rows(spark, rows).dropna(), "doc_id", "difference", "n_tokens"
    )
    assert (
        max(row[1] for row in actual[::2]) < min(row[1] for row in actual[1::2])
        and actual[0][2] == 200_001
    )


def test_accepts_target_as_dataframe_of_ids(spark):
    rows = [
        (n, generate_text(n % 5, 20), "north" if n % 3 == 0 else None)
        for n in range(20)
    ] + [(None, "a", None)]
    target_ids_df = documents(
        spark, [(n, None) for n in [None, 0, 0, 99, *range(3, 20, 3)]]
    )
    assert collect_sorted_tuples(
        cross_entropy_difference(documents(spark, rows), target_ids_df)
    ) == collect_sorted_tuples(score_rows(spark, rows))


def test_handles_empty_target_and_empty_input(spark):
    assert collect_sorted_tuples(
        score_rows(spark, [(1, "a b", "south"), (2, None, None)]), "difference"
    ) == [(0,), (0,)]
    assert score_rows(spark, []).isEmpty()


def test_query_ranks_high_quality_documents_first(spark, medium_book):
    labels_df = queries.read_corpus_table(spark, medium_book, "labels")
    scores_pdf = (
        queries.target_likeness(spark, medium_book)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert sorted(scores_pdf["doc_id"]) == list(range(1000))
    assert (
        scores_pdf["in_target"]
        == ((scores_pdf["quality"] == 1) & (scores_pdf["toxic"] == 0))
    ).all()
    labeled_pdf = scores_pdf.dropna()
    assert compute_roc_auc(labeled_pdf["quality"], -labeled_pdf["difference"]) > 0.75
