import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgercast.llm import language_id, queries, segmentation
from ledgercast.llm.segmentation import Vocabulary
from tests.llm.support import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import collect_sorted_tuples

VOCABULARY = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b" a",
    b"abab",
    "é".encode(),
    b"bbb",
]
WORDS = [" abababa", "b", " éabbbab", "bb"]


def iter_segmentations(word: bytes):
    if not word:
        yield []
    for token_id, token in enumerate(VOCABULARY):
        if word.startswith(token):
            yield from (
                [token_id, *rest] for rest in iter_segmentations(word[len(token) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 2).T
    actual = (
        Vocabulary(VOCABULARY)
        .lattice(pa.array(WORDS))
        .log_likelihoods(np.log(probabilities))
    )
    expected = [
        sum(
            probabilities[path].prod(axis=0)
            for path in iter_segmentations(word.encode())
        )
        for word in WORDS
    ]
    np.testing.assert_allclose(actual, np.log(expected))


@pytest.mark.parametrize("letters", ["ab", "abé c", "b"])
def test_chunking_long_words_preserves_log_likelihoods(letters, monkeypatch):
    monkeypatch.setattr(segmentation, "WORD_BYTES_AT_ONCE", 700)
    rng = np.random.default_rng(2)
    vocabulary = Vocabulary(VOCABULARY)
    log_probabilities = np.log(rng.dirichlet(np.ones(len(VOCABULARY)), 2).T)
    words = pa.array(
        ["".join(rng.choice(list(letters), size)) for size in (3000, 5, 1025, 1024)]
    )
    expected = vocabulary.lattice(words).log_likelihoods(log_probabilities)
    np.testing.assert_allclose(
        vocabulary.log_likelihoods(words, log_probabilities), expected, rtol=1e-11
    )


def test_expected_counts_weight_segmentations_by_probability():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY)))
    word_counts = np.array([2, 1, 5, 3])
    expected = np.zeros(len(VOCABULARY))
    for word, count in zip(WORDS, word_counts):
        paths = [
            (path, math.prod(probabilities[path]))
            for path in iter_segmentations(word.encode())
        ]
        for path, prob in paths:
            np.add.at(expected, path, count * prob / sum(prob for _, prob in paths))
    actual = (
        Vocabulary(VOCABULARY)
        .lattice(pa.array(WORDS))
        .expected_counts(np.log(probabilities), word_counts)
    )
    np.testing.assert_allclose(actual, expected)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, generate_text(seed, 80, language), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    return language_id.train_language_model(
        documents(spark, [*rows, (1, None, "west"), (2, "unlabelled", None)])
    )


def test_identifies_language_of_unseen_texts(spark, model):
    labels = [language for language in SYLLABLES for _ in range(50)]
    docs = documents(
        spark,
        [
            (doc_id, generate_text(100 + doc_id, 4, label).upper())
            for doc_id, label in enumerate(labels)
        ],
    )
    predictions = collect_sorted_tuples(language_id.identify_languages(docs, model))
    assert model.languages == ("east", "north", "south")
    assert [language for _, language, _ in predictions] == labels and min(
        score for *_, score in predictions
    ) > 0.99


def test_identify_and_filter_handle_edge_cases_and_score_full_text(spark, model):
    mostly_south = generate_text(0, 3000) + " " + generate_text(0, 60_000, "south")
    unspaced_text = generate_text(0, 3000, "east").replace(" ", "")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 …"),
        (4, mostly_south),
        (5, unspaced_text),
        (6, "thing"),
        (6, "thing"),
    ]
    docs = documents(spark, [*rows, (None, "ción")])
    assert collect_sorted_tuples(language_id.identify_languages(docs, model)) == [
        (doc_id, language, pytest.approx(float(language != "und"), abs=1e-3))
        for doc_id, language in zip(
            [None, 1, 2, 3, 4, 5, 6, 6],
            "south und und und south east north north".split(),
        )
    ]
    filtered_df = language_id.filter_by_language(docs, model)
    filtered_rows = filtered_df.collect()
    assert Counter(row.doc_id for row in filtered_rows) == {None: 1, 4: 1, 5: 1, 6: 2}
    assert_columns_preserved(filtered_df, docs, filtered_rows)
    assert collect_sorted_tuples(
        language_id.filter_by_language(docs, model, wanted={"south"}), "doc_id"
    ) == [(None,), (4,)]


def test_supports_many_languages(spark):
    labels = [f"language {i}" for i in range(501)]
    rows = [
        (i, generate_text(i, 12, "east") + generate_text(i, 12), label)
        for i, label in enumerate(labels)
    ]
    docs = documents(spark, [*rows, (501, "z" * 200_000, "unbroken")])
    predictions_df = language_id.identify_languages(
        docs.where("doc_id % 50 = 0"), language_id.train_language_model(docs)
    )
    assert (
        collect_sorted_tuples(predictions_df, "doc_id", "lang_pred")
        == list(enumerate(labels))[::50]
    )


def test_ties_resolve_to_first_language_and_are_filtered_out(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    model = language_id.train_language_model(docs, iterations=1)
    assert collect_sorted_tuples(language_id.identify_languages(docs, model)) == [
        (1, "a", 0.5),
        (2, "a", 0.5),
    ]
    assert language_id.filter_by_language(docs, model).isEmpty()


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = language_id.train_language_model(documents(spark, []))
    assert collect_sorted_tuples(
        language_id.identify_languages(documents(spark, [(1, "text")]), model)
    ) == [(1, "und", 0)]
    assert language_id.identify_languages(documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_book, tmp_path
):
    docs = queries.read_corpus_table(spark, medium_book, "documents")
    mislabeled_df = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    )
    mislabeled_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out_pdf = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        200 < len(held_out_pdf) < 300
        and (held_out_pdf["lang_pred"] == held_out_pdf["lang"]).mean() > 0.99
    )
