"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm import pii, queries
from ledgercast.llm.pii.candidates import (
    Candidate,
    find_candidates,
    find_verified_spans,
)
from ledgercast.llm.pii.label_model import estimate_accuracies, compute_posteriors
from tests.llm.support import assert_columns_preserved, documents, generate_text
from tests.support import collect_sorted_tuples


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        weighted = (
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(number - 9 * (number > 9) for number in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"@._+- (\né\U0001f600",
    "a",
    "a@b.c",
    "1.2.",
    "0255",
    "256",
    "7",
    "0000",
    "4111" + " 1111" * 3,
    "+49 30 ",
]


@settings(database=None, deadline=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_verified_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_verified_spans(text)] == reference_spans(text)


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.7, 0.62, 0.62])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        labels
        * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
        * (rng.random((40_000, 5)) < 0.7)
    )
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(estimated, accuracies, atol=0.02)
    model_preds = compute_posteriors(votes, estimated) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(model_preds == (labels[:, 0] > 0))
        > np.mean(majority_preds == (labels[:, 0] > 0)) + 0.03
    )


def generate_labeled_sentence(seed: int) -> tuple[str, str | None, str]:
    """Return (sentence, PII kind, embedded value). The kind is None for hard negatives that resemble PII."""
    rng = random.Random(seed)
    name = f"{rng.choice(['Maria', 'John', 'Klaus'])} {rng.choice(['Smith', 'Dubois', 'Quorr'])}"
    template, kind, value = [
        ("write to {} today", "email", "ada##@mail.example.org"),
        ("her mail is {} now", "email", "ada## [at] mail [dot] org"),
        ("please call {} soon", "phone", "(4##) 555-01##"),
        ("my phone is {} now", "phone", "4##55501##"),
        ("with ssn {} on file", "national_id", "2##-4#-7###"),
        ("he was born {} there", "birth_date", "1#/03/19##"),
        ("she lives at {} still", "address", "1## Quince Hill Road"),
        ("then {} said so", "name", name),
        ("we asked Dr. {} about it", "name", "Zubrowka"),
        ("pay to iban {} now", "iban", "DE89 3704 0044 0532 0130 00"),
        ('set token = "{}" there', "secret", "a#f#c#e#b#d#a#f#c#e#"),
        ("your order {} has left", None, "4##55501##"),
        ("it was released {} at last", None, "1#/03/19##"),
        ("we crossed {} at dusk", None, "Johnson Bridge"),
        ("a film called {} ran", None, "Silent Winter"),
        ("see commit: {} for that", None, "a#f#c#e#b#d#a#f#c#e#"),
        ("it holds {} bytes now", None, "7#########"),
    ][seed % 17]
    value = re.sub("#", lambda _: str(rng.randrange(10)), value)
    return (
        f"{generate_text(seed, 9)} {template.format(value)} {generate_text(-seed, 9)}",
        kind,
        value,
    )


@pytest.fixture(scope="module")
def model(spark):
    return pii.train_pii_model(
        documents(
            spark,
            [(doc_id, generate_labeled_sentence(doc_id)[0]) for doc_id in range(1700)],
        )
    )


def test_detects_held_out_spans_and_ignores_hard_negatives(spark, model):
    cases = {doc_id: generate_labeled_sentence(doc_id) for doc_id in range(2000, 2340)}
    spans_df = pii.find_personal_data(
        documents(spark, [(doc_id, case[0]) for doc_id, case in cases.items()]), model
    )
    actual = {
        (n, span.kind, cases[n][0][span.start : span.end])
        for n, spans in spans_df.collect()
        for span in spans
    }
    expected = {
        (doc_id, kind, value) for doc_id, (_, kind, value) in cases.items() if kind
    }
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected)), (
        actual ^ expected
    )


def test_classifier_learns_context_not_covered_by_labeling_functions(model):
    ((_, name_context_score),) = model.spans("then Xerxes Quorr left", min_score=0)
    ((_, title_context_score),) = model.spans(
        "film called Xerxes Ymir ran", min_score=0
    )
    assert name_context_score > 2 * title_context_score


# Both secrets are fake test values.
@pytest.mark.parametrize(
    ("cue", "secret"),
    [("password=", "correcthorsebatterystaple"), ("key ", "AKIA" + "QWER" * 4)],
)
@pytest.mark.parametrize("tail", ["", "x7Kq" * 5000], ids=["letters only", "long"])
def test_secrets_are_fully_redacted_with_or_without_digits(model, cue, secret, tail):
    text = f"{cue}{secret}{tail} there"
    assert find_candidates(text) == [
        Candidate("secret", len(cue), len(cue + secret + tail))
    ]
    assert model.redact(text, 0.5) == f"{cue}[SECRET] there"


def test_handles_edge_case_rows_and_long_character_runs(spark, model):
    long_prefix = "a" * 300_000 + " @ " + "1" * 300_000 + ".2.3.4 \U0001f600 "
    rows = [
        (1, None),
        (2, ""),
        (3, long_prefix + "version 1.2.3.4"),
        (None, "a@b.cc"),
        (None, "a@b.cc"),
    ]
    spans_df = pii.find_personal_data(documents(spark, rows), model)
    assert [
        (doc_id, [span[:4] for span in spans])
        for doc_id, spans in collect_sorted_tuples(spans_df)
    ] == [
        *[(None, [("email", 0, 6, True)])] * 2,
        (1, []),
        (2, []),
        (3, [("ip", len(long_prefix) + 8, len(long_prefix) + 15, True)]),
    ]


def test_redaction_masks_overlapping_spans_once(spark, model):
    docs = documents(
        spark, [(1, "é a@10.0.0.1, call +1 (415) 555-0134."), (2, None), (3, "")]
    )
    redacted_df = pii.redact_personal_data(docs, model)
    rows = sorted(redacted_df.collect())
    assert [row.text for row in rows] == ["é [EMAIL], call [PHONE].", None, ""]
    assert_columns_preserved(redacted_df, docs, rows)


def test_empty_input_returns_no_rows_and_trains_usable_model(spark):
    model = pii.train_pii_model(documents(spark, []))
    assert pii.find_personal_data(documents(spark, []), model).isEmpty()
    assert (
        model.redact("ask Mary Jones at Quiet Lake", 0.5) == "ask [NAME] at Quiet Lake"
    )


def test_query_reports_all_verified_spans_and_ignores_plain_prose(spark, medium_book):
    texts_by_id = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{medium_book}/documents.parquet").to_pylist()
    }
    rows = queries.personal_data(spark, medium_book).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts_by_id)
    for row in rows:
        spans = reference_spans(texts_by_id[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in pii.VERIFIED_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search("[0-9]", texts_by_id[row.doc_id]) or not row.spans
