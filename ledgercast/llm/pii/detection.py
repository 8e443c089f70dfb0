"""Weakly supervised PII detection: apply labeling functions, estimate their accuracies, then train a classifier.

The classifier is a logistic regression on the votes and on a span's shape, tokens and context. It is trained on the
label model's soft labels, which lets it learn signals that no labeling function covers.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgercast.llm.arrays import run_indices
from ledgercast.llm.pii.candidates import (
    KINDS,
    Candidate,
    mark_span_taken,
    find_candidates,
    is_span_free,
)
from ledgercast.llm.pii.label_model import (
    ALL_ABSTAIN_LOG_ODDS,
    estimate_accuracies,
    compute_posteriors,
    sigmoid,
    vote_weights,
)
from ledgercast.llm.pii.labelers import LABELERS, Mention, tokenize
from ledgercast.sources.folders import materialize

NUM_HASHED_FEATURES = 2**16
ALL_ABSTAIN_WEIGHT = 0.1
# Feature layout: positive vote per labeler, negative vote per labeler, all-abstain indicator, hashed features.
_ALL_ABSTAIN_INDEX = 2 * len(LABELERS)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "verified": pa.bool_(),
            "score": pa.float64(),
        }
    )
)
_FEATURE_SCHEMA = pa.schema(
    {"votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class PiiModel:
    """The estimated accuracy of each labeler, and the weights of the span classifier."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def spans(self, text: str, min_score: float) -> list[tuple[Candidate, float]]:
        """Return verified spans and the top-scoring non-overlapping unverified spans, sorted by kind and start."""
        scored = [
            (span, self._score(Mention.of(text, span)))
            for span in find_candidates(text)
        ]
        accepted, taken_mask = [], bytearray(len(text))
        for span, score in sorted(scored, key=lambda entry: -entry[1]):
            if span.verified or (score > min_score and is_span_free(taken_mask, span)):
                accepted.append((span, score))
                mark_span_taken(taken_mask, span)
        return sorted(
            accepted, key=lambda entry: (KINDS.index(entry[0].kind), entry[0].start)
        )

    def redact(self, text: str, min_score: float) -> str:
        parts, offset = [], 0
        for span in sorted(
            (span for span, _ in self.spans(text, min_score)),
            key=lambda span: span.start,
        ):
            if span.start >= offset:
                parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
            offset = max(offset, span.end)
        return "".join([*parts, text[offset:]])

    def _score(self, mention: Mention) -> float:
        return float(
            sigmoid(self.weights[_featurize_mention(mention)["features"]].sum())
        )


def train_pii_model(docs: DataFrame, max_examples: int = 50_000) -> PiiModel:
    """Train a PII model on the unlabeled ``text`` column.

    Labeler accuracies are estimated from the votes on all candidates in all documents; only the counts of distinct
    vote patterns are collected to the driver. The classifier is fitted on at most ``max_examples`` distinct
    candidates, sampled by hash. If there are no candidates, the model reduces to a majority vote of the labelers.
    """
    texts = docs.select(F.col("text").cast("string")).dropna()
    features_df = materialize(
        texts.mapInArrow(_gather_evidence, "votes array<byte>, features array<int>"),
        "votes",
    )
    patterns = features_df.groupBy("votes").count().orderBy("votes").toArrow()
    counts = patterns["count"].to_numpy()
    accuracies = estimate_accuracies(_vote_matrix(patterns), counts)

    sample_hash = F.xxhash64("features")
    sampled_df = features_df.where(
        F.pmod(sample_hash, F.lit(max(int(counts.sum()), 1))) < max_examples
    ).distinct()
    examples = sampled_df.orderBy(sample_hash).limit(max_examples).toArrow()
    initial_weights = np.r_[
        vote_weights(accuracies),
        -vote_weights(accuracies),
        ALL_ABSTAIN_LOG_ODDS,
        np.zeros(NUM_HASHED_FEATURES),
    ]
    targets = compute_posteriors(_vote_matrix(examples), accuracies)
    weights = _fit_classifier(
        examples["features"].combine_chunks(), targets, initial_weights
    )
    return PiiModel(
        {
            labeler.__name__: float(accuracy)
            for labeler, accuracy in zip(LABELERS, accuracies)
        },
        weights,
    )


def find_personal_data(
    docs: DataFrame, model: PiiModel, min_score: float = 0.5
) -> DataFrame:
    """Detect PII and return one row per document with ``doc_id`` and ``spans``.

    Each span has ``kind``, ``start``, ``end``, ``verified`` and ``score``. Offsets are in code points, end-exclusive.
    Verified spans are always included; others must score above ``min_score``. Overlaps are resolved by highest
    score, then by detection order. Null or empty text has no spans. Duplicate rows and null ids are preserved, and
    empty input returns no rows. Text is never truncated, and other columns are ignored regardless of their names.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_per_doc = (model.spans(text.as_py() or "", min_score) for text in texts)
        return pa.array(
            [
                [(*span, score) for span, score in doc_spans]
                for doc_spans in spans_per_doc
            ],
            _SPANS_TYPE,
        )

    return docs.select(
        "doc_id", detect_spans(F.col("text").cast("string")).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, model: PiiModel, min_score: float = 0.5
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``, preserving all rows, columns and nulls."""

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and model.redact(text, min_score) for text in texts.to_pylist()],
            pa.string(),
        )

    return docs.withColumn("text", redact_texts(F.col("text").cast("string")))


def _featurize_mention(mention: Mention) -> dict[str, list[int]]:
    votes = [labeler(mention) for labeler in LABELERS]
    shape = re.sub(r"\d", "9", re.sub(r"[^\W\d]+", "a", mention.value))
    feature_names = [
        "",
        f"shape {shape}",
        *(f"before {word}" for word in mention.before[-2:]),
    ]
    feature_names += [f"after {word}" for word in mention.after[:1]]
    feature_names += [
        f"word {word}" for word in tokenize(mention.value) if mention.kind == "name"
    ]
    vote_indices = [
        i + len(votes) * (vote < 0) for i, vote in enumerate(votes) if vote
    ] or [_ALL_ABSTAIN_INDEX]
    hashed_indices = [
        _ALL_ABSTAIN_INDEX
        + 1
        + zlib.crc32(f"{mention.kind} {name}".encode()) % NUM_HASHED_FEATURES
        for name in feature_names
    ]
    return {"votes": votes, "features": vote_indices + hashed_indices}


def _gather_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for text in (value.as_py() for batch in batches for value in batch["text"]):
        rows += [
            _featurize_mention(Mention.of(text, span)) for span in find_candidates(text)
        ]
        if len(rows) > 10_000:
            yield pa.RecordBatch.from_pylist(rows, _FEATURE_SCHEMA)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, _FEATURE_SCHEMA)


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )


def _fit_classifier(
    features: pa.ListArray,
    targets: np.ndarray,
    initial_weights: np.ndarray,
    steps: int = 300,
    l2_penalty: float = 1.0,
) -> np.ndarray:
    """Fit a logistic regression on soft labels using AdaGrad, with L2 regularization toward ``initial_weights``.

    The labels are derived from the votes, so the vote features alone would fit them. Each example is therefore
    duplicated without its vote features, which forces the model to learn from the hashed features too.
    """
    columns = features.flatten().to_numpy()
    rows = run_indices(features.value_lengths().to_numpy())
    is_hashed = columns > _ALL_ABSTAIN_INDEX
    columns = np.r_[columns, columns[is_hashed]]
    rows = np.r_[rows, rows[is_hashed] + len(targets)]
    sample_weights = np.repeat([1, ALL_ABSTAIN_WEIGHT], len(targets))
    targets = np.tile(targets, 2)
    weights = initial_weights.copy()
    squared_grad_sum = np.ones(len(initial_weights))
    for _ in range(steps):
        errors = sample_weights * (
            sigmoid(np.bincount(rows, weights[columns], len(targets))) - targets
        )
        gradient = np.bincount(columns, errors[rows], len(weights)) + l2_penalty * (
            weights - initial_weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squared_grad_sum)
    return weights
