"""Language identification using one unigram model per language over a fixed, shared vocabulary of subword pieces.

A text's likelihood is summed over all its segmentations, so no language is penalised by a tokenisation that
suits another. Pieces never span whitespace, so the likelihood factorises over words and each distinct word in a
batch is scored once. Texts are lowercased, and every word is prefixed with a space.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import limit_batch_bytes, slice_texts_by_bytes
from ledgercast.llm.segmentation import WORD_BYTES_AT_ONCE, Vocabulary, read_pieces
from ledgercast.sources.folders import materialize

UNDETERMINED = "und"
MAX_BATCH_TEXT_BYTES = 2**22
MAX_BATCH_LANGUAGES = 16
MAX_TRAINING_WORD_LENGTH = 256


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors, plus piece ids and relative frequencies for each language with training words."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    shares: Mapping[str, tuple[np.ndarray, np.ndarray]]
    smoothing: float

    def log_probabilities(self, language: str) -> np.ndarray:
        """Return each piece's log probability. Languages with no training words get a uniform distribution."""
        probabilities = np.full(self.vocabulary.size, 1 / self.vocabulary.size)
        if language in self.shares:
            piece_ids, frequencies = self.shares[language]
            probabilities *= self.smoothing
            probabilities[piece_ids] += (1 - self.smoothing) * frequencies
        return np.log(probabilities)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods of shape (texts, languages), processing languages in batches."""
        (words, word_indices, text_indices), columns = _distinct_words(texts), []
        for start in range(0, len(self.languages), MAX_BATCH_LANGUAGES):
            log_probabilities = list(
                map(
                    self.log_probabilities,
                    self.languages[start : start + MAX_BATCH_LANGUAGES],
                )
            )
            word_scores = self.vocabulary.log_likelihoods(
                words, np.stack(log_probabilities, axis=1)
            ).T.copy()
            columns += [
                np.bincount(text_indices, row[word_indices], len(texts))
                for row in word_scores
            ]
        return np.stack(columns, axis=1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        lang_indices = np.full(len(texts), len(self.languages))
        posterior = np.zeros(len(texts))
        for span in (
            slice_texts_by_bytes(texts, MAX_BATCH_TEXT_BYTES) if self.languages else ()
        ):
            log_joint = self.log_likelihoods(texts[span]) + self.log_priors
            has_letter = (
                pc.match_substring_regex(texts[span], r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            lang_indices[span] = np.where(
                has_letter, log_joint.argmax(axis=1), lang_indices[span]
            )
            posterior[span] = has_letter / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(
            lang_indices
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(posterior)], ["lang_pred", "score"]
        )

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run the E-step on one partition of ``lang``, ``word`` and ``occurrences`` rows, sorted by language."""
        lang_batches = (
            batch.filter(pc.equal(batch["lang"], lang))
            for batch in batches
            for lang in batch["lang"].unique()
        )
        for language, group in groupby(
            lang_batches, lambda batch: batch["lang"][0].as_py()
        ):
            log_probabilities = self.log_probabilities(language)
            counts = np.zeros(self.vocabulary.size)
            for chunk in (
                words[span]
                for words in group
                for span in slice_texts_by_bytes(words["word"], WORD_BYTES_AT_ONCE)
            ):
                lattice = self.vocabulary.lattice(chunk["word"])
                counts += lattice.expected_counts(
                    log_probabilities, chunk["occurrences"].to_numpy()
                )
            piece_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(piece_ids)),
                    "piece": piece_ids,
                    "expected": counts[piece_ids],
                }
            )


def train_language_model(
    labelled_df: DataFrame,
    vocabulary_file: str | None = None,
    documents_per_language: int = 4000,
    iterations: int = 3,
    smoothing: float = 1e-3,
) -> LanguageModel:
    """Fit piece probabilities to the ``text`` and ``lang`` columns using expectation-maximisation on Spark.

    Each language uses a hash-based sample of up to roughly ``documents_per_language`` distinct, untruncated texts.
    Rows with a null text or language are dropped. ``smoothing`` is the probability mass spread evenly over all pieces.
    Any number of languages is supported. Words longer than 256 characters are split during training only.
    """
    limit_batch_bytes(labelled_df.sparkSession)
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    lang_counts = valid_df.groupBy("lang").count().toArrow().sort_by("lang")
    vocabulary = Vocabulary(read_pieces(vocabulary_file))
    doc_counts = lang_counts["count"].to_numpy()
    languages = tuple(lang_counts["lang"].to_pylist())
    model = LanguageModel(
        vocabulary, languages, np.log(doc_counts / doc_counts.sum()), {}, smoothing
    )
    if not languages:
        return model

    with_counts_df = valid_df.join(
        valid_df.sparkSession.createDataFrame(lang_counts), "lang"
    )
    sample_df = (
        with_counts_df.where(
            F.pmod(F.xxhash64("text"), "count") < documents_per_language
        )
        .drop("count")
        .distinct()
    )
    words = sample_df.mapInArrow(
        _count_words, "lang string, word string, occurrences long"
    ).groupBy("lang", "word")
    words = materialize(
        words.agg(F.sum("occurrences").alias("occurrences")).sortWithinPartitions(
            "lang"
        ),
        "words",
    )
    for _ in range(iterations):
        expected_df = words.mapInArrow(
            model.expected_counts, "lang string, piece long, expected double"
        )
        totals = (
            expected_df.groupBy("lang", "piece")
            .agg(F.sum("expected").alias("expected"))
            .toArrow()
            .to_pandas()
        )
        piece_frequencies = {
            language: (
                group["piece"].to_numpy(np.int32),
                group["expected"].to_numpy() / group["expected"].sum(),
            )
            for language, group in totals.groupby("lang")
        }
        model = replace(model, shares=piece_frequencies)
    return model


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` for every row, including duplicates.

    Predictions use the full text and no other columns. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the model has no languages. Ties go to the first language in alphabetical order. Empty input
    returns no rows.
    """
    limit_batch_bytes(docs_df.sparkSession)
    return docs_df.select(
        "doc_id", _predict_language(model).alias("prediction")
    ).select("doc_id", "prediction.*")


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language has a probability above ``min_score``, leaving all columns unchanged.

    If ``wanted`` is given, the language must also be in it. Rows predicted as ``und`` are always dropped.
    """
    limit_batch_bytes(docs_df.sparkSession)

    def passes_filter(prediction: Column) -> Column:
        is_confident = prediction["score"] > max(min_score, 0)
        return (
            is_confident
            if wanted is None
            else is_confident & prediction["lang_pred"].isin(list(wanted))
        )

    # Wrap the prediction in a single-element array so the UDF runs once, however often the predicate references it.
    return docs_df.where(F.exists(F.array(_predict_language(model)), passes_filter))


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict(F.col("text").cast("string"))


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words in ``texts``, along with the word index and text index of each occurrence."""
    tokens = pc.utf8_split_whitespace(
        pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    )
    is_nonempty = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
    words = pc.binary_join_element_wise("", encoded.dictionary, " ")
    return (
        words,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for span in slice_texts_by_bytes(texts, MAX_BATCH_TEXT_BYTES):
                words, word_indices, _ = _distinct_words(texts[span])
                if (
                    pc.max(pc.utf8_length(words)).as_py() or 0
                ) > MAX_TRAINING_WORD_LENGTH:
                    spaced_texts = pc.replace_substring_regex(
                        texts[span], rf"[^\s\pZ]{{{MAX_TRAINING_WORD_LENGTH}}}", r"\0 "
                    )
                    words, word_indices, _ = _distinct_words(spaced_texts)
                counts = np.bincount(word_indices, minlength=len(words))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(words)),
                        "word": words,
                        "occurrences": counts,
                    }
                )
