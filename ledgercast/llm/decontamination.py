"""Detect exact or edited benchmark items in training text using rare n-gram seeds and Smith-Waterman alignment.

The first pass computes the document frequency of each benchmark n-gram. The second joins passages to items on
those n-grams and aligns the pairs whose shared n-grams are rare enough. Either one rare n-gram or several common
ones can meet the threshold, so an item is still detected when it has leaked into a third of the corpus. Each
n-gram also has a skip-gram variant, which skips a word before its last, so that evenly spaced edits still leave seeds.

A benchmark within the size limit is broadcast, which avoids shuffling the corpus. A larger one is joined to the
documents on seed hashes, and only texts with a candidate passage are shuffled. Both strategies return the same
rows and scan the corpus twice.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.alignment import MATCH, Stretches, align
from ledgercast.llm.arrays import (
    limit_batch_bytes,
    offsets_within_runs,
    run_indices,
    slice_by_size,
    run_starts,
)
from ledgercast.llm.rows import IdBloomFilter, drop_listed_docs, row_key, salted_join
from ledgercast.llm.seeds import (
    UNITS_PER_BIT,
    find_seed_chains,
    split_batches_by_text_size,
    ngrams,
)
from ledgercast.llm.words import hash_words, word_spans
from ledgercast.operators.joins import join_lookup
from ledgercast.sources.folders import materialize

MAX_BATCH_SEED_PAIRS = 2**20


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for detecting leaked benchmark items.

    An alignment scores one point per matching word and loses half a point per substitution, insertion or deletion.
    The leak threshold is ``min_similarity`` times the item's length, clipped to between ``chance_words`` and
    ``sure_words`` and capped at the item's length. A passage is aligned if its seeds (n-grams of ``seed_words``
    words) reach a total weight of ``seed_bits``. An n-gram found in one document per thousand weighs ten bits.

    A benchmark with more text than ``broadcast_bytes`` is joined instead of broadcast, with identical results.
    """

    seed_words: int = 3
    seed_bits: float = 12.0
    min_similarity: float = 0.4
    chance_words: int = 9
    sure_words: int = 13
    broadcast_bytes: int = 2**24

    def points_needed(self, item_lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.clip(
                self.min_similarity * item_lengths, self.chance_words, self.sure_words
            ),
            item_lengths,
        )


class _SeedChains(NamedTuple):
    """Seed chains, each with its text index, first and last position in the flattened word array, and item."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    items: Stretches
    item_ids: pa.Array


class _SeedIndex:
    """Inverted index from seed n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        self.settings = settings
        self.item_ids = items["item_id"].combine_chunks()
        words, _, lengths = self.items = _hash_texts(items["text"].to_pylist())
        positions, keys = ngrams(words, lengths, settings.seed_words)
        keys, seeds = np.unique(keys, return_inverse=True)
        self.seeds = pd.Index(keys)
        seeds, self.holders = np.divmod(
            np.unique(seeds * len(lengths) + run_indices(lengths)[positions]),
            len(lengths),
        )
        self.holder_counts = np.bincount(seeds, minlength=len(keys))
        self.first_holders = run_starts(self.holder_counts)

    def hits(
        self, texts: list[str | None]
    ) -> tuple[Stretches, np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashed texts, plus the text index, word position and seed index of each seed match."""
        corpus = _hash_texts(texts)
        positions, keys = ngrams(corpus.words, corpus.lengths, self.settings.seed_words)
        seeds = self.seeds.get_indexer(keys)
        positions = positions[seeds >= 0]
        text_indices = np.searchsorted(
            np.cumsum(corpus.lengths), positions, side="right"
        )
        return corpus, text_indices, positions, seeds[seeds >= 0]

    def count_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each seed's document frequency in a partition. The entry after the last seed is the document total."""
        counts = np.zeros(len(self.seeds) + 1, np.int64)
        for docs in split_batches_by_text_size(batches):
            counts[-1] += docs.num_rows
            _, text_indices, _, seeds = self.hits(docs["text"].to_pylist())
            np.add.at(
                counts, pd.unique(text_indices * len(counts) + seeds) % len(counts), 1
            )
        yield pa.record_batch(
            {"seed": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )


class _LeakMatcher:
    """Matches documents against a seed index, weighting each seed by its inverse document frequency."""

    def __init__(self, index: _SeedIndex, doc_counts: np.ndarray):
        self.index = index
        idf = np.rint(
            np.log2(1 + doc_counts[-1] / np.maximum(doc_counts[:-1], 1)) * UNITS_PER_BIT
        )
        # Down-weight n-grams shared by many items, such as question templates: they are weak evidence for any one item.
        self.weights = np.floor(idf / index.holder_counts)
        item_weights = np.bincount(
            index.holders,
            np.repeat(self.weights, index.holder_counts),
            len(index.item_ids),
        )
        self.needed = np.minimum(
            index.settings.seed_bits * UNITS_PER_BIT, item_weights / 2
        )

    def leaks(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        index = self.index
        texts = docs["text"].to_pylist()
        corpus, text_indices, positions, seeds = index.hits(texts)
        pairs_per_text = np.bincount(
            text_indices, index.holder_counts[seeds], len(texts)
        )
        for chunk in slice_by_size(pairs_per_text, MAX_BATCH_SEED_PAIRS):
            hits = slice(*np.searchsorted(text_indices, [chunk.start, chunk.stop]))
            if hits.start < hits.stop:
                chains = self._heavy_chains(
                    text_indices[hits], positions[hits], seeds[hits]
                )
                yield _align_chains(docs, texts, corpus, chains, index.settings)

    def _heavy_chains(
        self, text_indices: np.ndarray, positions: np.ndarray, seeds: np.ndarray
    ) -> _SeedChains:
        """Chain each item's seeds that are at most its length apart, and keep chains that meet the weight threshold."""
        index = self.index
        fan_out = index.holder_counts[seeds]
        hit_idx = run_indices(fan_out)
        item_idx = index.holders[
            index.first_holders[seeds][hit_idx] + offsets_within_runs(fan_out)
        ]
        order = np.argsort(item_idx, kind="stable")
        hit_idx = hit_idx[order]
        item_idx = item_idx[order]
        text_idx = text_indices[hit_idx]
        position = positions[hit_idx]
        max_gap = index.items.lengths[item_idx]

        breaks = (
            (np.diff(item_idx) != 0)
            | (np.diff(text_idx) != 0)
            | (np.diff(position) > max_gap[1:])
        )
        first = np.flatnonzero(np.r_[True, breaks])
        last = np.r_[first[1:], len(item_idx)] - 1
        is_candidate = (
            np.add.reduceat(self.weights[seeds[hit_idx]], first)
            >= self.needed[item_idx[first]]
        )
        first, last, item_idx = (
            first[is_candidate],
            last[is_candidate],
            item_idx[first[is_candidate]],
        )
        return _SeedChains(
            text_idx[first],
            position[first],
            position[last],
            index.items.pick(item_idx),
            index.item_ids.take(item_idx),
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per passage that matches an item in ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``row_key``, ``item_id``, the alignment ``score``, its ``similarity`` (1 for an exact
    match of the whole item), and its ``start`` and ``end`` in code points. Case and punctuation are ignored. Null
    texts, and texts or items shorter than a seed, never match. Null ids are preserved, duplicate rows and items
    are reported separately, and the result is empty if either input is empty. Texts are never truncated, and
    extra columns are ignored regardless of their names.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), F.col("text").cast("string")
    )
    items = benchmark.select("item_id", F.col("text").cast("string")).where(
        "text IS NOT NULL"
    )
    (benchmark_bytes,) = items.agg(F.sum(F.octet_length("text"))).first()
    schema = (
        f"doc_id {texts.dtypes[0][1]}, row_key string, item_id {items.dtypes[0][1]}, "
        "score double, similarity double, start long, end long"
    )
    strategy = (
        _find_leaks_by_join
        if (benchmark_bytes or 0) > settings.broadcast_bytes
        else _find_leaks_by_broadcast
    )
    return materialize(strategy(texts, items, settings, schema), "leaks")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated``, ``n_leaks`` and its highest-scoring leak, if any.

    Ties are broken by the smallest ``item_id``, then the earliest position. See ``find_leaks``.
    """
    detail_cols = ["item_id", "start", "end", "score", "similarity"]
    leaks = find_leaks(docs, benchmark, settings).distinct().groupBy("row_key")
    leaks = leaks.agg(
        F.count("*").alias("n_leaks"),
        F.min(F.struct(-F.col("score"), *detail_cols)).alias("best"),
    )
    report = join_lookup(
        docs.select("doc_id", row_key().alias("row_key")), leaks, ["row_key"]
    ).select(
        "doc_id",
        F.isnotnull("best").alias("contaminated"),
        "n_leaks",
        *(f"best.{name}" for name in detail_cols),
    )
    return report.fillna(0, ["n_leaks", "score", "similarity"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, leaving all columns unchanged."""
    return drop_listed_docs(docs, find_leaks(docs, benchmark, settings))


def _find_leaks_by_broadcast(
    texts: DataFrame, items: DataFrame, settings: LeakSettings, schema: str
) -> DataFrame:
    index = _SeedIndex(items.toArrow(), settings)
    partition_counts = texts.select("text").mapInArrow(
        index.count_documents, "seed long, documents long"
    )
    totals = (
        partition_counts.groupBy("seed")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.zeros(len(index.seeds) + 1)
    doc_counts[totals["seed"].to_numpy()] = totals["documents"].to_numpy()
    return texts.mapInArrow(
        partial(_scan_for_leaks, matcher=_LeakMatcher(index, doc_counts)), schema
    )


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, settings: LeakSettings, schema: str
) -> DataFrame:
    items = materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "items"
    )
    chains = materialize(
        find_seed_chains(texts, items, settings.seed_words, settings.seed_bits),
        "chains",
    )
    grouped_chains = salted_join(chains, items, ["item"], spread_by="row_key").groupBy(
        "row_key"
    )
    chains_per_doc = grouped_chains.agg(
        F.collect_list(F.struct("item_id", "text", "first", "last")).alias("chains")
    )
    prefiltered, _ = IdBloomFilter(chains, "row_key").split(texts)
    candidates = join_lookup(prefiltered, chains_per_doc, ["row_key"], "inner")
    return candidates.mapInArrow(
        partial(_align_candidate_batches, settings=settings), schema
    )


def _scan_for_leaks(
    batches: Iterator[pa.RecordBatch], matcher: _LeakMatcher
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches_by_text_size(batches):
        yield from matcher.leaks(docs)


def _align_candidate_batches(
    batches: Iterator[pa.RecordBatch], settings: LeakSettings
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches_by_text_size(batches):
        texts, text_indices = docs["text"].to_pylist(), run_indices(
            docs["chains"].value_lengths().to_numpy()
        )
        corpus, (item_ids, items, *bounds) = (
            _hash_texts(texts),
            docs["chains"].flatten().flatten(),
        )
        first, last = (
            corpus.starts[text_indices] + bound.to_numpy() for bound in bounds
        )
        yield _align_chains(
            docs,
            texts,
            corpus,
            _SeedChains(
                text_indices, first, last, _hash_texts(items.to_pylist()), item_ids
            ),
            settings,
        )


def _align_chains(
    docs: pa.RecordBatch,
    texts: list[str],
    corpus: Stretches,
    chains: _SeedChains,
    settings: LeakSettings,
) -> pa.RecordBatch:
    """Pad each chain by 1.5 times its item's length on both sides, align it with the item, and return the leaks."""
    text_indices = chains.text
    margin = chains.items.lengths * 3 // 2
    window_starts = np.maximum(chains.first - margin, corpus.starts[text_indices])
    window_stops = np.minimum(
        chains.last + margin, corpus.starts[text_indices] + corpus.lengths[text_indices]
    )
    scores, starts, ends = align(
        chains.items,
        Stretches(corpus.words, window_starts, window_stops - window_starts),
    ).T
    matches = np.flatnonzero(
        scores / MATCH >= settings.points_needed(chains.items.lengths)
    )
    text_indices = text_indices[matches]
    match_scores = scores[matches] / MATCH
    offsets = window_starts[matches] - corpus.starts[text_indices]
    spans = _character_spans(
        texts, text_indices, offsets + starts[matches], offsets + ends[matches] - 1
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(text_indices),
            "row_key": docs["row_key"].take(text_indices),
            "item_id": chains.item_ids.take(matches),
            "score": match_scores,
            "similarity": match_scores / chains.items.lengths[matches],
            "start": spans[0],
            "end": spans[1],
        }
    )


def _hash_texts(texts: list[str | None]) -> Stretches:
    words, lengths = hash_words(texts)
    return Stretches(words, run_starts(lengths), lengths)


def _character_spans(
    texts: list[str], text_indices: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> np.ndarray:
    """Convert first and last word indices to a (2, n) array of start and end character offsets."""
    spans = np.empty((2, len(text_indices)), np.int64)
    for text_idx in np.unique(text_indices):
        bounds, passages = word_spans(texts[text_idx]), np.flatnonzero(
            text_indices == text_idx
        )
        spans[:, passages] = [bounds[i][0] for i in firsts[passages]], [
            bounds[i][1] for i in lasts[passages]
        ]
    return spans
