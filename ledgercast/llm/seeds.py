"""Seed n-grams for matching passages to benchmark items, and a seed join for benchmarks too large to broadcast.

A *chain* is a sequence of one item's seed hits in a text, with no gap longer than the item. Each seed is weighted by
inverse document frequency (IDF), divided by the number of items that contain it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.arrays import run_indices, run_starts, slice_texts_by_bytes
from ledgercast.llm.rows import salted_join
from ledgercast.llm.words import hash_words
from ledgercast.sources.folders import materialize

MAX_BATCH_TEXT_BYTES = 2**22

# Weights are fixed-point integers at this scale, so their sums do not depend on summation order.
UNITS_PER_BIT = 2**24

# The seed Bloom filter is serialized with the tasks, so cap it at 32 MB.
MOST_FILTER_WORDS = 2**22

_HASH_MULTIPLIER = 0x5851F42D4C957F2D


def ngrams(
    words: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of each text's n-grams and skip-grams (one word skipped before the last).

    Both use the same hash, so an n-gram matches a skip-gram where a word was inserted or deleted.
    """
    padded, prefix_hash = np.r_[words, np.zeros(size, np.int64)], 0
    for shift in range(size - 1):
        prefix_hash = (
            prefix_hash + padded[shift : shift + len(words)]
        ) * _HASH_MULTIPLIER
    hashes = np.stack(
        [prefix_hash + padded[last : last + len(words)] for last in (size - 1, size)],
        axis=1,
    )
    in_bounds = np.ones(hashes.shape, bool)
    for shift in range(1, size + 1):
        in_bounds[
            np.cumsum(lengths)[lengths >= shift] - shift, int(shift == size) :
        ] = False
    return np.flatnonzero(in_bounds) >> 1, hashes[in_bounds]


def split_batches_by_text_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["text"], MAX_BATCH_TEXT_BYTES)
    )


def find_seed_chains(
    texts: DataFrame, items: DataFrame, seed_words: int, seed_bits: float
) -> DataFrame:
    """Find chains whose weight reaches ``seed_bits`` or half of their item's total weight.

    Return ``row_key``, ``item``, and the word positions of each chain's ``first`` and ``last`` seed.

    ``texts`` has ``row_key`` and ``text`` and is scanned once, emitting only n-grams that pass a Bloom filter of all
    seeds. ``items`` has a unique ``item`` and its ``text``, and is never collected to the driver.
    """
    item_seeds = items.mapInArrow(
        partial(_extract_seeds, size=seed_words), "seed long, item long, reach long"
    )
    item_seeds = materialize(item_seeds, "item-seeds")
    filter_ngrams = partial(
        _filter_candidate_ngrams, size=seed_words, known=_SeedFilter.of(item_seeds)
    )
    hits = texts.mapInArrow(
        filter_ngrams, "row_key string, hits array<struct<position: long, seed: long>>"
    )
    hits = materialize(
        hits.withColumn("row", F.monotonically_increasing_id()), "seed-hits"
    )

    weighted_seeds = _add_seed_weights(item_seeds, hits, seed_bits)
    pairs = salted_join(
        hits.select("row", "row_key", F.inline("hits")),
        weighted_seeds,
        ["seed"],
        spread_by="row",
    )
    position_window = Window.partitionBy("row", "item").orderBy("position")
    return (
        pairs.withColumn(
            "opens",
            F.col("position") - F.lag("position").over(position_window)
            > F.col("reach"),
        )
        .withColumn("chain", F.count_if("opens").over(position_window))
        .groupBy("row", "item", "chain", "row_key", "needed")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.sum("weight").alias("weight"),
        )
        .filter("weight >= needed")
        .select("row_key", "item", "first", "last")
        .distinct()
    )


class _SeedFilter:
    """A Bloom filter with one 64-bit word per seed. Saturation adds false positives, which the exact join removes."""

    # A seed's low bits select four bits within a word, and the remaining bits select the word.
    BIT_SHIFTS, WORD_SHIFT = (0, 6, 12, 18), 24

    def __init__(self, words: np.ndarray):
        self._words = words

    @classmethod
    def of(cls, item_seeds: DataFrame) -> "_SeedFilter":
        words = np.zeros(min(item_seeds.count() + 1, MOST_FILTER_WORDS), np.int64)
        slot = F.pmod(F.shiftright("seed", cls.WORD_SHIFT), F.lit(len(words)))
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in cls.BIT_SHIFTS
        )
        used_slots = (
            item_seeds.groupBy(slot.alias("slot"))
            .agg(F.expr(f"bit_or({bitmask_sql}) AS word"))
            .toArrow()
        )
        words[used_slots["slot"].to_numpy()] = used_slots["word"].to_numpy()
        return cls(words)

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        bitmasks = np.bitwise_or.reduce(
            [1 << (seeds >> shift & 63) for shift in self.BIT_SHIFTS]
        )
        return (
            self._words[(seeds >> self.WORD_SHIFT) % len(self._words)] & bitmasks
        ) == bitmasks


def _add_seed_weights(
    item_seeds: DataFrame, hits: DataFrame, seed_bits: float
) -> DataFrame:
    """Add each seed's ``weight`` and its item's minimum chain weight, ``needed``."""
    corpus_seeds = hits.select(F.explode(F.array_distinct("hits.seed")).alias("seed"))
    grouped_seeds = item_seeds.unionByName(
        corpus_seeds, allowMissingColumns=True
    ).groupBy("seed")
    counts = grouped_seeds.agg(
        F.count("item").alias("holders"),
        F.count_if(F.isnull("item")).alias("documents"),
    )
    idf = F.rint(
        F.log2(1 + hits.count() / F.greatest("documents", F.lit(1))) * UNITS_PER_BIT
    )
    weights = counts.filter("holders > 0").select(
        "seed", F.floor(idf / F.col("holders")).alias("weight")
    )
    min_weight = F.least(
        F.lit(seed_bits * UNITS_PER_BIT),
        F.sum("weight").over(Window.partitionBy("item")) / 2,
    )
    return salted_join(item_seeds, weights, ["seed"], spread_by="item").withColumn(
        "needed", min_weight
    )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct seeds of each item, with the item's length in words."""
    for items in split_batches_by_text_size(batches):
        words, lengths = hash_words(items["text"].to_pylist())
        positions, hashes = ngrams(words, lengths, size)
        seeds, item_indices = np.unique(
            [hashes, run_indices(lengths)[positions]], axis=1
        )
        yield pa.record_batch(
            {
                "seed": seeds,
                "item": items["item"].take(item_indices),
                "reach": lengths[item_indices],
            }
        )


def _filter_candidate_ngrams(
    batches: Iterator[pa.RecordBatch], size: int, known: _SeedFilter
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per text, containing the n-grams that pass the seed Bloom filter."""
    for docs in split_batches_by_text_size(batches):
        words, lengths = hash_words(docs["text"].to_pylist())
        positions, hashes = ngrams(words, lengths, size)
        is_candidate = known.may_hold(hashes)
        offsets = np.searchsorted(positions[is_candidate], np.r_[0, np.cumsum(lengths)])
        relative_positions = positions[is_candidate] - np.repeat(
            run_starts(lengths), np.diff(offsets)
        )
        hits = pa.StructArray.from_arrays(
            [relative_positions, hashes[is_candidate]], ["position", "seed"]
        )
        yield pa.record_batch(
            {
                "row_key": docs["row_key"],
                "hits": pa.ListArray.from_arrays(offsets, hits),
            }
        )
