"""Substring deduplication by prefix doubling: remove passages that already occur in an earlier document.

A window can occur in two documents only if all shorter windows inside it do. The search therefore starts with all
short windows, and each level doubles the length of only the repeated ones, until none remain. Most text is
pruned at the first level.

Documents are materialized once, in blocks. After that, only window keys and their aggregates are shuffled. Below
the target length, keys are just wide enough to prune most windows, and a hash collision only retains an extra
candidate. At or above the target length, each window has two independent 63-bit keys, and both must match.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.arrays import (
    limit_batch_bytes,
    offsets_within_runs,
    run_indices,
    run_starts,
    slice_texts_by_bytes,
)
from ledgercast.llm.exchange import (
    REQUEST_SCHEMA,
    KeyExchange,
    KeyGroups,
    RoutingSettings,
)
from ledgercast.llm.words import hash_words
from ledgercast.operators.frames import union_by_name
from ledgercast.sources.folders import estimate_bucket_count, materialize_buckets

_DOCUMENT_SCHEMA = "block long, row long, doc_id long, text string"
_RUNS_TYPE = "array<struct<start: int, stop: int>>"
_ARROW_RUNS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))

# Extra key bits beyond those needed to index the windows. Limits the collision rate of short keys to 1 in 16.
_SPARE_KEY_BITS = 4

# The odd multipliers of the SplitMix64 generator.
_JOIN = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class PrefixDoublingConfig:
    """Search settings. ``window_words`` is the target window length; the others affect only cost and memory.

    Each task processes about ``bucket_bytes`` of stored input and holds ``block_bytes`` of text in memory at a time.
    """

    window_words: int = 50
    shortest_words: int = 12
    block_bytes: int = 2**23
    routing: RoutingSettings = RoutingSettings()
    bucket_bytes: int = 2**27

    def __post_init__(self):
        if min(self.window_words, self.shortest_words) < 1:
            raise ValueError("a window has at least one word")

    def lengths(self) -> Iterator[int]:
        """Yield each level's window length: the target halved toward ``shortest_words``, then doubled indefinitely."""
        halvings = max(int(math.log2(self.window_words / self.shortest_words)), 0)
        return (
            math.ceil(self.window_words * 2.0**level)
            for level in itertools.count(-halvings)
        )


def remove_repeated_passages(
    docs: DataFrame, settings: PrefixDoublingConfig = PrefixDoublingConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` word ranges and remaining ``text``.

    Words are split on ASCII whitespace and compared verbatim. A word is removed, along with its trailing whitespace,
    if it lies in a window that also occurs in the original text of a document with a smaller id. All other
    characters are preserved, as are passages that repeat only within one document.

    A null text has no words and stays null. Texts are never truncated, and those shorter than a window are
    unchanged. Ids are integers and nulls sort last. Rows that share an id are each returned and are not deduplicated
    against each other. Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    (corpus, levels), window_words = (
        _find_repeated_windows(docs, settings),
        settings.window_words,
    )
    empty_df = corpus.selectExpr(
        "block", "row", f"CAST(NULL AS {_RUNS_TYPE}) AS copied"
    ).limit(0)
    target_level = next(
        (level for length, level in levels if length == window_words), empty_df
    )
    removals = target_level.filter("size(copied) > 0").selectExpr(
        "block AS cut_block", "row AS cut_row", "copied"
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, removed {_RUNS_TYPE}, text string"
    )
    by_block = corpus.groupBy("block").cogroup(removals.groupBy("cut_block"))
    return by_block.applyInArrow(
        lambda block, spans: _remove_duplicate_windows(block, spans, window_words),
        schema,
    )


def repetition_profile(
    docs: DataFrame, settings: PrefixDoublingConfig = PrefixDoublingConfig()
) -> DataFrame:
    """Summarize shared passages by length, with a row for the target length and each doubling that has repeats.

    For each length in ``words``, count the ``windows`` that also occur in another row and the ``documents`` that
    contain one. Tokenization and edge cases match ``remove_repeated_passages``, except that ids are ignored.
    """
    _, levels = _find_repeated_windows(docs, settings)
    counts = [
        level.selectExpr(f"{length}L AS words", "row", "inline(repeated)")
        .groupBy("words")
        .agg(
            F.count_distinct("row").alias("documents"),
            F.expr("sum(stop - start) AS windows"),
        )
        for length, level in levels
        if length >= settings.window_words
    ]
    return union_by_name(
        [
            docs.sparkSession.range(0).selectExpr(
                "id words", "id documents", "id windows"
            ),
            *counts,
        ]
    )


def _find_repeated_windows(
    docs: DataFrame, settings: PrefixDoublingConfig
) -> tuple[DataFrame, Iterator[tuple[int, DataFrame]]]:
    """Return the materialized corpus and its levels, bucketed identically so they cogroup without a shuffle."""
    num_buckets = estimate_bucket_count(docs, settings.bucket_bytes)
    corpus = _store_in_blocks(docs, settings.block_bytes, num_buckets)
    return corpus, _iter_doubling_levels(corpus, settings, num_buckets)


def _iter_doubling_levels(
    corpus: DataFrame, settings: PrefixDoublingConfig, num_buckets: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length and the documents with ``repeated`` windows, encoded as runs of start offsets."""
    level = corpus.withColumn(
        "repeated", F.expr("array(struct(0 AS start, int(n_words) AS stop))")
    )
    prev_length = 1
    for length in settings.lengths():
        extend_sql = f"transform(repeated, run -> struct(run.start AS start, run.stop - {length - prev_length} AS stop))"
        runs_sql = f"filter({extend_sql}, run -> run.start < run.stop) AS candidates"
        candidates = level.selectExpr(
            "block", "row", "doc_id", "text", runs_sql
        ).filter("size(candidates) > 0")
        (num_windows,) = (
            candidates.select(F.inline("candidates"))
            .selectExpr("sum(stop - start)")
            .first()
        )
        if not num_windows:
            return
        search = _Level.of(candidates, length, num_windows, settings)
        level = _materialize_by_block(
            search.repeated_windows(candidates), "repeats", num_buckets
        )
        prev_length = length
        yield length, level


@dataclass(frozen=True)
class _Level:
    """The search at one window ``length``. Runs of fewer than ``shortest_run`` repeated windows are discarded."""

    length: int
    shortest_run: int
    exchange: KeyExchange

    @classmethod
    def of(
        cls,
        candidates: DataFrame,
        length: int,
        num_windows: int,
        settings: PrefixDoublingConfig,
    ) -> "_Level":
        plan_hops = partial(settings.routing.hops, candidates.sparkSession)
        if length >= settings.window_words:
            return cls(
                length,
                1,
                KeyExchange(63, plan_hops(2 * num_windows), (np.add, np.minimum)),
            )
        exchange = KeyExchange(
            num_windows.bit_length() + _SPARE_KEY_BITS,
            plan_hops(num_windows),
            (np.add,),
        )
        return cls(length, settings.window_words - length + 1, exchange)

    @property
    def decisive(self) -> bool:
        """Whether this level uses full-width keys and tracks each key's minimum id as well as its row count."""
        return self.shortest_run == 1

    def repeated_windows(self, candidates: DataFrame) -> DataFrame:
        """Return documents with ``repeated`` windows, marking windows that occur under a smaller id as ``copied``."""
        blocks = candidates.groupBy("block")
        replies = self.exchange.replies(
            blocks.applyInArrow(lambda block: self._ask(block), REQUEST_SCHEMA)
        )
        schema = f"{_DOCUMENT_SCHEMA}, repeated {_RUNS_TYPE}, copied {_RUNS_TYPE}"
        return blocks.cogroup(replies.groupBy("asker")).applyInArrow(
            lambda left, right: self._judge(left, right), schema
        )

    def _ask(self, block: pa.Table) -> pa.Table:
        windows = _Windows(block, self.length)
        groups = self._keys(windows)
        doc_idx = np.tile(windows.documents, 1 + self.decisive)
        values = [
            1
            + (groups.reduce(np.minimum, doc_idx) < groups.reduce(np.maximum, doc_idx))
        ]
        if self.decisive:
            values.append(groups.reduce(np.minimum, _doc_id_sort_keys(block)[doc_idx]))
        return pa.table(
            self.exchange.ask(block["block"][0].as_py(), groups.distinct, *values)
        )

    def _judge(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        windows = _Windows(block, self.length)
        totals = self._keys(windows).spread(self.exchange.totals(replies))
        totals = totals.reshape(1 + self.decisive, len(windows.starts), -1)
        repeated = windows.runs(totals[..., 0].min(axis=0) > 1, self.shortest_run)
        copied = pa.nulls(len(block), _ARROW_RUNS_TYPE)
        if self.decisive:
            copied = windows.runs(
                totals[..., 1].max(axis=0) < _doc_id_sort_keys(block)[windows.documents]
            )
        result = (
            block.drop_columns("candidates")
            .append_column("repeated", repeated)
            .append_column("copied", copied)
        )
        return result.filter(pc.greater(repeated.value_lengths(), 0))

    def _keys(self, windows: "_Windows") -> KeyGroups:
        hashes = np.concatenate(
            [windows.hashes(seed) for seed in range(1 + self.decisive)]
        )
        return KeyGroups((hashes >> (64 - self.exchange.key_bits)).view(np.int64))


class _Windows:
    """The ordered candidate windows of a block, each identified by its document index and start offset."""

    def __init__(self, block: pa.Table, length: int):
        candidates = block["candidates"].combine_chunks()
        starts, stops = (bound.to_numpy() for bound in candidates.flatten().flatten())
        doc_idx = run_indices(candidates.value_lengths().to_numpy())
        sizes = stops - starts
        self.documents = np.repeat(doc_idx.astype(np.int32), sizes)
        self.starts = (np.repeat(starts, sizes) + offsets_within_runs(sizes)).astype(
            np.int32
        )

        word_hashes, counts = hash_words(
            block["text"].cast(pa.large_binary()).to_pylist(), bytes.split
        )
        spans = sizes + length - 1
        self._words = word_hashes[
            np.repeat(run_starts(counts)[doc_idx] + starts, spans)
            + offsets_within_runs(spans)
        ]
        self._is_start = offsets_within_runs(spans) < np.repeat(sizes, spans)
        self._length, self._rows = length, len(block)

    def hashes(self, seed: int) -> np.ndarray:
        """Hash each window by combining the hashes of its two halves, which may overlap."""
        hashes = _mix_hashes(self._words.view(np.uint64) + np.uint64(seed))
        width = 1
        while step := min(width, self._length - width):
            hashes = _mix_hashes(hashes[:-step] * _JOIN + hashes[step:])
            width = width + step
        return hashes[self._is_start[: len(hashes)]]

    def runs(self, mask: np.ndarray, min_length: int = 1) -> pa.ListArray:
        """Return each document's runs of at least ``min_length`` selected windows with consecutive start offsets."""
        positions = self.documents[mask].astype(np.int64) << 32 | self.starts[mask]
        run_offsets = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
        sizes = np.diff(run_offsets, append=len(positions))
        doc_idx, starts = np.divmod(positions[run_offsets[sizes >= min_length]], 2**32)
        runs = pa.StructArray.from_arrays(
            [starts, starts + sizes[sizes >= min_length]], ["start", "stop"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(self._rows + 1)), runs
        ).cast(_ARROW_RUNS_TYPE)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> 30
    hashes *= _STIR
    hashes ^= hashes >> 27
    return hashes


def _doc_id_sort_keys(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(2**63 - 1).to_numpy()


def _store_in_blocks(docs: DataFrame, block_bytes: int, num_buckets: int) -> DataFrame:
    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part]
            for batch in batches
            for part in slice_texts_by_bytes(batch["text"], block_bytes)
        ):
            counts = [
                len(_word_starts(text or b""))
                for text in rows["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield rows.add_column(
                0, "block", pa.repeat(rows["row"][0], len(rows))
            ).append_column("n_words", counts)

    limit_batch_bytes(docs.sparkSession)
    df = docs.selectExpr(
        "monotonically_increasing_id() AS row",
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
    )
    return _materialize_by_block(
        df.mapInArrow(assign_blocks, f"{_DOCUMENT_SCHEMA}, n_words long"),
        "text-blocks",
        num_buckets,
    )


def _materialize_by_block(df: DataFrame, name: str, num_buckets: int) -> DataFrame:
    return materialize_buckets(
        df, name, "block", compression="zstd", buckets=num_buckets
    )


def _word_starts(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])


def _remove_duplicate_windows(
    block: pa.Table, removals: pa.Table, window_words: int
) -> pa.Table:
    """Remove the words covered by ``copied`` windows from each document in a block."""
    runs_by_row = dict(
        zip(removals["cut_row"].to_pylist(), removals["copied"].to_pylist())
    )
    removed = [
        _merge_word_ranges(runs_by_row.get(row, ()), window_words)
        for row in block["row"].to_pylist()
    ]
    texts = map(
        _remove_word_ranges, block["text"].cast(pa.large_binary()).to_pylist(), removed
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": block["n_words"],
            "n_removed": [
                sum(stop - start for start, stop in ranges) for ranges in removed
            ],
            "removed": pa.array(removed, _ARROW_RUNS_TYPE),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )


def _merge_word_ranges(runs: list[dict], window_words: int) -> list[tuple[int, int]]:
    """Convert runs of windows to word ranges, merging ranges that overlap or are adjacent."""
    ranges = []
    for run in runs:
        start = (
            ranges.pop()[0]
            if ranges and ranges[-1][1] >= run["start"]
            else run["start"]
        )
        ranges.append((start, run["stop"] + window_words - 1))
    return ranges


def _remove_word_ranges(
    text: bytes | None, ranges: list[tuple[int, int]]
) -> bytes | None:
    if not ranges:
        return text
    byte_offsets = np.r_[_word_starts(text), len(text)][np.ravel(ranges)]
    return b"".join(
        text[start:stop]
        for start, stop in np.r_[0, byte_offsets, len(text)].reshape(-1, 2)
    )
