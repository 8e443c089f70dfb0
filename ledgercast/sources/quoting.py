"""Executor-side logic for parsing delimited files into records, operating on Arrow batches of lines.

A line starts either outside quotes or inside a quoted field. Its *transition* maps each of these start states to
whether the line ends inside quotes. A record is a run of lines that ends with the first line to end outside quotes.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FRAGMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(("begins_inside", "opens", "closes", "leads"), pa.bool_()),
        "size": pa.int64(),
    }
)
SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "file": pa.int64(),
        "split": pa.int64(),
        **dict.fromkeys(("filled", "from_outside", "from_inside"), pa.bool_()),
        "fragments": pa.list_(_FRAGMENT_TYPE),
        "texts": pa.list_(pa.string()),
    }
)
RECORD_SCHEMA = "source string, record string, is_header boolean, unclosed boolean"

Batches = Iterator[pa.RecordBatch]
QuoteTransitions = tuple[np.ndarray, np.ndarray]


class SplitMetadata(NamedTuple):
    """Metadata shared by all lines in a split. ``source`` is the caller's identifier for the file."""

    source: str
    file: int
    split: int
    separator: str
    preamble: int


class Entry(NamedTuple):
    """A split's initial parser state, and whether its boundary records are reassembled from fragments separately."""

    header_due: bool
    inside: bool = False
    head_rejoined: bool = False
    tail_rejoined: bool = False


def compute_quote_transitions(lines: pa.Array, separator: str) -> QuoteTransitions:
    """Return whether each line ends inside quotes, for both start states: outside and inside quotes."""
    quoted = '(?:[^"]|"")*'
    unquoted = f'(?:[^"{separator}][^{separator}]*)?[{separator}]'
    unclosed = f'(?:(?:"{quoted}")?{unquoted})*"{quoted}'
    patterns = (f"^{unclosed}$", f'^{quoted}(?:"{unquoted}{unclosed})?$')
    return tuple(
        _to_numpy_mask(pc.match_substring_regex(lines.cast(pa.binary()), pattern))
        for pattern in patterns
    )


def survey(batches: Batches, limit: int) -> Batches:
    """Yield each split's quote transition and boundary record fragments, for each possible start state.

    A file's first split is omitted if it contains the header and ends outside quotes, as it affects no other split.
    """
    for split, chunks in _group_by_split(batches):
        scanners = [
            _BoundaryScanner(inside, limit)
            for inside in (False, True)[: 1 + (split.split > 0)]
        ]
        non_empty_count = 0
        for lines in chunks:
            transitions = compute_quote_transitions(lines, split.separator)
            non_empty_count += _is_non_empty(lines).sum()
            for scanner in scanners:
                scanner.advance(lines, transitions)
        if split.split > 0 or scanners[0].inside or not non_empty_count:
            fragments = [
                fragment
                for scanner in scanners
                for fragment in scanner.fragments(non_empty_count)
            ]
            state_fields = {
                "filled": bool(non_empty_count),
                "from_outside": scanners[0].inside,
                "from_inside": scanners[-1].inside,
            }
            fragment_fields = {
                "fragments": [metadata for metadata, _ in fragments],
                "texts": [text for _, text in fragments],
            }
            yield pa.RecordBatch.from_pylist(
                [split._asdict() | state_fields | fragment_fields], SPLIT_SUMMARY_SCHEMA
            )


def cut_records(
    batches: Batches, entries: Mapping[tuple[int, int], Entry], limit: int
) -> Batches:
    """Yield the records within each split as ``RECORD_SCHEMA``. Splits not in ``entries`` start outside quotes."""
    for split, chunks in _group_by_split(batches):
        entry = entries.get(
            (split.file, split.split), Entry(header_due=split.split == 0)
        )
        header_pending = entry.header_due
        for runs, is_malformed in _iter_local_runs(
            chunks, split.separator, entry, limit
        ):
            records, unclosed = _assemble_records(runs, is_malformed, split.separator)
            is_header = np.zeros(len(records), bool)
            if header_pending:
                is_header[np.flatnonzero(_is_non_empty(records))[:1]] = True
                header_pending = not is_header.any()
            source = pa.repeat(pa.scalar(split.source, pa.string()), len(records))
            yield pa.record_batch(
                {
                    "source": source,
                    "record": records,
                    "is_header": is_header,
                    "unclosed": unclosed,
                }
            )


class _SplitScanner:
    """Scans a split's lines, buffering the incomplete record (``size`` bytes so far) up to ``limit`` bytes."""

    def __init__(self, inside: bool, limit: int, size: int = 0):
        self.inside = inside
        self.limit = limit
        self.size = size
        self.held = pa.array([], pa.string())

    def advance(
        self, lines: pa.Array, transitions: QuoteTransitions
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Consume ``lines`` and return the runs that complete a record or exceed the limit, with their record sizes."""
        inside = _scan_quote_states(transitions, self.inside)
        byte_offsets = self.size + np.cumsum(pc.binary_length(lines).to_numpy() + 1)
        end_indices = np.flatnonzero(~inside)
        sizes = np.diff(byte_offsets[end_indices], prepend=0)
        self.inside, self.size = bool(inside[-1]), int(byte_offsets[-1] - sizes.sum())
        if self.size > self.limit:
            end_indices = np.r_[end_indices, len(lines) - 1]
            sizes = np.r_[sizes, self.size]
        run_offsets = np.r_[0, len(self.held) + end_indices + 1]
        lines = pa.concat_arrays([self.held, lines])
        self.held = lines[run_offsets[-1] :]
        return pa.ListArray.from_arrays(run_offsets, lines), sizes


class _BoundaryScanner(_SplitScanner):
    """A scanner that captures the lines before a split's first record boundary and after its last."""

    def __init__(self, inside: bool, limit: int):
        super().__init__(inside, limit)
        self._begins_inside = inside
        self._closes = False
        self._head = None

    def advance(
        self, lines: pa.Array, transitions: QuoteTransitions
    ) -> tuple[pa.ListArray, np.ndarray]:
        runs, sizes = super().advance(lines, transitions)
        self._closes |= len(runs) > (self.size > self.limit)
        if self._head is None and len(runs):
            self._head = int(sizes[0]), runs[0].values
        return runs, sizes

    def fragments(self, non_empty_count: int) -> Iterator[tuple[tuple, str | None]]:
        def build_fragment(
            opens: bool, closes: bool, size: int, lines: pa.Array
        ) -> tuple[tuple, str | None]:
            is_first_record = opens and bool(
                _is_non_empty(lines).sum() == non_empty_count
            )
            text = "\n".join(lines.to_pylist()) if size <= self.limit else None
            return (self._begins_inside, opens, closes, is_first_record, size), text

        if self._begins_inside:
            yield build_fragment(
                False, self._closes, *self._head or (self.size, self.held)
            )
        if self.inside and (self._closes or not self._begins_inside):
            yield build_fragment(True, False, self.size, self.held)


def _scan_quote_states(transitions: QuoteTransitions, inside: bool) -> np.ndarray:
    """Compute the quote state after each line with a prefix scan of the transitions.

    A line with the same end state for both start states resets the state. Each toggling line after it inverts it.
    """
    from_outside, from_inside = transitions
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggle_parity)), -1)
    )
    return (
        np.where(last_reset < 0, inside, (from_outside ^ toggle_parity)[last_reset])
        ^ toggle_parity
    )


def _iter_local_runs(
    chunks: Iterable[pa.Array], separator: str, entry: Entry, limit: int
) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
    """Yield a split's runs of lines with a malformed-record mask, skipping fragments reassembled separately."""
    scanner = _SplitScanner(
        entry.inside,
        limit,
        limit + 1 if entry.inside and not entry.head_rejoined else 0,
    )
    skip = int(entry.head_rejoined)
    for lines in chunks:
        runs, sizes = scanner.advance(
            lines, compute_quote_transitions(lines, separator)
        )
        if len(runs):
            yield runs[skip:], sizes[skip:] > limit
            skip = 0
    if len(scanner.held) and not (skip or entry.tail_rejoined):
        yield pa.ListArray.from_arrays([0, len(scanner.held)], scanner.held), np.array(
            [True]
        )


def _assemble_records(
    runs: pa.ListArray, is_malformed: np.ndarray, separator: str
) -> tuple[pa.Array, np.ndarray]:
    """Return one record per run (one per line for malformed runs) and a mask of records with an unclosed quote."""
    lines = runs.flatten()
    line_counts = runs.value_lengths().to_numpy()
    in_malformed_run = np.repeat(is_malformed, line_counts)
    starts = np.union1d(
        np.cumsum(line_counts) - line_counts, np.flatnonzero(in_malformed_run)
    )
    unclosed = (
        in_malformed_run & compute_quote_transitions(lines, separator)[0]
        if is_malformed.any()
        else in_malformed_run
    )
    return (
        pc.binary_join(
            pa.ListArray.from_arrays(np.r_[starts, len(lines)], lines), "\n"
        ),
        unclosed[starts],
    )


def _group_by_split(
    batches: Batches,
) -> Iterator[tuple[SplitMetadata, Iterator[pa.Array]]]:
    """Yield each split with its lines in chunks, stripping the BOM and preamble from each file's first line."""

    def iter_chunks() -> Iterator[tuple[SplitMetadata, pa.Array]]:
        previous_split = None
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(
                    np.diff(batch["file"].to_numpy())
                    | np.diff(batch["split"].to_numpy())
                )
                + 1
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                split = SplitMetadata(
                    *(batch[name][start].as_py() for name in SplitMetadata._fields)
                )
                lines = batch["value"][start:stop]
                if split != previous_split and split.split == 0:
                    first_line = (
                        lines[0]
                        .as_buffer()
                        .to_pybytes()
                        .decode("utf-8-sig", "replace")[split.preamble :]
                    )
                    lines = pa.concat_arrays(
                        [pa.array([first_line]), lines[1:].cast(pa.string())]
                    )
                previous_split = split
                yield split, lines.cast(pa.string())

    for split, split_chunks in groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield split, (lines for _, lines in split_chunks)


def _is_non_empty(lines: pa.Array) -> np.ndarray:
    return _to_numpy_mask(pc.and_(pc.not_equal(lines, ""), pc.not_equal(lines, "\r")))


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
