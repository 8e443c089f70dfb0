"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from typing import NamedTuple

import numpy as np

from ledgercast.llm.arrays import slice_by_size

MATCH, MISMATCH, GAP = 2, -1, -1
MAX_BATCH_CELLS = 2**16

# Each cell packs its score into the high bits and its alignment's start position into the low bits.
_SCORE_SHIFT = 32


class Stretches(NamedTuple):
    """Spans of a shared word array, defined by start offsets and lengths."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def pick(self, indices: np.ndarray) -> "Stretches":
        return self._replace(starts=self.starts[indices], lengths=self.lengths[indices])


def align(queries: Stretches, passages: Stretches) -> np.ndarray:
    """Return the best local alignment's score, passage start and passage end for each query-passage pair."""
    results = np.zeros((len(queries.starts), 3), np.int64)
    length_buckets = np.frexp(passages.lengths)[1]
    for bucket in np.unique(length_buckets):
        indices = np.flatnonzero(length_buckets == bucket)
        indices = indices[np.argsort(queries.lengths[indices])]
        for batch in slice_by_size(passages.lengths[indices], MAX_BATCH_CELLS):
            results[indices[batch]] = _align_padded(
                queries.pick(indices[batch]), passages.pick(indices[batch])
            )
    return results


def _align_padded(queries: Stretches, passages: Stretches) -> np.ndarray:
    """Align a padded batch one scoring matrix row at a time, using a cumulative maximum for horizontal gaps."""
    offsets = np.arange(passages.lengths.max() + 1)
    in_bounds = offsets[1:] <= passages.lengths[:, None]
    passage_words = passages.words.take(
        passages.starts[:, None] + offsets[:-1], mode="clip"
    )
    gap_penalties = offsets * (GAP << _SCORE_SHIFT)
    cells = np.tile(offsets, (len(passage_words), 1))
    best_cells = cells.copy()
    for position in range(queries.lengths.max()):
        query_words = queries.words.take(queries.starts + position, mode="clip")
        is_match = (
            (passage_words == query_words[:, None])
            & in_bounds
            & (position < queries.lengths)[:, None]
        )
        diagonal = cells[:, :-1] + np.where(
            is_match, MATCH << _SCORE_SHIFT, MISMATCH << _SCORE_SHIFT
        )
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + (GAP << _SCORE_SHIFT)), offsets[1:]
        )
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(best_cells, cells, out=best_cells)
    ends = (best_cells >> _SCORE_SHIFT).argmax(axis=1)
    scores, starts = np.divmod(
        best_cells[np.arange(len(best_cells)), ends], 1 << _SCORE_SHIFT
    )
    return np.stack([scores, starts, ends], axis=1)
