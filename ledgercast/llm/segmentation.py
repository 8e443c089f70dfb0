"""Marginalize over all segmentations of words into the subword pieces of a fixed vocabulary."""

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgercast.llm.arrays import (
    flatten_bytes,
    offsets_within_runs,
    run_indices,
    slice_by_size,
    run_starts,
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# A forward pass takes one step per byte of its longest word, so long words are split into chunks of about this size.
CHUNK_BYTES = 128
WORD_BYTES_AT_ONCE = 2**17


def read_pieces(path: str | None = None) -> list[bytes]:
    """Read the pieces from a tiktoken rank file, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to the folder with {DEFAULT_VOCABULARY}"
        )
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of words, with one edge per occurrence of a piece.

    A word of n bytes has n + 1 nodes (cut positions). Edges are sorted by end offset within the word, then by length,
    so each slice between two ``steps`` has at most one edge per word and depends only on earlier slices.
    """

    first_cuts: np.ndarray
    last_cuts: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    steps: np.ndarray

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return marginal log-likelihoods of shape (words, models), given ``log_probs`` of shape (pieces, models)."""
        return self.sweep(log_probs)[self.last_cuts]

    def expected_counts(
        self, log_probs: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece under one model, weighting words by ``occurrences``."""
        log_alpha = self.sweep(log_probs)
        log_beta = self.sweep(log_probs, backward=True)
        word_idx = run_indices(self.last_cuts - self.first_cuts + 1)[self.sources]
        edge_log_probs = (
            log_alpha[self.sources] + log_probs[self.pieces] + log_beta[self.targets]
        )
        posteriors = np.exp(edge_log_probs - log_alpha[self.last_cuts][word_idx])
        return np.bincount(
            self.pieces, posteriors * occurrences[word_idx], len(log_probs)
        )

    def sweep(self, log_probs: np.ndarray, backward: bool = False) -> np.ndarray:
        """Run the forward (or backward) algorithm on all words and return the log probability of reaching each node."""
        scores = np.full((self.last_cuts[-1] + 1, *log_probs.shape[1:]), -np.inf)
        scores[self.last_cuts if backward else self.first_cuts] = 0
        sources, targets = (
            (self.targets, self.sources) if backward else (self.sources, self.targets)
        )
        for edges in self._runs(backward):
            path_scores = scores.take(sources[edges], axis=0) + log_probs.take(
                self.pieces[edges], axis=0
            )
            scores[targets[edges]] = np.logaddexp(
                scores.take(targets[edges], axis=0), path_scores
            )
        return scores

    def _runs(self, backward: bool) -> Iterator[slice]:
        for bounds in pairwise(self.steps[::-1] if backward else self.steps):
            yield slice(*sorted(bounds))


class _Chunk(NamedTuple):
    """A chunk of a long word.

    Pieces from the previous chunk may cover the first ``lead`` bytes. The last ``overhang`` bytes belong to the
    next chunk.
    """

    text: bytes
    lead: int
    overhang: int


class Vocabulary:
    """A trie of subword pieces with byte fallback, so every word has at least one segmentation."""

    def __init__(self, pieces: Sequence[bytes]):
        unique_pieces = dict.fromkeys(
            [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in unique_pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminal_nodes.append(node)
        self.size = len(unique_pieces)
        self._longest = max(map(len, unique_pieces))
        self._branches = pd.Index(np.fromiter(children, np.int64))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(self.size)

    def log_likelihoods(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Compute exact (words, models) log-likelihoods in bounded memory for non-empty words of any length."""
        sizes = flatten_bytes(words)[1]
        result = np.empty((len(words), log_probs.shape[1]))
        short_idx = np.flatnonzero(sizes <= 8 * CHUNK_BYTES)
        for batch_idx in (
            short_idx[part]
            for part in slice_by_size(sizes[short_idx], WORD_BYTES_AT_ONCE)
        ):
            result[batch_idx] = self.lattice(words.take(batch_idx)).log_likelihoods(
                log_probs
            )
        long_idx = np.flatnonzero(sizes > 8 * CHUNK_BYTES)
        chunks_by_word = [
            self._chunks(word)
            for word in words.take(long_idx).cast(pa.binary()).to_pylist()
        ]
        transfers = self._transfers(
            [chunk for chunks in chunks_by_word for chunk in chunks], log_probs
        )
        for word_idx, word_chunks in zip(long_idx, chunks_by_word):
            log_alpha = np.zeros((1, result.shape[1]))
            for transfer in islice(transfers, len(word_chunks)):
                log_alpha = np.logaddexp.reduce(log_alpha[:, None] + transfer, axis=0)
            result[word_idx] = log_alpha[0]
        return result

    def lattice(self, words: pa.Array, overhangs: np.ndarray | int = 0) -> Lattice:
        """Build the lattice for one or more non-empty words. No piece starts in a word's last ``overhangs`` bytes."""
        data, sizes = flatten_bytes(words)
        word_idx = run_indices(sizes)
        offset = offsets_within_runs(sizes)
        starts, lengths, pieces = self._edges(
            data, sizes[word_idx] - offset, offset < (sizes - overhangs)[word_idx]
        )
        ends = (offset[starts] + lengths).astype(np.min_scalar_type(sizes.max()))
        order = np.argsort(ends, kind="stable")
        sources = (starts + word_idx[starts])[order]
        lengths = lengths[order]
        ends = ends[order]
        boundaries = (
            np.flatnonzero((ends[1:] != ends[:-1]) | (lengths[1:] != lengths[:-1])) + 1
        )
        first_cuts = run_starts(sizes + 1)
        steps = np.r_[0, boundaries, len(order)]
        return Lattice(
            first_cuts,
            first_cuts + sizes,
            sources,
            sources + lengths,
            pieces[order],
            steps,
        )

    def _chunks(self, word: bytes) -> list[_Chunk]:
        """Split a long word into chunks, choosing boundaries that minimize how far pieces extend past them."""
        data = np.frombuffer(word, np.uint8)
        max_ends = np.zeros(len(word) + 1, np.int32)
        for offset in range(0, len(word), WORD_BYTES_AT_ONCE):
            batch = data[offset : offset + WORD_BYTES_AT_ONCE + self._longest]
            starts, lengths, _ = self._edges(
                batch, np.arange(len(batch), 0, -1), np.ones(len(batch), bool)
            )
            np.maximum.at(
                max_ends,
                offset + starts + 1,
                (offset + starts + lengths).astype(np.int32),
            )
        overhang = np.maximum.accumulate(max_ends) - np.arange(
            len(max_ends), dtype=np.int32
        )
        cuts = [0]
        cut_limit = len(word) - CHUNK_BYTES - self._longest
        while (
            min_cut := cuts[-1] + int(overhang[cuts[-1]]) + CHUNK_BYTES // 2
        ) < cut_limit:
            cuts.append(
                min_cut + int(overhang[min_cut : min_cut + CHUNK_BYTES].argmin())
            )
        bounds = pairwise([*cuts, len(word)])
        return [
            _Chunk(word[start : stop + overhang[stop]], overhang[start], overhang[stop])
            for start, stop in bounds
        ]

    def _transfers(
        self, chunks: list[_Chunk], log_probs: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each chunk's transfer matrix: the log probability from each entry node to each exit node."""
        costs = np.array(
            [len(chunk.text) * (chunk.lead + 1) for chunk in chunks], np.int64
        )
        for batch in (
            chunks[part] for part in slice_by_size(costs, 2 * WORD_BYTES_AT_ONCE)
        ):
            suffixes = [
                (chunk.text[entry:], chunk.overhang)
                for chunk in batch
                for entry in range(chunk.lead + 1)
            ]
            texts, overhangs = zip(*suffixes)
            lattice = self.lattice(pa.array(texts), np.array(overhangs))
            log_alpha, ends = lattice.sweep(log_probs), iter(lattice.last_cuts.tolist())
            for chunk in batch:
                yield np.array(
                    [
                        log_alpha[end - chunk.overhang : end + 1]
                        for end in islice(ends, chunk.lead + 1)
                    ]
                )

    def _edges(
        self, data: np.ndarray, remaining_bytes: np.ndarray, start_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Return the start, length and id of every matching piece, traversing the trie from all offsets at once."""
        starts = np.flatnonzero(start_mask)
        nodes = np.int64(0)
        matches = []
        for length in count(1):
            nodes = (
                self._branches.get_indexer(nodes * 256 + data[starts + length - 1]) + 1
            )
            piece_ids = self._piece_at[nodes]
            match_idx = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    starts[match_idx],
                    np.full(len(match_idx), length, np.int16),
                    piece_ids[match_idx],
                )
            )
            active_idx = np.flatnonzero(
                (nodes > 0) & (remaining_bytes[starts] > length)
            )
            starts = starts[active_idx]
            nodes = nodes[active_idx]
            if not len(starts):
                return map(np.concatenate, zip(*matches))
