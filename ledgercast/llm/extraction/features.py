"""Feature vectors for text blocks: the tag path, a hashed bag of words and numeric layout features."""

from collections.abc import Sequence

import numpy as np

from ledgercast.llm.arrays import run_indices
from ledgercast.llm.extraction.blocks import PATH_BITS, Block
from ledgercast.llm.words import hash_words

WORD_BUCKETS = 128
_NUM_NUMERIC_FEATURES = 10
FEATURE_DIM = PATH_BITS + WORD_BUCKETS + _NUM_NUMERIC_FEATURES


def container_shares(page: Sequence[Block]) -> list[float]:
    """Return the text length of each block's container as a fraction of the largest container on the page."""
    sizes = [(block.element.parent or block.element).characters for block in page]
    max_size = max(sizes, default=1)
    return [size / max_size for size in sizes]


def vectorize_blocks(blocks: Sequence[Block], shares: Sequence[float]) -> np.ndarray:
    """Return one row of ``FEATURE_DIM`` features per block. ``blocks`` must not be empty."""
    paths = b"".join(
        block.path_bits().to_bytes(PATH_BITS // 8 + 1, "little") for block in blocks
    )
    paths = np.frombuffer(paths, np.uint8).reshape(len(blocks), -1)
    words, lengths = hash_words(block.text for block in blocks)
    flat_indices = run_indices(lengths) * WORD_BUCKETS + (words & WORD_BUCKETS - 1)
    term_freqs = (
        np.bincount(flat_indices, minlength=len(blocks) * WORD_BUCKETS)
        .reshape(len(blocks), -1)
        .astype(np.float32)
    )
    term_freqs /= np.maximum(lengths, 1)[:, None]

    block_stats = [
        (b.link_share, b.in_title, b.text[-1] in ".!?", b.element.depth, b.shared_depth)
        for b in blocks
    ]
    link_density, in_title, is_sentence, depth, shared_depth = np.array(
        block_stats, np.float32
    ).T
    numeric_features = [
        link_density,
        in_title,
        is_sentence,
        ["©" in block.text for block in blocks],
        shares,
        np.minimum(np.log1p(lengths) / 5, 1),
        lengths < 4,
        *(depth - shared_depth > levels for levels in (0, 1, 2)),
    ]
    features = [
        np.unpackbits(paths, axis=1, count=PATH_BITS, bitorder="little"),
        term_freqs,
        np.stack(numeric_features, axis=1),
    ]
    return np.concatenate(features, axis=1, dtype=np.float32)
