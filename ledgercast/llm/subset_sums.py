"""Exact integer inner products by the method of the Four Russians (Arlazarov et al., 1970).

Each candidate is stored as two's complement bit planes, with eight dimensions packed per byte.
For each group of eight dimensions, an anchor has a lookup table with all 256 subset sums of its components.
Each byte of a plane indexes into that table, and the score is the sum of the lookups, each shifted by its plane's
bit position. No components are multiplied.
"""

from dataclasses import dataclass

import numpy as np

GROUP_SIZE = 8

# Score candidates in batches of this size so that the accumulators stay in the CPU cache.
_CANDIDATE_BATCH_SIZE = 512


@dataclass(frozen=True)
class BitPlanes:
    """Bit-plane layout for vectors of up to ``8 * groups`` components, each a signed integer of ``bits`` bits."""

    groups: int
    bits: int

    @classmethod
    def holding(cls, dimensions: int, min_value: int, max_value: int) -> "BitPlanes":
        layout = cls(
            max(-(-dimensions // GROUP_SIZE), 1),
            max(~min_value, max_value, 0).bit_length() + 1,
        )
        if layout.score_limit >= 2**63:
            raise ValueError(
                "the vectors are too large for their scores to fit 64 bits; lower the scale"
            )
        return layout

    @property
    def score_limit(self) -> int:
        """Exclusive upper bound on the magnitude of any score or intermediate sum."""
        return GROUP_SIZE * self.groups << 2 * self.bits - 1

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """Pack integer row vectors into bytes of shape (vectors, planes, groups), with the sign plane first."""
        planes = [
            np.packbits(vectors >> bit & 1, axis=1, bitorder="little")
            for bit in reversed(range(self.bits))
        ]
        return np.stack(planes, axis=1)

    def unpack(self, planes: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(planes, axis=2, bitorder="little")
        vectors = -bits[:, 0].astype(np.int64)
        for plane in range(1, self.bits):
            vectors = (vectors << 1) + bits[:, plane]
        return vectors

    def subset_sums(self, anchors: np.ndarray) -> np.ndarray:
        """Build (groups, 256, anchors) lookup tables that sum the components selected by each byte's set bits."""
        sum_dtype = np.min_scalar_type(-(GROUP_SIZE * self.groups << self.bits))
        components = anchors.T.reshape(self.groups, GROUP_SIZE, -1).astype(sum_dtype)
        tables = np.zeros((self.groups, 2**GROUP_SIZE, len(anchors)), sum_dtype)
        for bit in range(GROUP_SIZE):
            tables[:, 2**bit : 2 ** (bit + 1)] = (
                tables[:, : 2**bit] + components[:, bit, None]
            )
        return tables

    def scores(self, tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """Compute (anchors, candidates) inner products from the anchors' lookup ``tables`` and packed candidates."""
        scores = np.empty(
            (tables.shape[2], len(planes)), np.min_scalar_type(-self.score_limit - 1)
        )
        for start in range(0, len(planes), _CANDIDATE_BATCH_SIZE):
            batch = (
                planes[start : start + _CANDIDATE_BATCH_SIZE]
                .transpose(1, 2, 0)
                .astype(np.intp, order="C")
            )
            total = -_lookup_inner_products(tables, batch[0]).astype(scores.dtype)
            for plane in batch[1:]:
                total <<= 1
                total += _lookup_inner_products(tables, plane)
            scores[:, start : start + len(total)] = total.T
        return scores


def _lookup_inner_products(tables: np.ndarray, plane: np.ndarray) -> np.ndarray:
    """Return the inner products for a single bit plane, with shape (candidates, anchors)."""
    total = tables[0].take(plane[0], axis=0)
    for table, indexes in zip(tables[1:], plane[1:]):
        total += table.take(indexes, axis=0)
    return total
