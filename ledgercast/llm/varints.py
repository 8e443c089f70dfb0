"""Varint encoding (seven bits per byte) for sequences of small integers, to reduce shuffle size."""

import numpy as np
import pyarrow as pa

from ledgercast.llm.arrays import flatten_bytes

_WIDTH_LIMITS = 128 ** np.arange(1, 10, dtype=np.uint64)


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode ``values`` as one binary value per sequence, with lengths ``sizes``. Negative integers take ten bytes."""
    remaining = values.astype(np.uint64)
    offsets = np.r_[
        0, np.cumsum(np.searchsorted(_WIDTH_LIMITS, remaining, side="right") + 1)
    ]
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        continuation_idx = np.flatnonzero(remaining > 127)
        data[positions] = remaining & 127
        data[positions[continuation_idx]] |= 128
        positions = positions[continuation_idx] + 1
        remaining = remaining[continuation_idx] >> 7
    buffers = [
        None,
        pa.py_buffer(offsets[np.r_[0, np.cumsum(sizes)]]),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def unpack(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint sequences into a flat array of integers and the length of each sequence."""
    data, byte_counts = flatten_bytes(encoded)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    active_idx = np.arange(len(values))
    positions = end_positions
    while len(continuation_idx := np.flatnonzero(data[positions - 1] > 127)):
        active_idx = active_idx[continuation_idx]
        positions = positions[continuation_idx] - 1
        values[active_idx] = values[active_idx] << 7 | data[positions] & 127
    return values, np.diff(
        np.searchsorted(end_positions, np.r_[0, np.cumsum(byte_counts)])
    )
