"""Varint (LEB128) encoding of unsigned integer sequences, with seven payload bits per byte.

Conversion is vectorized across sequences, so short ones cost no more per value than long ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import segment_sums

_CONTINUATION_BIT = np.uint8(0x80)
_PAYLOAD_MASK = np.uint8(0x7F)


def encode_varints(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Encode `values` as one byte string per sequence in `lengths` (default: a single sequence)."""
    lengths = np.array([len(values)]) if lengths is None else lengths
    remaining = values.astype(np.uint64)
    max_width = max(-(-int(remaining.max(initial=0)).bit_length() // 7), 1)
    encoded = np.empty((max_width, len(remaining)), np.uint8)
    is_used = np.ones((max_width + 1, len(remaining)), bool)
    for byte_index in range(max_width):
        encoded[byte_index] = remaining.astype(np.uint8) & _PAYLOAD_MASK
        remaining >>= 7
        is_used[byte_index + 1] = remaining > 0
    encoded |= is_used[1:] * _CONTINUATION_BIT
    widths = is_used[:-1].sum(axis=0, dtype=np.uint8)
    offsets = np.append(0, np.cumsum(segment_sums(widths, lengths), dtype=np.int64))
    content = encoded.T.ravel()[is_used[:-1].T.ravel()]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def decode_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte strings, returning the flattened values and the value count per string."""
    encoded = encoded.combine_chunks().cast(pa.large_binary())
    _, offsets, content = encoded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(encoded) + 1, 8 * encoded.offset)
    content = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]]
    ends = np.flatnonzero(content < _CONTINUATION_BIT)
    widths = np.diff(ends, prepend=-1).astype(np.uint8)
    starts = ends - widths + 1
    values = np.zeros(len(ends), np.uint64)
    for byte_index in reversed(range(widths.max(initial=0))):
        values <<= 7
        values |= (content[byte_index:].take(starts, mode="clip") & _PAYLOAD_MASK) * (
            widths > byte_index
        )
    return values, np.diff(np.searchsorted(ends, offsets - offsets[0]))
