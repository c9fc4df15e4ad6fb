"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = np.repeat(starts - start_offsets(lengths), lengths)
    return shifts + np.arange(len(shifts))


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to zero."""
    non_empty = lengths > 0
    non_empty_sums = np.add.reduceat(values, start_offsets(lengths)[non_empty], axis=0)
    totals = np.zeros((len(lengths), *values.shape[1:]), non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows that are equal in all columns."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.diff(np.flatnonzero(changes) + 1, prepend=0, append=len(columns[0]))


def sliding_windows(
    lengths: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return the sequence index, start offset and length of the windows covering each sequence.

    The last window is shifted back to end where its sequence ends. Empty sequences have no windows.
    """
    counts = np.where(lengths > 0, 1 + -(-np.maximum(lengths - size, 0) // stride), 0)
    sequence_ids = segment_ids(counts)
    sizes = np.minimum(lengths, size)[sequence_ids]
    shifts = np.minimum(
        concat_ranges(0, counts) * stride, lengths[sequence_ids] - sizes
    )
    return sequence_ids, start_offsets(lengths)[sequence_ids] + shifts, sizes


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`.

    An element that exceeds the limit gets its own slice.
    """
    cumulative = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative):
        stop = np.searchsorted(
            cumulative, cumulative[start] - weights[start] + limit, "right"
        )
        stop = max(int(stop), start + 1)
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
