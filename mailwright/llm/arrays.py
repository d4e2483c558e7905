"""NumPy helpers for ragged arrays: many short runs of values concatenated in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# SplitMix64 constants: the two multipliers and the increment (the 64-bit golden ratio).
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each run. Empty runs sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, end)`` ranges of runs with at most ``chunk_size`` values in total.

    A run longer than ``chunk_size`` gets its own chunk.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield start, end
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so any subset of the output bits is a good hash."""
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_to_buckets(values: np.ndarray, num_bits: int) -> np.ndarray:
    """Map 64-bit values to ``2 ** num_bits`` buckets using multiplicative hashing."""
    return ((values * GOLDEN_RATIO_64) >> np.uint64(64 - num_bits)).view(np.int64)


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product, avoiding BLAS thread contention on a busy machine."""
    return float(np.einsum("i,i", left, right))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))
