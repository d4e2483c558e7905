"""Vectorized XXH64 hashing of byte ranges, following the published specification (Collet, 2014).

The hash's control flow depends only on the input length. Ranges are therefore grouped by length,
and each step runs as one array operation on a whole group.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from xxhash import xxh64_intdigest

from mailwright.llm.arrays import run_offsets

# The five prime constants from the specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

# Vectorizing costs a few array operations per byte of input length, regardless of group size.
_MIN_RANGES_PER_BYTE = 6


def xxh64_of_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned digest of each ``data[start:end]``. Rare lengths fall back to xxhash."""
    sizes, padded = ends - starts, data + bytes(8)
    order = np.argsort(
        sizes.astype(np.min_scalar_type(sizes.max(initial=0))), kind="stable"
    )
    digests = np.empty(len(order), np.uint64)
    for group_start, group_end in pairwise(run_offsets(sizes[order])):
        group = order[group_start:group_end]
        size, offsets = int(sizes[group[0]]), starts[group]
        if len(group) < _MIN_RANGES_PER_BYTE * size:
            digests[group] = [
                xxh64_intdigest(data[i : i + size], seed) for i in offsets.tolist()
            ]
        else:
            windows = np.ndarray(
                len(data) - size + 1, f"V{size // 8 * 8 + 8}", padded, strides=1
            )
            digests[group] = _hash_fixed_length(
                windows[offsets].view("<u8").reshape(len(offsets), -1).T, size, seed
            )
    return digests


def _hash_fixed_length(lanes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Hash inputs of ``size`` bytes, where ``lanes[i]`` holds the 8 bytes at offset ``8 * i``."""

    def init_accumulator(offset: int) -> np.ndarray:
        return np.full(lanes.shape[1], (seed + offset) % 2**64, np.uint64)

    num_stripe_lanes = size // 32 * 4
    num_full_lanes = size // 8
    tail_size = size % 8
    if num_stripe_lanes:
        accumulators = [
            init_accumulator(offset) for offset in (_P1 + _P2, _P2, 0, -_P1)
        ]
        for i, lane in enumerate(lanes[:num_stripe_lanes]):
            accumulators[i % 4] = _xxh64_round(lane, accumulators[i % 4])
        state = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
        for acc in accumulators:
            state = (state ^ _xxh64_round(acc)) * _P1 + _P4
    else:
        state = init_accumulator(_P5)

    state += size
    for lane in lanes[num_stripe_lanes:num_full_lanes]:
        state = _rotate_left(state ^ _xxh64_round(lane), 27) * _P1 + _P4
    if tail_size >= 4:
        state = (
            _rotate_left(state ^ (lanes[num_full_lanes] & 0xFFFFFFFF) * _P1, 23) * _P2
            + _P3
        )
    for i in range(tail_size // 4 * 4, tail_size):
        state = (
            _rotate_left(state ^ (lanes[num_full_lanes] >> 8 * i & 0xFF) * _P5, 11)
            * _P1
        )

    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _xxh64_round(lane: np.ndarray, acc: np.ndarray | int = 0) -> np.ndarray:
    return _rotate_left(acc + lane * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
