"""Test the vectorized XXH64 implementation against the xxhash library."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from mailwright.llm import xxh64
from mailwright.llm.xxh64 import xxh64_of_ranges

DATA = np.random.default_rng(0).bytes(70_000)


def reference_hashes(starts: np.ndarray, ends: np.ndarray, seed: int) -> list[int]:
    return [
        xxh64_intdigest(DATA[start:end], seed)
        for start, end in zip(starts, ends, strict=True)
    ]


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_vectorized_digests_match_library_at_every_length(seed, monkeypatch):
    monkeypatch.setattr(xxh64, "_MIN_RANGES_PER_BYTE", 0)
    monkeypatch.delattr(xxh64, "xxh64_intdigest")
    ranges = [
        (start, start + size)
        for size in range(140)
        for start in (0, 13, len(DATA) - size)
    ]
    starts, ends = np.array(ranges).T
    assert xxh64_of_ranges(DATA, starts, ends, seed).tolist() == reference_hashes(
        starts, ends, seed
    )


def test_preserves_input_order_across_common_and_rare_lengths():
    rng = np.random.default_rng(1)
    sizes = rng.permutation([*rng.integers(28, 36, 4_000), 0, 1, 255, 256, 284, 65_564])
    starts = rng.integers(0, 4_000, len(sizes))
    actual = xxh64_of_ranges(DATA, starts, starts + sizes, 42)
    assert actual.tolist() == reference_hashes(starts, starts + sizes, 42)


def test_empty_input_produces_no_digests():
    empty_offsets = np.empty(0, np.int64)
    assert xxh64_of_ranges(b"", empty_offsets, empty_offsets, 42).tolist() == []
