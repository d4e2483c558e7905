"""Wavelet matrix over one shard's token ids (Claude, Navarro and Ordóñez, 2015).

Plane ``i`` holds bit ``i`` (most significant first) of every id's code, after the ids have been
stably sorted by each earlier bit in turn. An id's code is its frequency rank in the shard, which
minimizes the number of planes and makes the high-order ones sparse enough to compress well.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from mailwright.llm.arrays import sizes_to_offsets

_BLOCK_BITS = 256


@dataclass(frozen=True)
class BitPlane:
    """A packed bit vector with vectorized constant-time rank and logarithmic-time select."""

    packed: bytes
    size: int

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        return cls(np.packbits(bits, bitorder="little").tobytes(), len(bits))

    def unpacked(self) -> np.ndarray:
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    @cached_property
    def zeros(self) -> int:
        return int(self.rank(0, np.array([self.size]))[0])

    def access(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6].view(np.int64) >> (positions & 63)) & 1

    def rank(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of the given bit before each position."""
        block_ranks, word_ranks = self._directory
        word_idx = positions >> 6
        low_bits = self._words[word_idx] & ~(np.int64(-1) << (positions & 63)).view(
            np.uint64
        )
        ones = (
            block_ranks[positions // _BLOCK_BITS]
            + word_ranks[word_idx]
            + np.bitwise_count(low_bits)
        )
        return np.where(bits, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        ones = self._directory[0]
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    @cached_property
    def _words(self) -> np.ndarray:
        padded_size = (self.size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return np.frombuffer(self.packed.ljust(padded_size, b"\0"), "<u8")

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of set bits before each block, and before each word within its block."""
        ones = (
            np.bitwise_count(self._words)
            .astype(np.int64)
            .reshape(-1, _BLOCK_BITS // 64)
        )
        word_ranks = (ones.cumsum(axis=1) - ones).astype(np.uint8).ravel()
        return sizes_to_offsets(ones.sum(axis=1))[:-1], word_ranks


@dataclass(frozen=True)
class WaveletMatrix:
    """A non-empty id sequence that supports access, count and search without unpacking."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code.take(ids), []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype(ids.dtype), planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            codes = 2 * codes + bits
            positions = bits * plane.zeros + plane.rank(bits, positions)
        return self.alphabet[codes]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token_id`` in ``[start, end)``."""
        return len(self._descend(token_id, start, len(self) if end is None else end)[1])

    def find(self, token_id: int) -> np.ndarray:
        """Return all positions of ``token_id`` in ascending order."""
        path, leaf_range = self._descend(token_id, 0, len(self))
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def unpacked(self) -> np.ndarray:
        """Decode all ids by inverting each plane's sort in one pass rather than per position."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked()
            zero_positions = np.flatnonzero(~bits)
            sorted_codes = codes
            codes = np.empty_like(sorted_codes)
            codes[zero_positions] = sorted_codes[: len(zero_positions)]
            codes[np.flatnonzero(bits)] = sorted_codes[len(zero_positions) :] | (
                1 << shift
            )
        return self.alphabet.take(codes)

    def _descend(
        self, token_id: int, start: int, end: int
    ) -> tuple[list[tuple[BitPlane, int]], range]:
        """Return the id's bit per plane and the leaf range of its matches in ``[start, end)``."""
        codes = np.flatnonzero(self.alphabet == token_id)
        if len(codes) == 0:
            return [], range(0)
        path = list(
            zip(self.planes, map(int, f"{codes[0]:0{len(self.planes)}b}"), strict=True)
        )
        bounds = np.array([start, end])
        for plane, bit in path:
            bounds = bit * plane.zeros + plane.rank(bit, bounds)
        return path, range(*bounds)
