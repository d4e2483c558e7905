"""Text batches stored as a single UTF-8 byte array for vectorized processing."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailwright.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    run_sums,
)

PORTION_BYTES = 1 << 20
_HASH_CHUNK_LANES = 1 << 14
_REST_OF_WORD = re.compile(rb"\S*+")


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``members``."""
    return np.isin(np.arange(256), list(members))


IS_SPACE = build_byte_mask(b" \t\n\v\f\r")
_IS_WORD_BYTE = build_byte_mask(
    bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum())
)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Wrap an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def in_portions(self, size: int = PORTION_BYTES) -> Iterator[Texts]:
        """Yield whole texts in chunks of about ``size`` bytes to bound intermediate arrays."""
        for first, end in iter_chunk_ranges(self.offsets, size):
            offsets = self.offsets[first : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def in_slices(self) -> Iterator[Texts]:
        """Yield slices split at word boundaries. Texts outside a slice appear in it as empty."""
        return (self._between(start, end) for start, end in self._slice_bounds())

    def summed(
        self, metric_fn: Callable[[Texts], np.ndarray], overlap: int = 0
    ) -> np.ndarray:
        """Sum ``metric_fn``, an additive metric over word n-grams, one slice at a time.

        Each slice extends ``overlap`` words into the next, and the metric of the overlap alone is
        subtracted. Every n-gram counts once, and memory is bounded by one slice for any text size.
        """
        total = 0
        overlap_pattern = re.compile(rb"(?:\s++\S*+){0,%d}" % overlap)
        for start, boundary in self._slice_bounds():
            end = overlap_pattern.match(self.data, boundary).end()
            total = total + metric_fn(self._between(start, end))
            if boundary < end:
                total = total - metric_fn(self._between(boundary, end))
        return total

    def numbered(
        self, split_fn: Callable[[Texts], Spans]
    ) -> tuple[Texts, np.ndarray, np.ndarray]:
        """Dictionary-encode words, returning the vocabulary, word ids and per-text word offsets."""
        chunks, offsets = [], 0
        for words in map(split_fn, self.in_slices()):
            chunks.append(words.texts().to_arrow().dictionary_encode())
            offsets = offsets + words.offsets
        encoded = pa.chunked_array(chunks).unify_dictionaries().chunks
        word_ids = np.concatenate([chunk.indices.to_numpy() for chunk in encoded])
        return Texts.of(encoded[0].dictionary), word_ids, offsets

    def _slice_bounds(self) -> Iterator[tuple[int, int]]:
        boundaries = [0]
        while len(boundaries) == 1 or boundaries[-1] < len(self.data):
            boundaries.append(
                _REST_OF_WORD.match(self.data, boundaries[-1] + PORTION_BYTES).end()
            )
        return pairwise(boundaries)

    def _between(self, start: int, end: int) -> Texts:
        return Texts(self.data[start:end], self.offsets.clip(start, end) - start)

    def marked(self, members: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that match a ``build_byte_mask`` table.

        Uses ``translate`` because indexing the table would first upcast every byte to 64 bits.
        """
        return np.frombuffer(self.data.tobytes().translate(members.tobytes()), bool)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode valid UTF-8 into code points and per-text code point offsets."""
        lengths = pc.utf8_length(self.to_arrow().view(pa.large_string())).to_numpy()
        utf32_bytes = str(self.data, "utf-8").encode("utf-32-le")
        return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(lengths)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract each byte range as a separate text."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            sizes_to_offsets(ends - starts),
        )

    def distinct(self) -> tuple[Texts, np.ndarray]:
        """Return the distinct texts and each input text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def grams(self, size: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Pack ``size`` bytes (up to 8) at each position into a uint64, ignoring text bounds."""
        return self._eight_bytes[at] & np.uint64((1 << 8 * size) - 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit content hash of each byte range, deterministic across processes."""
        hashes = np.empty(len(starts), np.uint64)
        lane_offsets = sizes_to_offsets((ends - starts + 7) >> 3)
        for first, end in iter_chunk_ranges(lane_offsets, _HASH_CHUNK_LANES):
            lanes = lane_offsets[first : end + 1] - lane_offsets[first]
            widths = np.diff(lanes)
            pos = np.repeat(starts[first:end] - 8 * lanes[:-1], widths) + 8 * np.arange(
                lanes[-1]
            )
            remaining = np.repeat(ends[first:end], widths) - pos
            values = self._eight_bytes[pos] << (8 * np.maximum(8 - remaining, 0)).view(
                np.uint64
            )
            values += remaining.view(np.uint64) * GOLDEN_RATIO_64
            hashes[first:end] = run_sums(mix64(values), lanes, np.uint64)
        return hashes

    def runs(self, mask: np.ndarray, breaks: np.ndarray | None = None) -> Spans:
        """Return maximal true runs in ``mask``, split at text boundaries and before ``breaks``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        if breaks is not None:
            continues_run[breaks] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(self, starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Split the texts into words on ASCII whitespace."""
        return self.runs(~self.marked(IS_SPACE))

    def plain_words(self) -> Spans:
        """Split valid UTF-8 into lowercase words without punctuation.

        Chinese and Japanese are written without spaces, so each of their characters is a word.
        """
        lowered = Texts.of(pc.utf8_lower(self.to_arrow().view(pa.large_string())))
        data = lowered.data
        word_mask = lowered.marked(_IS_WORD_BYTE).copy()
        # Exclude symbols and punctuation: U+0080 to U+00BF, and U+2000 to U+303F.
        word_mask[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
        lead_pos = np.flatnonzero((data >= 0xE2) & (data <= 0xE9))
        is_symbol = (data[lead_pos] == 0xE2) | (
            (data[lead_pos] == 0xE3) & (data[lead_pos + 1] == 0x80)
        )
        word_mask[lead_pos[is_symbol, None] + np.arange(3)] = False
        return lowered.runs(word_mask, breaks=np.concatenate([lead_pos, lead_pos + 3]))


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch of texts. The spans of text ``i`` start at index ``offsets[i]``."""

    source: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def texts(self) -> Texts:
        """Extract each span as a separate text. Spans must not overlap."""
        boundaries = np.zeros(2 * len(self.starts) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        gaps_and_spans = Texts(self.source.data, boundaries).to_arrow()
        return Texts.of(gaps_and_spans.take(np.arange(1, len(boundaries) - 1, 2)))

    def hashes(self) -> np.ndarray:
        return self.source.hashes(self.starts, self.ends)
