"""Group a text's sliding windows by content-defined anchors.

A *window* is a fixed-length substring. Its *anchor* is a substring chosen by content alone, so
equal windows have equal anchors regardless of position. Consecutive windows with the same anchor
form a *fragment* (the mod-minimizers of Groot Koerkamp and Pibiri, 2024).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from mailwright.llm.arrays import GOLDEN_RATIO_64, run_offsets
from mailwright.llm.texts import Texts

MAX_WINDOWS = 31
_SCAN_CHUNK_BYTES = 1 << 15


def extract_fragments(
    texts: Texts, window_size: int, text_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the byte offset, window count and anchor hash of each fragment in the selected texts.

    A window's anchor starts at its n-gram with the smallest hash, or ``stride`` bytes before it.
    """
    stride = min(max((window_size - 6) // 2, 1), MAX_WINDOWS)
    ngram_size = min(window_size - 2 * stride + 1, 8)
    anchor_positions = np.empty(max(len(texts.data) - window_size + 1, 0), np.int32)
    positions = np.arange(_SCAN_CHUNK_BYTES + 2 * stride, dtype=np.int32)
    for start in range(0, len(anchor_positions), _SCAN_CHUNK_BYTES):
        count = min(_SCAN_CHUNK_BYTES, len(anchor_positions) - start)
        hashes = (
            texts.grams(ngram_size, slice(start, start + count + 2 * stride - 1))
            * GOLDEN_RATIO_64
        )
        minimizers = (hashes.view(np.int32)[1::2] & ~0xFFFF) | positions[: len(hashes)]
        for step in doubling_steps(2 * stride):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        minimizers &= 0xFFFF
        in_second_half = minimizers >= positions[stride : stride + count]
        anchor_positions[start : start + count] = (
            minimizers + start - in_second_half * np.int32(stride)
        )

    # Exclude windows that extend past the end of a text.
    window_counts = text_mask * np.maximum(texts.sizes - window_size + 1, 0)
    run_lengths = np.stack([window_counts, texts.sizes - window_counts], axis=1).ravel()
    anchor_positions[
        np.tile([False, True], len(texts)).repeat(run_lengths)[: len(anchor_positions)]
    ] = -1
    offsets = run_offsets(anchor_positions)
    valid_runs = np.flatnonzero(anchor_positions[offsets[:-1]] >= 0)
    anchors = anchor_positions[offsets[valid_runs]].astype(np.int64)
    return (
        offsets[valid_runs],
        np.diff(offsets)[valid_runs],
        texts.hashes(anchors, anchors + window_size - stride + 1),
    )


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window minimum or OR from size 1 to ``width``."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2
