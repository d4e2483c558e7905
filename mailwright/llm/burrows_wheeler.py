"""Compute a capped longest common prefix (LCP) array from the Burrows-Wheeler transform (BWT).

This follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013), with each level of the search vectorized.
"""

from __future__ import annotations

import numpy as np

from mailwright.llm.arrays import concat_ranges, run_offsets
from mailwright.llm.texts import Texts

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 1
_END_SENTINEL = 1


def encode_symbols(texts: Texts) -> np.ndarray:
    """Encode texts with a dense alphabet, ending each in a sentinel that sorts before any byte."""
    byte_to_symbol = (
        _END_SENTINEL + np.cumsum(np.bincount(texts.data, minlength=256) > 0)
    ).astype(np.uint16)
    return np.insert(byte_to_symbol.take(texts.data), texts.offsets[1:], _END_SENTINEL)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"at most {MAX_SYMBOLS} symbols can be sorted at once")
    index_bits = size.bit_length()
    symbol_bits = int(symbols.max()).bit_length()
    prefix_length = (63 - index_bits) // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    rows = suffixes = np.arange(size)
    while len(rows):
        packed = np.sort(keys << index_bits | suffixes)
        suffixes = packed & ((1 << index_bits) - 1)
        is_boundary = np.diff(packed >> index_bits, prepend=-1, append=-1) != 0
        ranks = np.maximum.accumulate((rows + 1) * is_boundary[:-1])
        order[rows], rank[suffixes] = suffixes, ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[tied] << index_bits | rank.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return order


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    ``bwt`` holds the symbol preceding each sorted suffix. Suffixes that share a prefix form an
    interval of rows. Backward extension of the intervals for length ``n`` gives those for length
    ``n + 1``, and any interval end first seen at that step has an LCP of exactly ``n``. Only those
    intervals are extended further, so there is at most one per row, and the search stops at
    ``max_lcp``. Sentinels never match, not even each other.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    symbol_offsets = run_offsets(bwt[order])
    lf_mapping, prev_row, next_row = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size)
    # Link rows with the same symbol to find its first and last occurrence in an interval.
    prev_row[order[1:]], next_row[order[:-1]] = order[:-1], order[1:]
    prev_row[order[symbol_offsets[:-1]]], next_row[order[symbol_offsets[1:] - 1]] = (
        -1,
        size,
    )
    sentinel_rows = order[: symbol_offsets[1]]
    prev_row[sentinel_rows], next_row[sentinel_rows] = size, -1

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    bounds = np.concatenate([np.arange(len(sentinel_rows)), symbol_offsets[1:]])
    lcp[bounds] = 0
    starts, ends = bounds[:-1], bounds[1:]
    for length in range(1, max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows.compress(prev_row.take(rows) < np.repeat(starts, widths))
        last_rows = rows.compress(next_row.take(rows) >= np.repeat(ends, widths))
        # Intervals at the same level are disjoint, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        unvisited = np.flatnonzero(lcp.take(ends) == max_lcp)
        starts = starts.take(unvisited)
        ends = ends.take(unvisited)
        lcp[ends] = length
    return lcp[:-1]
