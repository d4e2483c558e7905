"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MATCH, MISMATCH, GAP = 2, -1, -1
_MAX_CELLS_PER_BATCH = 1 << 15
# Each matrix cell is packed as score * _SCORE_UNIT + the alignment's start column.
_SCORE_UNIT = 1 << 32


def smith_waterman(queries: pa.ListArray, targets: pa.ListArray) -> np.ndarray:
    """Return the score and target range of the best local alignment for each pair of int32 lists.

    Pairs of similar length are batched into one matrix, filled one query word at a time. The gap
    penalty is linear, so the dependency within a row is a cumulative maximum and needs no loop.
    """
    target_lengths = targets.value_lengths().to_numpy()
    order = np.argsort(-target_lengths, kind="stable")
    results = np.zeros((3, len(order)), np.int64)
    while len(order):
        batch, order = np.split(
            order, [1 + _MAX_CELLS_PER_BATCH // (target_lengths[order[0]] + 1)]
        )
        results[:, batch] = _best_alignments(
            _pad_to_matrix(queries.take(batch), _SCORE_UNIT),
            _pad_to_matrix(targets.take(batch), -_SCORE_UNIT),
        )
    return results


def _pad_to_matrix(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    matrix = np.full((len(sequences), lengths.max()), pad_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        sequences.flatten().to_numpy()
    )
    return matrix


def _best_alignments(
    queries: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    zero_score_row = np.arange(targets.shape[1] + 1)
    gap_penalties = zero_score_row * GAP * _SCORE_UNIT
    best = row = np.tile(zero_score_row, (len(targets), 1))
    for word in queries.T:
        diagonal = row[:, :-1] + np.where(
            targets == word[:, None], MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row = np.maximum(row + GAP * _SCORE_UNIT, zero_score_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        best = np.maximum(best, row)
    end = (best // _SCORE_UNIT).argmax(axis=1)
    score, start = np.divmod(best[np.arange(len(end)), end], _SCORE_UNIT)
    return score, start, end
