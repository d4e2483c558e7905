"""Exact integer inner products and streaming top-k selection for a block of anchor vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 100 * MAX_SCORE still fits in 64 bits, so percentages of a score are exact.
MAX_SCORE = 1 << 56
_TILE_ANCHORS, _TILE_ROWS = 256, 2048
_SCORE, _ID, _SERIAL = range(3)


@dataclass(frozen=True)
class Vectors:
    """Quantized vectors with integer ``components``, zero-padded to a common dimension."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    scale: int

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, scale: int) -> Vectors:
        """Quantize as ``floor(scale * x)``, dropping rows with null or non-finite components."""
        sizes = pc.list_value_length(rows["embedding"]).to_numpy()
        values = np.zeros((len(sizes), sizes.max(initial=0)))
        flat_values = pc.list_flatten(rows["embedding"]).to_numpy(zero_copy_only=False)
        values[np.arange(values.shape[1]) < sizes[:, None]] = flat_values
        is_valid = np.isfinite(values).all(axis=1)
        quantized = np.floor(
            scale * values[is_valid].clip(-MAX_SCORE / scale, MAX_SCORE / scale)
        )
        min_dtype = np.min_scalar_type(-1 - int(np.abs(quantized).max(initial=0)))
        ids, labels = (rows[name].to_numpy()[is_valid] for name in ("vec_id", "label"))
        return cls(ids, labels, quantized.astype(min_dtype), scale)

    def __len__(self) -> int:
        return len(self.ids)

    def in_tiles(self, size: int) -> Iterator[tuple[int, Vectors]]:
        """Yield ``(start_index, tile)`` pairs with at most ``size`` rows per tile."""
        for start in range(0, len(self), size):
            slices = (
                v[start : start + size]
                for v in (self.ids, self.labels, self.components)
            )
            yield start, Vectors(*slices, self.scale)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise row inner products, clipped to ``[-MAX_SCORE, MAX_SCORE]``."""
    dim = min(left.shape[1], right.shape[1])
    left = left[:, :dim].astype(np.float64)
    right = right[:, :dim].astype(np.float64)
    products = left @ right.T
    # float64 is faster than integer arithmetic and exact while partial sums stay below 2 ** 53.
    if dim * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < 1 << 53:
        return products
    exact = left.astype(np.int64) @ right.astype(np.int64).T
    clipped = products.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
    return np.where(np.abs(clipped) < MAX_SCORE, exact, clipped)


class TopKTracker:
    """Track the top ``size`` rows seen so far for each anchor and score range.

    Range ``r`` of anchor ``a`` spans ``lows[a, r]`` to ``highs[a, r]``, inclusive. Rows are ranked
    by descending score, then ascending id. If ``same_label`` is true, only rows with the anchor's
    label are eligible; otherwise only rows with a different label are.
    """

    def __init__(
        self,
        anchors: Vectors,
        lows: np.ndarray,
        highs: np.ndarray,
        size: int,
        same_label: bool,
    ) -> None:
        self._anchors = anchors
        self._highs = highs
        self._same_label = same_label
        # Empty slots hold a sentinel: a score just below the range and an id that wins every tie.
        self._best = np.full((*lows.shape, size, 3), np.iinfo(np.int64).min)
        self._best[..., _SCORE] = lows[..., None] - 1
        self._seen = 0

    def see(self, batch: Vectors) -> None:
        """Score a batch in tiles and update the top k. The k-th best score prunes most pairs."""
        for row_offset, rows in batch.in_tiles(_TILE_ROWS):
            for anchor_offset, anchors in self._anchors.in_tiles(_TILE_ANCHORS):
                scores = inner_products(anchors.components, rows.components)
                thresholds = self._best[
                    anchor_offset : anchor_offset + len(anchors), :, -1, _SCORE
                ].min(axis=1)
                anchor_idx, row_idx = np.nonzero(
                    scores >= thresholds.astype(scores.dtype)[:, None]
                )
                eligible = (
                    anchors.labels[anchor_idx] == rows.labels[row_idx]
                ) == self._same_label
                eligible &= anchors.ids[anchor_idx] != rows.ids[row_idx]
                anchor_idx = anchor_idx[eligible]
                row_idx = row_idx[eligible]
                pair_scores = scores[anchor_idx, row_idx].astype(np.int64)
                pairs = np.stack(
                    [pair_scores, rows.ids[row_idx], self._seen + row_offset + row_idx],
                    axis=1,
                )
                for range_idx in range(self._highs.shape[1]):
                    self._offer(range_idx, anchor_offset + anchor_idx, pairs)
        self._seen += len(batch)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each top-k entry's anchor index, score and id, deduplicated across ranges."""
        is_occupied = self._best[..., _SERIAL] >= 0
        entries = np.column_stack([np.nonzero(is_occupied)[0], self._best[is_occupied]])
        anchor_idx, scores, ids, _ = np.unique(entries, axis=0).T
        return anchor_idx, scores, ids

    def _offer(self, range_idx: int, anchor_idx: np.ndarray, pairs: np.ndarray) -> None:
        top_k = self._best[:, range_idx]
        k = self._best.shape[2]
        score = pairs[:, _SCORE]
        kth_best = top_k[anchor_idx, -1]
        wins_tie = (score == kth_best[:, _SCORE]) & (pairs[:, _ID] < kth_best[:, _ID])
        qualifies = ((score > kth_best[:, _SCORE]) | wins_tie) & (
            score <= self._highs[anchor_idx, range_idx]
        )
        updated_anchors = np.unique(anchor_idx[qualifies])
        candidate_anchors = np.concatenate(
            [np.repeat(updated_anchors, k), anchor_idx[qualifies]]
        )
        candidates = np.concatenate(
            [top_k[updated_anchors].reshape(-1, 3), pairs[qualifies]]
        )
        order = np.lexsort(
            (candidates[:, _ID], -candidates[:, _SCORE], candidate_anchors)
        )
        top_idx = np.searchsorted(candidate_anchors[order], updated_anchors)[
            :, None
        ] + np.arange(k)
        top_k[updated_anchors] = candidates[order[top_idx]]
