"""Find near-duplicate 64-bit fingerprints with a byte-position inverted index and a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index has a posting list for each (position, byte). Pairs that co-occur in at least ``8 - d`` lists
become candidates, and their Hamming distance is then verified.

A posting list holds 1/256 of the corpus, too much for pairwise comparison, so the index is
partitioned into *cells*: fingerprints with the same value under a bitmask. The initial masks cover
the byte pairs that can be a near-duplicate pair's first two matching bytes. Oversized cells are
split again with more selective masks, chosen so that every near-duplicate pair shares a cell under
one of them. No edge is lost, and no cell processed by a task exceeds ``max_cell`` fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.llm.arrays import (
    sizes_to_offsets,
    offsets_to_run_ids,
    iter_chunk_ranges,
    concat_ranges,
    run_offsets,
)
from mailwright.llm.tasks import Columns, map_batches, align_batches_to_groups
from mailwright.operators.joins import lookup_join
from mailwright.sources.scratch import literal_frame, stage

MAX_CELL_SIZE = 1024
_MAX_PAIRS_PER_BATCH = 1 << 19
_ALL_BITS = (1 << 64) - 1
_CELL_KEY = ["mask", "value"]
_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "peer": pa.int64()})


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_cell: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return ``(node, peer)`` edges that connect distinct near-duplicate fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` would. Each
    cell's verified pairs are reduced to a spanning forest, so a cell emits fewer edges than it has
    fingerprints. ``max_cell`` only affects how the work is partitioned.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "fingerprints are only sure to share a byte at distances from 0 to 7"
        )
    if max_cell < 2**max_distance:
        raise ValueError("cells cannot be split below 2 ** max_distance fingerprints")
    cells = _partition_into_cells(fingerprints, max_distance, max_cell)
    sorted_cells = cells.repartition(*_CELL_KEY).sortWithinPartitions(*_CELL_KEY)
    return stage(
        map_batches(
            sorted_cells, partial(_build_cell_edges, max_distance), _EDGE_SCHEMA
        )
    )


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Return ``(fingerprint, mask, value)`` rows, with at most ``max_cell`` rows per cell."""

    def apply_masks(df: DataFrame) -> DataFrame:
        exploded = df.select("fingerprint", F.explode("masks").alias("mask"))
        return exploded.withColumn(
            "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    masks = [0]
    for _ in range(min(2, 8 - max_distance)):
        masks = [child for mask in masks for child in _refine_mask(mask, max_distance)]
    rows = apply_masks(
        fingerprints.withColumn("masks", F.lit(masks).cast("array<bigint>"))
    )
    completed_dfs = []
    while True:
        cell_sizes = rows.groupBy(*_CELL_KEY).count()
        oversized_cells = stage(
            cell_sizes.filter(F.col("count") > max_cell).select(*_CELL_KEY)
        )
        # Safe to collect: the number of masks is bounded by max_distance, regardless of data size.
        masks = [
            row.mask for row in oversized_cells.select("mask").distinct().collect()
        ]
        if not masks:
            return reduce(DataFrame.unionByName, completed_dfs, rows)
        completed_dfs.append(lookup_join(rows, oversized_cells, _CELL_KEY, "left_anti"))
        refinements = [(mask, _refine_mask(mask, max_distance)) for mask in masks]
        refined_masks = literal_frame(
            rows.sparkSession, refinements, "mask bigint, masks array<bigint>"
        )
        rows_to_split = stage(
            lookup_join(rows, oversized_cells, _CELL_KEY, "left_semi")
        )
        rows = apply_masks(rows_to_split.join(F.broadcast(refined_masks), "mask"))


def _full_byte_positions(mask: int) -> list[int]:
    return [position for position in range(8) if (mask >> 8 * position) & 0xFF == 0xFF]


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Extend ``mask`` into child masks so that each of its near-duplicate pairs matches under one."""
    shared_bytes = _full_byte_positions(mask)
    if len(shared_bytes) < 8 - max_distance:
        # At most ``max_distance`` differing bytes can precede the pair's next matching byte.
        positions = range(
            max(shared_bytes, default=-1) + 1, len(shared_bytes) + max_distance + 1
        )
        extensions = [0xFF << 8 * position for position in positions]
    else:
        # Pigeonhole principle: of ``max_distance + 1`` groups of unmasked bits, one must match.
        free_bits = [1 << bit for bit in range(64) if not (mask >> bit) & 1]
        extensions = [
            sum(free_bits[group :: max_distance + 1])
            for group in range(max_distance + 1)
        ]
    unsigned_masks = [(mask | extension) & _ALL_BITS for extension in extensions]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _build_cell_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in align_batches_to_groups(batches, *_CELL_KEY):
        fingerprints, masks, values = (
            batch[name].to_numpy() for name in ["fingerprint", *_CELL_KEY]
        )
        cell_offsets = run_offsets(masks, values)
        for start, end in iter_chunk_ranges(
            sizes_to_offsets(np.diff(cell_offsets) ** 2 // 2), _MAX_PAIRS_PER_BATCH
        ):
            chunk = slice(cell_offsets[start], cell_offsets[end])
            cell_ids = offsets_to_run_ids(cell_offsets[start : end + 1])
            left, right = _count_filter(
                fingerprints[chunk], masks[chunk], cell_ids, 8 - max_distance
            )
            is_near_duplicate = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield _spanning_forest(left[is_near_duplicate], right[is_near_duplicate])


def _count_filter(
    fingerprints: np.ndarray, masks: np.ndarray, cell_ids: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate pairs within each cell that match in at least ``min_matches`` byte positions.

    Up to ``min_matches - 1`` bytes of a cell's mask count as known matches for all of its pairs, and
    later positions are looked up in the index. Pairs that also match in an earlier byte are covered
    by another cell.
    """
    unique_masks, mask_ids = np.unique(masks, return_inverse=True)
    known_positions = [
        _full_byte_positions(mask)[: min_matches - 1] for mask in unique_masks.tolist()
    ]
    known_matches = np.array([len(positions) for positions in known_positions])[
        mask_ids
    ]
    last_known_position = np.array(
        [max(positions, default=-1) for positions in known_positions]
    )[mask_ids]
    cooccurrences = []
    for position in range(8):
        indices = np.flatnonzero(last_known_position < position)
        keys = cell_ids[indices] << 8 | (fingerprints[indices] >> 8 * position) & 0xFF
        order = np.argsort(keys, kind="stable")
        postings = indices[order]
        posting_offsets = run_offsets(keys[order])
        next_indices = np.arange(1, len(postings) + 1)
        pair_counts = (
            np.repeat(posting_offsets[1:], np.diff(posting_offsets)) - next_indices
        )
        cooccurrences.append(
            np.repeat(postings << 32, pair_counts)
            | postings[concat_ranges(next_indices, pair_counts)]
        )
    pairs, match_counts = np.unique(np.concatenate(cooccurrences), return_counts=True)
    candidates = pairs[match_counts + known_matches[pairs >> 32] >= min_matches]
    return fingerprints[candidates >> 32], fingerprints[candidates & 0xFFFFFFFF]


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> Columns:
    """Return an edge from each non-root fingerprint to the smallest in its connected component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return {"node": nodes[non_roots], "peer": nodes[parent[non_roots]]}
