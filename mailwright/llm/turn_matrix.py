"""Build the prefix trie for one shard of conversations from padded matrices of turn ids.

Each row is a conversation and each column is a depth. After sorting, the rows of a node are
contiguous, and a node starts wherever its column, or any earlier column, differs from the previous
row. Columns are processed in bands that include only the rows long enough to reach them, so one
very long conversation does not add padding to the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from mailwright.llm.arrays import sizes_to_offsets, concat_ranges

_FIRST_BAND, _WIDEST_BAND = 8, 256
_PADDING = 0


@dataclass(frozen=True)
class ConversationPaths:
    """Flat arrays of positive turn ``ids`` and ``tokens``, split per conversation by ``lengths``."""

    conv_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    tokens: np.ndarray

    def in_order(self) -> ConversationPaths:
        """Sort lexicographically by turn ids (prefixes first), breaking ties by conversation id."""
        # Sort the deepest band first: each suffix's rank is the tiebreaker for the preceding band.
        rank = np.argsort(np.argsort(self.conv_ids))
        for rows, matrix in reversed(list(self._bands())):
            sorted_rows = rows[np.lexsort((rank[rows], *matrix.T[::-1]))]
            rank[sorted_rows] = len(rank) + np.arange(len(rows))
        order = np.argsort(rank)
        turns = concat_ranges(
            sizes_to_offsets(self.lengths)[order], self.lengths[order]
        )
        return ConversationPaths(
            self.conv_ids[order],
            self.lengths[order],
            self.ids[turns],
            self.tokens[turns],
        )

    def shared_turns(self) -> np.ndarray:
        """Return each sorted row's longest common prefix (LCP) length with the previous row."""
        lcp = np.zeros(len(self.lengths), np.int64)
        has_diverged = np.arange(len(lcp)) == 0
        for rows, matrix in self._bands():
            changed = matrix == _PADDING
            changed[1:] |= matrix[1:] != matrix[:-1]
            changed[:, 0] |= has_diverged[rows] | (np.diff(rows, prepend=-2) > 1)
            is_start = np.logical_or.accumulate(changed, axis=1)
            lcp[rows] += np.count_nonzero(~is_start, axis=1)
            has_diverged[rows] = is_start[:, -1]
        return lcp

    def _bands(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield widening column bands, each as the rows that reach it and their padded ids."""
        offsets = sizes_to_offsets(self.lengths)
        rows = np.arange(len(self.lengths))
        depth = 0
        while len(rows):
            columns = depth + np.arange(min(max(depth, _FIRST_BAND), _WIDEST_BAND))
            has_turn = columns < self.lengths[rows, None]
            matrix = np.full(has_turn.shape, _PADDING, self.ids.dtype)
            matrix[has_turn] = self.ids[(offsets[rows, None] + columns)[has_turn]]
            yield rows, matrix
            depth += len(columns)
            rows = rows[self.lengths[rows] > depth]


@dataclass(frozen=True)
class ShardNodes:
    """A shard's trie nodes in breadth-first order. Metrics in ``figures`` add up across shards.

    ``parents`` holds indices into these nodes. The conversations that end at node ``i`` are
    ``endings[ending_offsets[i]:ending_offsets[i + 1]]``, in ascending order.
    """

    figures: dict[str, np.ndarray]
    parents: np.ndarray
    began_earlier: np.ndarray
    goes_on: np.ndarray
    endings: np.ndarray
    ending_offsets: np.ndarray


def build_shard_nodes(
    unsorted_paths: ConversationPaths, prev_shard_lcp: int, next_shard_lcp: int
) -> ShardNodes:
    """Build a shard's trie nodes, given the common prefix lengths at its two shard boundaries.

    A length of -1 means there is no adjacent shard, so not even the root is shared.
    """
    paths = unsorted_paths.in_order()
    lengths = paths.lengths
    lcp = np.append(paths.shared_turns(), next_shard_lcp)
    lcp[0] = prev_shard_lcp

    # One cell per row and depth, including the root, in column-major order.
    cell_offsets = sizes_to_offsets(lengths + 1)
    depth = concat_ranges(np.zeros_like(lengths), lengths + 1)
    by_column = np.argsort(depth, kind="stable")
    row = np.repeat(np.arange(len(lengths)), lengths + 1)[by_column]
    depth = depth[by_column]
    is_start = (depth > lcp[row]) | (row == 0)
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], len(row))
    is_terminal = depth == lengths[row]

    def sum_by_node(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts, dtype=np.int64)

    # Shared cells count as saved tokens: every row in a node after the first reuses its turn.
    token_offsets = sizes_to_offsets(paths.tokens)
    first_turn = sizes_to_offsets(lengths)[row]
    saved_end = token_offsets[first_turn + np.maximum(lcp[row], 0)]
    saved_start = token_offsets[first_turn + np.maximum(depth - 1, 0)]

    cell_to_node = np.empty(len(row), np.int64)
    cell_to_node[by_column] = np.cumsum(is_start) - 1
    depths = depth[starts]
    return ShardNodes(
        figures={
            "conv_id": np.minimum.reduceat(paths.conv_ids[row], starts),
            "depth": depths,
            "n_convs": ends - starts,
            "n_children": sum_by_node(~is_terminal & (lcp[row] <= depth)),
            "n_leaves": sum_by_node((lcp[1:] < lengths)[row]),
            "saved_tokens": sum_by_node(np.maximum(saved_end - saved_start, 0)),
        },
        parents=cell_to_node[cell_offsets[row[starts]] + np.maximum(depths - 1, 0)],
        began_earlier=(row[starts] == 0) & (depths <= prev_shard_lcp),
        goes_on=(row[ends - 1] == len(lengths) - 1) & (depths <= next_shard_lcp),
        endings=paths.conv_ids[row[is_terminal]],
        ending_offsets=sizes_to_offsets(sum_by_node(is_terminal)),
    )
