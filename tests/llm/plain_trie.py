"""Reference prefix trie implemented as a dictionary keyed by conversation prefix."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

Turn = tuple[str, str]


def reference_trie(conversations: dict[int, list[Turn]]) -> Counter:
    """Build the expected node rows, including ending digests, from (role, text) turns."""
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].append(node)

    rows = Counter()
    leaf_counts = {}
    saved_tokens = {}
    for node in sorted(members, key=len, reverse=True):
        conv_ids, child_nodes = members[node], children[node]
        node_savings = (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = node_savings + sum(
            saved_tokens[child] for child in child_nodes
        )
        ending_ids = ",".join(
            str(c) for c in conv_ids if len(conversations[c]) == len(node)
        )
        parent = members[node[:-1]][0] if node else None
        metrics = (
            len(conv_ids),
            len(child_nodes),
            leaf_counts[node],
            saved_tokens[node],
        )
        rows[
            conv_ids[0],
            len(node),
            parent,
            *metrics,
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        ] += 1
    return rows
