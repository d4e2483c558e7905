"""Build a trie of shared conversation prefixes and measure the savings from prefix caching.

Texts are hashed to 128-bit turn ids before any shuffle. Conversations are then range-partitioned
into shards by their turn id sequence, which also splits up skewed prefixes and heavily duplicated
conversations. Each shard builds its nodes from padded matrices. Only nodes on a path that crosses a
shard boundary span multiple shards; their partial aggregates are merged afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.llm.columns import text_column
from mailwright.llm.tasks import Columns, to_list_array, map_batches
from mailwright.llm.turn_matrix import ConversationPaths, build_shard_nodes
from mailwright.operators.joins import lookup_join_stored
from mailwright.sources.scratch import checkpoint, stage

TURNS_PER_SHARD = 250_000
_MAX_EXTRA_SHARDS = 16
_DIGESTS_PER_BATCH = 10_000

_NODE_KEY = ["conv_id", "depth"]
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# A node that spans multiple shards is keyed by its depth and ``home``, the first of those shards.
_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [*_NODE_KEY, "parent_conv_id", *_SUM_COLUMNS, "home", "parent_home"],
            pa.int64(),
        ),
        "members": pa.list_(pa.int64()),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {**dict.fromkeys(_NODE_KEY, pa.int64()), "ends_sha256": pa.string()}
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix; its members are the conversations sharing it.

    ``nodes`` has one row per node, including the root at depth 0:

    - ``conv_id`` (the smallest member id) and ``depth``, which together form the node key
    - ``parent_conv_id`` (null for the root), ``n_convs`` and ``n_children``
    - ``n_leaves``: the number of leaves in the subtree, which includes the node itself
    - ``saved_tokens``: each node's last-turn tokens times ``n_convs - 1``, summed over the subtree

    ``endings`` lists the ``members`` that end at each node (``conv_id``, ``depth``), in ascending
    order. Long lists are split across multiple non-overlapping rows.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the SHA-256 of the comma-joined ids ending there.

        Hashing is order-dependent, so long lists are streamed through the hash row by row.
        """
        members_csv = F.array_join(F.col("members").cast("array<string>"), ",").cast(
            "binary"
        )
        sorted_endings = (
            self.endings.repartition(*_NODE_KEY)
            .sortWithinPartitions(*_NODE_KEY, F.col("members")[0])
            .select(*_NODE_KEY, members_csv.alias("listed"))
        )
        with_digests = self.nodes.join(
            map_batches(sorted_endings, _compute_digests, _DIGEST_SCHEMA),
            _NODE_KEY,
            "left",
        )
        return with_digests.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build a prefix trie from a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are equal if their role and text match. ``tokens`` is the cost of a turn, defaulting to
    its UTF-8 text length in bytes, and must be the same for equal turns. ``conversations`` may list
    ``conv_id``s to include even if they have no turns; those end at the root. ``shard_turns``
    controls task size and does not affect the result.

    A null role or text is treated as empty, and a null turn sorts first. Rows with the same turn
    number are all kept, including duplicates, and ordered deterministically by content. Rows with
    a null ``conv_id`` are dropped. With no conversations, the trie has no nodes, not even a root.
    Text of any length is hashed in full, and each conversation uses about 40 bytes per turn in a
    single task. Other columns are dropped.
    """
    paths = stage(_build_conversation_paths(turns, conversations, tokens))
    partitioned = paths.repartitionByRange(
        _shard_count(paths, shard_turns), "ids", "conv_id"
    )
    # Range boundaries are sampled, so checkpoint to give both passes the same partitioning.
    shards = checkpoint(partitioned.withColumn("shard", F.spark_partition_id()))
    partial_nodes = map_batches(
        shards,
        partial(_build_partial_nodes, _boundary_prefix_lengths(shards)),
        _PARTIAL_NODE_SCHEMA,
    )
    return _merge_partial_nodes(stage(partial_nodes))


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column | None
) -> DataFrame:
    """Return one row per ``conv_id`` with the ``ids`` and ``tokens`` of its turns, in order."""
    role = F.coalesce(turns["role"].cast("string"), F.lit(""))
    text = text_column(turns)
    content = F.concat_ws(":", F.octet_length(role), role, text)
    cost = F.octet_length(text) if tokens is None else F.greatest(tokens, F.lit(0))
    turn_struct = F.struct(
        turns["turn"],
        F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("id"),
        cost.cast("bigint").alias("tokens"),
    )
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    hashed_turns = turns.select(conv_id, turn_struct.alias("step"))
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    return (
        hashed_turns.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select("conv_id", F.col("steps.id").alias("ids"), "steps.tokens")
    )


def _shard_count(paths: DataFrame, shard_turns: int) -> int:
    """Return the shard count, scaled up for length skew since ranges only balance row counts."""
    cells = (F.size("ids") + 1).cast("double")
    count, total, sum_squares = paths.agg(
        F.count("*"), F.sum(cells), F.sum(cells * cells)
    ).first()
    if not count:
        return 1
    skew_factor = min(count * sum_squares / total**2, _MAX_EXTRA_SHARDS)
    return math.ceil(skew_factor * total / shard_turns)


def _boundary_prefix_lengths(shards: DataFrame) -> np.ndarray:
    """Return the common prefix lengths, in turns, across shard boundaries.

    Each shard's first and last conversations are compared with the previous shard's last one. Both
    lengths are -1 for the first shard and for a sentinel after the last. Only the last range
    partition can be empty.
    """

    def common_prefix_length(bound_col: str) -> Column:
        matches = F.zip_with(
            bound_col, "previous", lambda left, right: left.eqNullSafe(right)
        )
        return F.array_position(F.array_append(matches, False), False) - 1

    bounds = shards.groupBy("shard").agg(
        F.min("ids").alias("first"), F.max("ids").alias("last")
    )
    previous = bounds.select(
        (F.col("shard") + 1).alias("shard"), F.col("last").alias("previous")
    )
    lengths = (
        bounds.join(previous, "shard")
        .select("shard", common_prefix_length("first"), common_prefix_length("last"))
        .collect()
    )
    return np.array([(-1, -1), *(row[1:] for row in sorted(lengths)), (-1, -1)]).T


def _build_partial_nodes(
    shared: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    if not (shard_batches := list(batches)):
        return
    rows = pa.Table.from_batches(shard_batches)
    shard = rows["shard"][0].as_py()
    paths = ConversationPaths(
        conv_ids=rows["conv_id"].to_numpy(),
        lengths=pc.list_value_length(rows["ids"]).to_numpy().astype(np.int64),
        ids=pc.rank(pc.list_flatten(rows["ids"]), tiebreaker="dense")
        .to_numpy()
        .astype(np.int32),
        tokens=pc.list_flatten(rows["tokens"]).to_numpy(),
    )
    first_prefix_lengths, last_prefix_lengths = shared
    nodes = build_shard_nodes(
        paths, first_prefix_lengths[shard], first_prefix_lengths[shard + 1]
    )
    depths = nodes.figures["depth"]

    # A node that starts in an earlier shard extends back through every shard it fully covers.
    covered_depths = np.minimum.accumulate(last_prefix_lengths[:shard][::-1])
    home_shards = shard - nodes.began_earlier * (
        1 + np.searchsorted(-covered_depths, -depths, "right")
    )
    is_local = ~(nodes.began_earlier | nodes.goes_on)
    is_root = depths == 0
    yield {
        **nodes.figures,
        "parent_conv_id": pa.array(
            nodes.figures["conv_id"][nodes.parents], mask=is_root
        ),
        "home": pa.array(home_shards, mask=is_local),
        "parent_home": pa.array(
            home_shards[nodes.parents], mask=is_root | is_local[nodes.parents]
        ),
        "members": to_list_array(nodes.endings, nodes.ending_offsets),
    }


def _merge_partial_nodes(partial_nodes: DataFrame) -> PrefixTrie:
    """Merge nodes that span shards and propagate their final keys to children and endings."""
    home, depth = F.col("home"), F.col("depth")
    merged = stage(
        partial_nodes.filter(home.isNotNull())
        .groupBy(home, depth)
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("conv_id", "parent_conv_id", "parent_home")
            ),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )

    def resolve_ids(
        df: DataFrame, id_col: str, home_col: str, depth_offset: int
    ) -> DataFrame:
        id_lookup = merged.select(home, depth + depth_offset, "conv_id").toDF(
            home_col, "depth", "least"
        )
        joined = lookup_join_stored(df, id_lookup, [home_col, "depth"], "left")
        return joined.withColumn(id_col, F.coalesce("least", id_col))

    nodes = partial_nodes.filter(home.isNull()).drop("members").unionByName(merged)
    endings = partial_nodes.filter(F.size("members") > 0)
    return PrefixTrie(
        resolve_ids(nodes, "parent_conv_id", "parent_home", 1).select(
            *_NODE_KEY, "parent_conv_id", *_SUM_COLUMNS
        ),
        resolve_ids(endings, "conv_id", "home", 0).select(*_NODE_KEY, "members"),
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def hash_members(group: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(group)[-1])
        for *_, members_csv in group:
            hasher.update(b"," + members_csv)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    digests = (
        (*key, hash_members(group))
        for key, group in groupby(rows, lambda row: row[:-1])
    )
    while output_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield dict(
            zip(
                _DIGEST_SCHEMA.names,
                map(list, zip(*output_rows, strict=True)),
                strict=True,
            )
        )
