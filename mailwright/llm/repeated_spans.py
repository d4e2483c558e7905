"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a substring of the minimum match length. A corpus-wide suffix array does not fit on
one machine, so windows are grouped into fragments and sharded by anchor to co-locate equal windows.

1. Each block of documents emits an eight-byte summary, a *mark*, per distinct anchor. If an anchor
   occurs in only one document, no other document has its windows, so its fragments are pruned.
2. The remaining fragments are shuffled by anchor and deduplicated, keeping the minimum ``doc_id``.
   Skewed anchors (many distinct fragments) are split into single windows, partitioned by hash.
3. Each shard of fragments is suffix-sorted, and interval expansion on its Burrows-Wheeler transform
   groups the suffixes that share a full window. The group's minimum ``doc_id`` owns that window.
4. Ownership is sent back to the blocks, which remove shared windows their documents do not own.

An exact duplicate of an earlier text owns no windows and adds no new ones, so it skips steps 1-3.
The steps form a single deterministic plan, so Spark can recompute partitions after executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mailwright.executors import ship_package_to_executors
from mailwright.llm.anchors import MAX_WINDOWS, doubling_steps, extract_fragments
from mailwright.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_run_ids,
    iter_chunk_ranges,
    concat_ranges,
    run_offsets,
    run_sums,
    find_true_runs,
)
from mailwright.llm.burrows_wheeler import lcp_array, suffix_array, encode_symbols
from mailwright.llm.columns import select_keyed_texts
from mailwright.llm.exchange import PAYLOAD_SCHEMA, Exchange
from mailwright.llm.tasks import (
    Columns,
    to_list_array,
    map_batches,
    align_batches_to_groups,
)
from mailwright.llm.texts import Texts
from mailwright.operators.joins import lookup_join
from mailwright.sources.scratch import stage

_Step = Callable[..., pa.Table]

_SHARD_BYTES = 1 << 17
_MAX_FRAGMENTS_PER_BATCH = 1 << 13
_ROW_BYTES = 24
# Mark bit layout, high to low: anchor hash, hash of one of its fragments, a flag for anchors in
# multiple documents of the block, and a saturating count of its other fragments in the block.
_TAG = np.uint64(0xFFF00)
_REPEATS = np.uint64(0x80)
_OTHERS = np.uint64(0x7F)
_ANCHOR_MASK = ~(_TAG | _REPEATS | _OTHERS)

_MARK_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "block": pa.int32(), "marks": pa.binary()}
)
_SHARED_ANCHOR_SCHEMA = pa.schema(
    {"block": pa.int32(), "shared": pa.binary(), "crowded": pa.binary()}
)
_FRAGMENT_SCHEMA = pa.schema(
    {"route": pa.int64(), "fragment": pa.binary(), "doc_id": pa.int64()}
)
_FRAGMENT_OWNER_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "claim": pa.int64(), "windows": pa.int32()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 8 << 20,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns each row's ``doc_id``, its UTF-8 length ``n_bytes``, the maximal removed ``spans`` as
    byte offsets, and the concatenated remaining bytes as ``kept``. ``kept`` is binary because a
    span may end mid-character. Matches never cross document boundaries and are computed on the
    original input. ``block_bytes`` sets how much text a task processes at once, and ``fan_out``
    limits the mark rows a block emits. Neither affects the result. Long texts are never split
    across blocks.

    Null text is treated as empty. Matches within a text or between rows with the same id, including
    duplicate rows, are not removed. Rows with a null id are excluded from matching and left intact.
    Empty input gives empty output. Other columns are dropped.
    """
    if not 2 <= min_length <= 4096 or fan_out < 2:
        raise ValueError(
            "min_length must be between 2 and 4096 bytes, and fan_out at least 2"
        )
    spark = docs.sparkSession
    ship_package_to_executors(spark)
    texts = select_keyed_texts(docs).select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("key")
    )
    metadata_columns = {
        "size": F.octet_length("text"),
        "digest": F.unhex(F.sha2("text", 256)),
    }
    metadata = stage(texts.withColumns(metadata_columns).drop("text"))
    total_bytes = metadata.agg(F.sum(F.col("size") + _ROW_BYTES)).first()[0] or 0
    num_blocks = max(
        total_bytes // block_bytes + 1, spark.sparkContext.defaultParallelism
    )
    exchanges = (
        Exchange(schema, num_blocks, fan_out)
        for schema in (_MARK_SCHEMA, _SHARED_ANCHOR_SCHEMA)
    )
    steps = _SpanDedupSteps(min_length, num_blocks, *exchanges)

    def hash_to_block(*keys: Column | str) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(steps.blocks)).cast("int")

    def repartition(df: DataFrame, key: str = "block") -> DataFrame:
        num_partitions = min(
            steps.blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return df.repartitionById(num_partitions, key)

    def apply_per_block(
        side_input: DataFrame, step: _Step, schema: pa.Schema
    ) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: step(left, right), from_arrow_schema(schema)
        )

    salted_block_id = hash_to_block("text", F.spark_partition_id())
    block_id = F.when(F.col("doc_id").isNull(), salted_block_id).otherwise(
        hash_to_block("doc_id")
    )
    blocks = repartition(texts.withColumn("block", block_id))
    duplicates = repartition(
        _find_exact_duplicates(metadata).select(
            hash_to_block("doc_id").alias("block"), "copy"
        )
    )

    marks = repartition(
        steps.marks.relay(
            apply_per_block(duplicates, steps.list_marks, PAYLOAD_SCHEMA)
        ),
        "stop",
    )
    buckets = marks.groupBy("stop")
    payloads = buckets.applyInArrow(
        lambda table: steps.find_shared(table), from_arrow_schema(PAYLOAD_SCHEMA)
    )
    replies = steps.replies.relay(payloads).withColumnRenamed("stop", "block")
    match_info = repartition(duplicates.unionByName(replies, allowMissingColumns=True))
    fragments = (
        apply_per_block(match_info, steps.cut_fragments, _FRAGMENT_SCHEMA)
        .repartition("route")
        .groupBy("route", "fragment")
        .agg(F.min("doc_id").alias("doc_id"))
        .sortWithinPartitions("route")
    )
    ownership = map_batches(fragments, steps.find_owners, _FRAGMENT_OWNER_SCHEMA)
    ownership = ownership.select(
        hash_to_block("doc_id").alias("block"), "claim", "windows"
    )
    side_input = repartition(
        match_info.unionByName(ownership, allowMissingColumns=True)
    )
    return apply_per_block(side_input, steps.cut_texts, _RESULT_SCHEMA)


def _find_exact_duplicates(metadata: DataFrame) -> DataFrame:
    """Find documents with the same text as a smaller ``doc_id``; ``copy`` holds their key."""
    groups = metadata.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    matched = lookup_join(metadata, groups.where(F.col("n") > 1).drop("n"), ["digest"])
    return matched.where(F.col("doc_id") > F.col("first")).withColumnRenamed(
        "key", "copy"
    )


class _Fragments(NamedTuple):
    """A block's fragments as parallel arrays of byte offset, window count, anchor and doc id."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    doc_ids: np.ndarray

    def at(self, selection: np.ndarray) -> _Fragments:
        return _Fragments(*(values[selection] for values in self))


@dataclass(frozen=True)
class _SpanDedupSteps:
    """Executor-side steps of span deduplication, in execution order."""

    length: int
    blocks: int
    marks: Exchange
    replies: Exchange

    def list_marks(self, block: pa.Table, side_input: pa.Table) -> pa.Table:
        """Emit one mark per distinct anchor in the block, grouped by bucket."""
        texts = Texts.of(block["text"])
        fragments = self._fragments(texts, block, side_input)
        tagged = fragments.anchors | (self._hashes(texts, fragments) & _TAG)
        order = np.argsort(tagged)
        tagged = tagged[order]
        anchors = fragments.anchors[order]
        doc_ids = fragments.doc_ids[order]
        groups = run_offsets(anchors)
        repeat_flags = (_count_runs_per_group(groups, anchors, doc_ids) > 1) * _REPEATS
        extra_counts = np.minimum(_count_runs_per_group(groups, tagged) - 1, _OTHERS)
        marks = tagged[groups[:-1]] | repeat_flags | extra_counts
        mark_buckets = ((marks >> np.uint64(32)) * np.uint64(self.blocks)) >> np.uint64(
            32
        )
        offsets = run_offsets(mark_buckets)
        buckets = mark_buckets[offsets[:-1]]
        block_id = block["block"][0].as_py()
        columns = [
            buckets,
            np.full(len(buckets), block_id),
            _pack_marks(marks, offsets),
        ]
        return self.marks.post(pa.table(columns, schema=_MARK_SCHEMA), block_id)

    def find_shared(self, payloads: pa.Table) -> pa.Table:
        """Report which of each block's anchors occur in multiple documents and which are skewed."""
        bucket = self.marks.open(payloads)
        marks, offsets = _unpack_marks(bucket["marks"])
        anchors = marks & _ANCHOR_MASK
        sorted_marks = np.sort(marks)
        groups = run_offsets(sorted_marks & _ANCHOR_MASK)

        def pack_per_block(values: np.ndarray, is_selected: np.ndarray) -> pa.Array:
            indices = np.flatnonzero(
                _is_in(anchors, sorted_marks[groups[:-1][is_selected]] & _ANCHOR_MASK)
            )
            return _to_binary_array(values[indices], np.searchsorted(indices, offsets))

        skew_threshold = _SHARD_BYTES // (max(self.length, 50) + MAX_WINDOWS)
        extra_counts = np.where(
            sorted_marks & _OTHERS == _OTHERS, skew_threshold, sorted_marks & _OTHERS
        )
        num_fragments = _count_runs_per_group(
            groups, sorted_marks & (_ANCHOR_MASK | _TAG)
        ) + run_sums(extra_counts, groups)
        num_docs = np.diff(groups) + run_sums(sorted_marks & _REPEATS != 0, groups)
        columns = [
            pack_per_block(_truncate_anchors(anchors), num_docs > 1),
            pack_per_block(anchors, num_fragments > skew_threshold),
        ]
        replies = pa.table([bucket["block"], *columns], schema=_SHARED_ANCHOR_SCHEMA)
        nonempty_replies = replies.filter(Texts.of(replies["shared"]).sizes > 0)
        return self.replies.post(nonempty_replies, payloads["stop"][0].as_py())

    def cut_fragments(self, block: pa.Table, side_input: pa.Table) -> pa.Table:
        """Extract the text of a block's shared fragments, with map-side deduplication."""
        texts = Texts.of(block["text"])
        fragments = self._shared_fragments(texts, block, side_input)
        hash_order = np.argsort(self._hashes(texts, fragments))
        tables = [_FRAGMENT_SCHEMA.empty_table()]
        for start in range(0, len(hash_order), _MAX_FRAGMENTS_PER_BATCH):
            batch = fragments.at(hash_order[start : start + _MAX_FRAGMENTS_PER_BATCH])
            content = texts.excerpts(
                batch.starts, batch.starts + batch.windows + self.length - 1
            )
            columns = [batch.anchors.view(np.int64), content.to_arrow(), batch.doc_ids]
            grouped = pa.table(columns, schema=_FRAGMENT_SCHEMA).group_by(
                ["route", "fragment"], False
            )
            tables.append(
                grouped.aggregate([("doc_id", "min")]).rename_columns(
                    _FRAGMENT_SCHEMA.names
                )
            )
        return pa.concat_tables(tables)

    def find_owners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield per-fragment bitmasks of the windows not found under a smaller ``doc_id``."""
        for table in align_batches_to_groups(batches, "route"):
            route_offsets = run_offsets(table["route"].to_numpy())
            for start, end in iter_chunk_ranges(
                Texts.of(table["fragment"]).offsets[route_offsets], _SHARD_BYTES
            ):
                shard = table.slice(
                    route_offsets[start], route_offsets[end] - route_offsets[start]
                )
                texts = Texts.of(shard["fragment"])
                doc_ids = shard["doc_id"].to_numpy()
                owned_masks = self._owned_windows(texts, doc_ids)
                keys = _fragment_keys(
                    texts.hashes(texts.offsets[:-1], texts.offsets[1:]), doc_ids
                )
                indices = np.flatnonzero(owned_masks)
                yield {
                    "doc_id": doc_ids[indices],
                    "claim": keys[indices],
                    "windows": owned_masks[indices],
                }

    def cut_texts(self, block: pa.Table, side_input: pa.Table) -> pa.Table:
        """Remove the shared windows that a block's documents do not own."""
        texts = Texts.of(block["text"])
        fragments = self._shared_fragments(texts, block, side_input)
        keys = _fragment_keys(self._hashes(texts, fragments), fragments.doc_ids)
        match_indices = pc.index_in(keys, side_input["claim"].combine_chunks())
        owned_masks = side_input["windows"].take(match_indices).fill_null(0).to_numpy()
        duplicate_masks = ((1 << fragments.windows) - 1) & ~owned_masks

        is_removed = np.zeros(len(texts.data), bool)
        for window in range(fragments.windows.max(initial=0)):
            is_removed[
                fragments.starts[(duplicate_masks >> window) & 1 == 1] + window
            ] = True
        for step in doubling_steps(self.length):
            is_removed[step:] |= is_removed[:-step]
        is_removed |= (
            _is_exact_duplicate(block, side_input) & (texts.sizes >= self.length)
        ).repeat(texts.sizes)

        spans = texts.runs(is_removed)
        text_starts = np.repeat(texts.offsets[:-1], spans.counts)
        relative_offsets = [spans.starts - text_starts, spans.ends - text_starts]
        bounds = pa.StructArray.from_arrays(relative_offsets, type=_SPAN_TYPE)
        cumulative_removed = sizes_to_offsets(spans.ends - spans.starts)[spans.offsets]
        deduplicated = Texts(
            texts.data[~is_removed], texts.offsets - cumulative_removed
        )
        columns = [
            block["doc_id"],
            texts.sizes,
            to_list_array(bounds, spans.offsets),
            deduplicated.to_arrow(),
        ]
        return pa.table(columns, schema=_RESULT_SCHEMA)

    def _owned_windows(self, shard: Texts, doc_ids: np.ndarray) -> np.ndarray:
        symbols = encode_symbols(shard)
        suffix_order = suffix_array(symbols)
        matches_previous = (
            lcp_array(symbols[suffix_order - 1], self.length) == self.length
        )
        run_starts, run_ends = find_true_runs(matches_previous)
        group_sizes = run_ends - run_starts + 1
        positions = suffix_order[concat_ranges(run_starts - 1, group_sizes)]

        starts = sizes_to_offsets(shard.sizes + 1)
        fragment_ids = offsets_to_run_ids(starts)[positions]
        owner_ids = np.minimum.reduceat(
            doc_ids[fragment_ids], sizes_to_offsets(group_sizes)[:-1]
        )
        is_duplicate = doc_ids[fragment_ids] > np.repeat(owner_ids, group_sizes)
        owned_masks = (1 << (shard.sizes - self.length + 1)) - 1
        np.subtract.at(
            owned_masks,
            fragment_ids,
            is_duplicate << (positions - starts[fragment_ids]),
        )
        return owned_masks

    def _fragments(
        self, texts: Texts, block: pa.Table, side_input: pa.Table
    ) -> _Fragments:
        """Extract a block's fragments, skipping exact duplicates and rows with a null id."""
        doc_ids = block["doc_id"]
        is_eligible = doc_ids.is_valid().to_numpy() & ~_is_exact_duplicate(
            block, side_input
        )
        starts, window_counts, anchors = extract_fragments(
            texts, self.length, is_eligible
        )
        fragment_doc_ids = doc_ids.fill_null(0).to_numpy()[
            offsets_to_run_ids(np.searchsorted(starts, texts.offsets))
        ]
        return _Fragments(
            starts, window_counts, anchors & _ANCHOR_MASK, fragment_doc_ids
        )

    def _shared_fragments(
        self, texts: Texts, block: pa.Table, side_input: pa.Table
    ) -> _Fragments:
        """Return candidate duplicate fragments, split into single windows for skewed anchors."""
        fragments = self._fragments(texts, block, side_input)
        replies = self.replies.open(side_input)
        shared_anchors, skewed_anchors = (
            Texts.of(replies[name]).data for name in ("shared", "crowded")
        )
        candidates = fragments.at(
            _is_in(_truncate_anchors(fragments.anchors), shared_anchors.view(np.uint32))
        )
        is_skewed = _is_in(candidates.anchors, skewed_anchors.view(np.uint64))
        skewed = candidates.at(is_skewed)
        starts = concat_ranges(skewed.starts, skewed.windows)
        single_windows = (
            starts,
            np.ones_like(starts),
            texts.hashes(starts, starts + self.length),
            np.repeat(skewed.doc_ids, skewed.windows),
        )
        return _Fragments(
            *map(
                np.concatenate,
                zip(candidates.at(~is_skewed), single_windows, strict=True),
            )
        )

    def _hashes(self, texts: Texts, fragments: _Fragments) -> np.ndarray:
        ends = fragments.starts + fragments.windows + self.length - 1
        return texts.hashes(fragments.starts, ends)


def _fragment_keys(fragment_hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Build a 64-bit lookup key for each (fragment, document) pair."""
    return (mix64(doc_ids.view(np.uint64)) + fragment_hashes).view(np.int64)


def _is_exact_duplicate(block: pa.Table, side_input: pa.Table) -> np.ndarray:
    return _is_in(block["key"].to_numpy(), side_input["copy"].drop_null().to_numpy())


def _pack_marks(marks: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode sorted runs and split them into byte planes so the zero bytes compress well."""
    deltas = np.diff(marks, prepend=np.uint64(0))
    deltas[offsets[:-1]] = marks[offsets[:-1]]
    packed = np.empty(8 * len(marks), np.uint8)
    for plane, indices in enumerate(_byte_planes(offsets)):
        packed[indices] = deltas.view(np.uint8)[plane::8]
    return _to_binary_array(packed, 8 * offsets)


def _unpack_marks(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    packed = Texts.of(column)
    offsets = packed.offsets // 8
    planes = [packed.data.take(indices) for indices in _byte_planes(offsets)]
    sums = np.cumulative_sum(
        np.stack(planes, axis=1).view(np.uint64)[:, 0], include_initial=True
    )
    return sums[1:] - np.repeat(sums[offsets[:-1]], np.diff(offsets)), offsets


def _byte_planes(offsets: np.ndarray) -> Iterator[np.ndarray]:
    sizes = np.diff(offsets)
    base_indices = concat_ranges(8 * offsets[:-1], sizes)
    stride = np.repeat(sizes, sizes)
    return (base_indices + plane * stride for plane in range(8))


def _truncate_anchors(anchors: np.ndarray) -> np.ndarray:
    """Truncate anchors to 32 bits. A collision only causes an extra fragment to be shuffled."""
    return (anchors // (~_ANCHOR_MASK + 1)).astype(np.uint32)


def _count_runs_per_group(groups: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Count the runs of equal keys in each group. Keys must change at every group boundary."""
    return np.diff(np.searchsorted(run_offsets(*keys), groups)).view(np.uint64)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Texts(values.view(np.uint8), offsets * values.itemsize).to_arrow()
