"""Pack documents into training sequences with best-fit decreasing bin packing.

A document longer than the context window is first split into full-window chunks and a remainder,
so a document that fits is never split (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). Best fit depends only on chunk lengths, and the number of distinct lengths is bounded by the
window size. It therefore runs on the length histogram, processing ranges of equally filled
sequences at once, and each chunk's position is derived from its rank. The result matches a single
best-fit pass over the entire corpus, regardless of partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.llm.arrays import sizes_to_offsets, offsets_to_run_ids
from mailwright.llm.columns import select_keyed_texts, unique_column_name
from mailwright.llm.tasks import Columns, map_batches, iter_text_batches
from mailwright.llm.texts import Texts
from mailwright.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    TOKENIZE_BATCH_BYTES,
    BroadcastTokenizer,
)
from mailwright.operators.ranking import with_rank
from mailwright.sources.scratch import literal_frame, stage

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into full-window chunks and a remainder.

    Each chunk has a ``doc_id``, its token offset in the document (``start``), the document's total
    token count (``doc_tokens``), a ``length``, and ``ids`` as little-endian uint32 values.

    Null or empty text produces one chunk containing only ``end_id``. Very long text is tokenized
    in full by a single task. Duplicate rows, duplicate ids and null ids are chunked independently,
    and empty input produces no chunks. Other columns are dropped.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    tokenizer = BroadcastTokenizer.load(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, texts in iter_text_batches(batches, TOKENIZE_BATCH_BYTES):
            ids, offsets = tokenizer.encoder().encode(texts, end_id)
            doc_tokens = np.diff(offsets)
            first_chunk_idx = sizes_to_offsets(-(-doc_tokens // window))
            doc_idx = offsets_to_run_ids(first_chunk_idx)
            start = (np.arange(len(doc_idx)) - first_chunk_idx[doc_idx]) * window
            chunk_offsets = np.append(offsets[doc_idx] + start, len(ids))
            yield {
                "doc_id": rows["doc_id"].take(doc_idx),
                "start": start,
                "length": np.diff(chunk_offsets),
                "doc_tokens": doc_tokens[doc_idx],
                "ids": Texts(
                    ids.view(np.uint8), chunk_offsets * TOKEN_ID_DTYPE.itemsize
                ).to_arrow(),
            }

    return map_batches(
        select_keyed_texts(docs).select("doc_id", "text"), chunk_batches, _CHUNK_SCHEMA
    )


def pack_chunks(chunks: DataFrame, window: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    Chunks of equal length are ordered by ``doc_id`` and ``start``. Only those three columns are
    ranked; the rest, such as the token ids, are joined back afterwards.
    """
    join_key = unique_column_name(chunks, "piece")
    staged = stage(
        chunks.drop("sequence_id", "offset").withColumn(
            join_key, F.monotonically_increasing_id()
        )
    )
    length = F.when(F.col("length").between(1, window), F.col("length"))
    histogram = dict(staged.groupBy(length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have between 1 and {window} tokens")
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = literal_frame(chunks.sparkSession, best_fit_plan(histogram, window), schema)

    sort_keys = [F.desc("length"), "doc_id", "start", join_key]
    ranked = with_rank(staged.select("length", "doc_id", "start", join_key), sort_keys)
    assignments = (
        ranked.join(F.broadcast(plan), "length")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            join_key,
            F.expr("first_sequence + (rank - first_rank) div each").alias(
                "sequence_id"
            ),
            F.expr("filled + (rank - first_rank) % each * length").alias("offset"),
        )
    )
    return staged.join(assignments, join_key).drop(join_key)


def assemble_sequences(packed: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, chunk ``offsets`` and token ``ids``.

    The ids are padded to the window size unless the token count is a power of two.
    """
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks
    )
    n_tokens = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window)
        * TOKEN_ID_DTYPE.itemsize
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            ids,
            padded_bytes.cast("int"),
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
    )


class Placement(NamedTuple):
    """An assignment of consecutively ranked chunks to consecutive sequences.

    Every sequence already contains ``filled`` tokens and receives ``each`` chunks.
    """

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    each: int
    filled: int


def best_fit_plan(histogram: Mapping[int, int], window: int) -> list[Placement]:
    """Compute best-fit placements from a length histogram, ranking chunks from 1, longest first.

    Each length adds at most two sequence ranges and visits a range at most twice, so the plan size
    is bounded by the window size rather than the number of chunks.
    """
    plan, rank, n_sequences = [], 1, 0
    capacity_tree = _CapacitySegmentTree(window)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            capacity = capacity_tree.tightest(length) or window
            # A sequence that receives a chunk remains the best fit while another chunk still fits.
            per_sequence = min(capacity // length, remaining)
            if capacity < window:
                seq_ids = capacity_tree.take(capacity, remaining // per_sequence)
            else:
                seq_ids = range(n_sequences, n_sequences + remaining // per_sequence)
                n_sequences = seq_ids.stop
            n_placed = len(seq_ids) * per_sequence
            plan.append(
                Placement(
                    length,
                    rank,
                    rank + n_placed - 1,
                    seq_ids.start,
                    per_sequence,
                    window - capacity,
                )
            )
            capacity_tree.add(capacity - per_sequence * length, seq_ids)
            rank = rank + n_placed
            remaining = remaining - n_placed
    return plan


class _CapacitySegmentTree:
    """Segment tree that indexes ranges of sequence ids by remaining capacity.

    Each node stores the largest capacity of any sequence in its subtree, or zero if there is none.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits a chunk of this length, if any."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def add(self, capacity: int, seq_ids: range) -> None:
        if seq_ids:
            self._runs[capacity].append(seq_ids)
        node = self._leaves + capacity
        self._largest[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def take(self, capacity: int, limit: int) -> range:
        """Remove and return up to ``limit`` consecutive sequence ids with this capacity."""
        seq_ids = self._runs[capacity].pop()
        self.add(capacity, seq_ids[limit:])
        return seq_ids[:limit]
