"""Write, read and search a tokenized corpus stored as wavelet matrices.

::

    <folder>/shards/*.parquet   one zstd-compressed file per shard: bit planes, alphabet, documents
    <folder>/parts/*.parquet    the starting corpus position of each partition's shards

All I/O goes through Spark, so any supported file system works and task retries leave no orphaned
shards. ``parts`` is written last; a directory without it is incomplete and cannot be read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mailwright.llm.arrays import sizes_to_offsets
from mailwright.llm.columns import select_keyed_texts
from mailwright.llm.tasks import Columns, to_list_array, map_batches, iter_text_batches
from mailwright.llm.texts import Texts
from mailwright.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    TOKENIZE_BATCH_BYTES,
    BroadcastTokenizer,
)
from mailwright.llm.wavelet import BitPlane, WaveletMatrix
from mailwright.sources.scratch import literal_frame

_SHARDS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "alphabet": pa.binary(),
        "planes": pa.list_(pa.binary()),
    }
)
_PARTITIONS_SCHEMA = "part int, part_start bigint"
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKENS_SCHEMA = pa.schema({"position": pa.int64(), "token_id": pa.int64()})
_TOKEN_COUNTS_SCHEMA = pa.schema({"token_id": pa.int64(), "uses": pa.int64()})
_OCCURRENCES_SCHEMA = pa.schema(
    {"position": pa.int64(), "doc_id": pa.int64(), "offset": pa.int64()}
)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> TokenShards:
    """Write each row's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    A shard is flushed once it reaches ``shard_tokens`` tokens, and documents are never split across
    shards. ``folder`` must not already contain shards; nothing is overwritten.

    A null or empty text is stored as just ``end_id``. Null ids sort first, rows with the same id
    are ordered by text hash, and duplicate rows are preserved. Empty input produces a readable
    store with no shards. Other columns are dropped.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_file)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, start, size = [], 0, 0
        for rows, texts in iter_text_batches(
            batches, min(TOKENIZE_BATCH_BYTES, shard_tokens)
        ):
            ids, offsets = tokenizer.encoder().encode(texts, end_id)
            buffer.append((rows["doc_id"], np.diff(offsets), ids))
            size += len(ids)
            if size >= shard_tokens:
                yield _build_shard_row(buffer, start)
                buffer, start, size = [], start + size, 0
        if buffer:
            yield _build_shard_row(buffer, start)

    # The source partition id breaks ties so that many identical rows can span several partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_docs = select_keyed_texts(docs).withColumn("origin", F.spark_partition_id())
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = map_batches(
        sorted_docs.select("doc_id", "text"), build_shards, _SHARDS_SCHEMA
    )
    shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(
        f"{folder}/shards"
    )

    # Safe to collect: one row per partition, bounded by session config rather than data volume.
    sizes = sorted(_scan(spark, folder).groupBy("part").sum("n_tokens").collect())
    starts = sizes_to_offsets(np.array([size for _, size in sizes], np.int64))[
        :-1
    ].tolist()
    partitions = literal_frame(
        spark, zip((part for part, _ in sizes), starts, strict=True), _PARTITIONS_SCHEMA
    )
    partitions.coalesce(1).write.parquet(f"{folder}/parts")
    return TokenShards(spark, folder)


@dataclass(frozen=True)
class TokenShards:
    """Reader for a sharded corpus. Positions are token offsets from the start of the corpus."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def unpack_documents(shard: _Shard) -> Columns:
            ids = shard.matrix.unpacked().view(np.uint8)
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "ids": Texts(
                    ids, shard.doc_offsets * TOKEN_ID_DTYPE.itemsize
                ).to_arrow(),
            }

        return self._each_shard(unpack_documents, _DOCUMENTS_SCHEMA)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position``, skipping any out of range."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def look_up_tokens(shard: _Shard) -> Columns:
            first, end = np.searchsorted(
                unique_positions, [shard.start, shard.start + len(shard.matrix)]
            )
            in_shard = unique_positions[first:end]
            return {
                "position": in_shard,
                "token_id": shard.matrix.access(in_shard - shard.start),
            }

        start = min(positions, default=0)
        end = max(positions, default=-1) + 1
        return self._each_shard(look_up_tokens, _TOKENS_SCHEMA, start, end)

    def count(
        self, token_ids: Sequence[int], start: int = 0, end: int = 2**63 - 1
    ) -> DataFrame:
        """Count each ``token_id`` in positions ``[start, end)`` as ``uses``, omitting zeros."""
        unique_ids = sorted(set(token_ids))

        def count_occurrences(shard: _Shard) -> Columns:
            bounds = np.clip(
                [start - shard.start, end - shard.start], 0, len(shard.matrix)
            )
            counts = [shard.matrix.count(token_id, *bounds) for token_id in unique_ids]
            return {"token_id": unique_ids, "uses": counts}

        shard_counts = self._each_shard(
            count_occurrences, _TOKEN_COUNTS_SCHEMA, start, end
        ).where(F.col("uses") > 0)
        return shard_counts.groupBy("token_id").agg(F.sum("uses").alias("uses"))

    def find(self, token_id: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of each occurrence."""

        def find_occurrences(shard: _Shard) -> Columns:
            positions = shard.matrix.find(token_id)
            doc_idx = np.searchsorted(shard.doc_offsets, positions, "right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_idx),
                "offset": positions - shard.doc_offsets[doc_idx],
            }

        return self._each_shard(find_occurrences, _OCCURRENCES_SCHEMA)

    def _each_shard(
        self,
        shard_fn: Callable[[_Shard], Columns],
        schema: pa.Schema,
        start: int = 0,
        end: int = 2**63 - 1,
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard that overlaps positions ``[start, end)``."""

        def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield from (shard_fn(_Shard.of(row)) for row in batch.to_struct_array())

        partitions = self.spark.read.schema(_PARTITIONS_SCHEMA).parquet(
            f"{self.folder}/parts"
        )
        shards = (
            _scan(self.spark, self.folder)
            .join(F.broadcast(partitions), "part")
            .withColumn("start", F.col("part_start") + F.col("start_in_part"))
            .where(
                (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
            )
        )
        return map_batches(shards, process_batches, schema)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> _Shard:
        planes = [
            BitPlane(packed, row["n_tokens"].as_py())
            for packed in row["planes"].as_py()
        ]
        matrix = WaveletMatrix(
            np.frombuffer(row["alphabet"].as_py(), TOKEN_ID_DTYPE), planes
        )
        doc_offsets = sizes_to_offsets(row["doc_tokens"].values.to_numpy())
        return cls(row["start"].as_py(), row["doc_ids"].values, doc_offsets, matrix)


def _build_shard_row(
    batches: list[tuple[pa.Array, np.ndarray, np.ndarray]], start: int
) -> Columns:
    doc_ids, doc_tokens, ids = zip(*batches, strict=True)
    matrix = WaveletMatrix.of(np.concatenate(ids))
    list_offsets = np.array([0, sum(map(len, doc_ids))])
    return {
        "part": [TaskContext.get().partitionId()],
        "start_in_part": [start],
        "n_tokens": [len(matrix)],
        "doc_ids": to_list_array(pa.concat_arrays(doc_ids), list_offsets),
        "doc_tokens": to_list_array(np.concatenate(doc_tokens), list_offsets),
        "alphabet": [matrix.alphabet.tobytes()],
        "planes": [[plane.packed for plane in matrix.planes]],
    }


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARDS_SCHEMA)).parquet(
        f"{folder}/shards"
    )
