"""Per-document token counts, computed by tokenizing each distinct pre-token once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.llm.arrays import offsets_to_run_ids, run_sums
from mailwright.llm.columns import select_keyed_texts, text_column
from mailwright.llm.tasks import Columns, to_list_array, map_batches, iter_text_batches
from mailwright.llm.tokenizer import (
    TOKENIZE_BATCH_BYTES,
    BroadcastTokenizer,
    pre_tokenize,
)
from mailwright.operators import joins
from mailwright.sources.scratch import literal_frame, stage

_MAX_COMMON_PRE_TOKEN_BYTES = 32
_MAX_SALTED_KEYS = 1_000
_COMBINE_BUFFER_BYTES = 32 << 20

_PRE_TOKEN_COUNTS_SCHEMA = pa.schema({"pre_token": pa.binary(), "uses": pa.int64()})
_VOCABULARY_SCHEMA = _PRE_TOKEN_COUNTS_SCHEMA.append(pa.field("pieces", pa.int64()))
_FREQUENCIES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_bytes": pa.int64(),
        "common_pieces": pa.int64(),
        "rare": pa.list_(pa.struct(_PRE_TOKEN_COUNTS_SCHEMA)),
    }
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, common: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row without materializing token ids.

    Each distinct pre-token in the corpus is tokenized once. The resulting token counts are joined
    to each document's pre-token frequencies and summed. The most frequent short pre-tokens would
    skew the join, so up to ``common`` of them are broadcast (under 50 bytes each) and joined
    map-side. The rest are shuffled, with hot keys salted. The result does not depend on
    ``common``.

    BOS and EOS tokens are not added, and a special token's string in a text counts as one token.
    Null or empty texts have zero bytes and tokens, and a very long text is counted in full by one
    task. Duplicate rows, duplicate ids and null ids each keep their own row, and empty input
    produces an empty result. Other columns are dropped.
    """
    tokenizer = BroadcastTokenizer.load(docs.sparkSession, tokenizer_file)
    vocabulary = stage(build_pre_token_vocabulary(docs, tokenizer))
    is_common = _build_most_frequent_filter(vocabulary, common)
    common_vocab = vocabulary.where(is_common).select("pre_token", "pieces")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(common_vocab.toArrow())
    frequencies = map_batches(
        select_keyed_texts(docs),
        partial(_count_pre_tokens_per_document, broadcast_vocab),
        _FREQUENCIES_SCHEMA,
    )
    return _sum_document_tokens(frequencies, vocabulary.where(~is_common))


def build_pre_token_vocabulary(
    docs: DataFrame, tokenizer: BroadcastTokenizer
) -> DataFrame:
    """Return each distinct ``pre_token``, its frequency (``uses``) and token count (``pieces``)."""

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            token_counts = tokenizer.encoder().count(batch["pre_token"])
            yield {
                "pre_token": batch["pre_token"],
                "uses": batch["uses"],
                "pieces": token_counts,
            }

    partial_counts = map_batches(
        docs.select(text_column(docs)), _count_pre_tokens, _PRE_TOKEN_COUNTS_SCHEMA
    )
    total_counts = partial_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return map_batches(total_counts, add_token_counts, _VOCABULARY_SCHEMA)


def _build_most_frequent_filter(vocabulary: DataFrame, limit: int) -> Column:
    """Build a predicate matching up to ``limit`` of the most frequent short pre-tokens.

    The threshold comes from a frequency histogram with 16 buckets per doubling. Each bucket is
    subdivided by hash so that tied pre-tokens can fill the remaining capacity.
    """
    is_short = F.length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    bucket = 8 * F.floor(16 * F.log2("uses")) + F.pmod(F.hash("pre_token"), F.lit(8))
    histogram = vocabulary.where(is_short).groupBy(bucket).count().collect()
    for bucket_id, size in sorted(histogram, reverse=True):
        if (limit := limit - size) < 0:
            return is_short & (bucket > bucket_id)
    return is_short


def _count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial pre-token counts, aggregated map-side in a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> Columns:
        groups = pa.concat_tables(tables).group_by("pre_token", use_threads=False)
        sums = groups.aggregate([("uses", "sum")]).rename_columns({"uses_sum": "uses"})
        return {
            name: sums[name].combine_chunks() for name in _PRE_TOKEN_COUNTS_SCHEMA.names
        }

    buffer = []
    for _, texts in iter_text_batches(batches, TOKENIZE_BATCH_BYTES):
        distinct, indices = pre_tokenize(texts)[0].distinct()
        buffer.append(
            pa.table({"pre_token": distinct.to_arrow(), "uses": np.bincount(indices)})
        )
        if sum(table.nbytes for table in buffer) > _COMBINE_BUFFER_BYTES:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _count_pre_tokens_per_document(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each document's token total for common pre-tokens and frequencies for rare ones."""
    common_index = pd.Index(common.value["pre_token"].to_numpy(), dtype=object)
    token_counts = np.append(common.value["pieces"].to_numpy(), 0)
    for rows, texts in iter_text_batches(batches, TOKENIZE_BATCH_BYTES):
        pre_tokens, offsets = pre_tokenize(texts)
        distinct, indices = pre_tokens.distinct()
        vocab = distinct.to_arrow()
        pairs, frequencies = np.unique(
            offsets_to_run_ids(offsets) << 32 | indices, return_counts=True
        )
        doc_idx = pairs >> 32
        vocab_idx = pairs & 0xFFFFFFFF
        common_pos = common_index.get_indexer(vocab.to_numpy(zero_copy_only=False))[
            vocab_idx
        ]
        is_rare = common_pos < 0
        rare = pa.StructArray.from_arrays(
            [vocab.take(vocab_idx[is_rare]), frequencies[is_rare]],
            _PRE_TOKEN_COUNTS_SCHEMA.names,
        )
        doc_range = np.arange(len(texts) + 1)
        yield {
            "doc_id": rows["doc_id"],
            "text_hash": rows["text_hash"],
            "n_bytes": texts.sizes,
            "common_pieces": run_sums(
                frequencies * token_counts[common_pos],
                np.searchsorted(doc_idx, doc_range),
            ),
            "rare": to_list_array(rare, np.searchsorted(doc_idx[is_rare], doc_range)),
        }


def _sum_document_tokens(frequencies: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Look up token counts for rare pre-tokens with a salted join, then sum per document."""
    num_tasks = F.ceil(F.col("uses") / joins.ROWS_PER_TASK)
    skewed_keys = vocabulary.where(num_tasks > 1).select(
        F.xxhash64("pre_token"), num_tasks.alias("salts")
    )
    hot_key_rows = skewed_keys.orderBy(F.desc("salts")).take(_MAX_SALTED_KEYS)
    hot_keys = F.broadcast(
        literal_frame(
            vocabulary.sparkSession, hot_key_rows, "hash bigint, salts bigint"
        )
    )
    parallelism = vocabulary.sparkSession.sparkContext.defaultParallelism
    num_salts = F.least(F.coalesce("salts", F.lit(1)), F.lit(parallelism)).cast("int")

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, F.xxhash64("pre_token") == F.col("hash"), "left")

    # Keep document-level metrics on the first exploded row to avoid rescanning the texts.
    is_first = F.coalesce("place", F.lit(0)) == 0
    partition_id = F.spark_partition_id()
    exploded = frequencies.select(
        "*", F.posexplode_outer("rare").alias("place", "entry")
    )
    salted_entries = with_salt_counts(exploded.select("*", "entry.*")).select(
        "doc_id",
        "text_hash",
        *_PRE_TOKEN_COUNTS_SCHEMA.names,
        F.when(is_first, F.struct("n_bytes", "common_pieces")).alias("own"),
        F.when(F.isnull("pre_token"), partition_id)
        .otherwise(partition_id % num_salts)
        .alias("salt"),
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    salted_vocab = with_salt_counts(vocabulary).select(
        "pre_token", exploded_salts, "pieces"
    )
    totals = (
        salted_entries.join(salted_vocab, ["pre_token", "salt"], "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count("own").alias("copies"),
            F.max("own.n_bytes").alias("n_bytes"),
            F.max("own.common_pieces").alias("common_pieces"),
            F.coalesce(F.sum(F.col("uses") * F.col("pieces")), F.lit(0)).alias(
                "rare_pieces"
            ),
        )
    )
    n_tokens = F.expr("common_pieces + rare_pieces div copies").alias("n_tokens")
    exploded_copies = F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    return totals.select("doc_id", "n_bytes", n_tokens, exploded_copies).drop("copy")
