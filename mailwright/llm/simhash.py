"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.llm.arrays import sizes_to_offsets, concat_ranges, run_sums
from mailwright.llm.byte_index import MAX_CELL_SIZE, find_near_duplicate_edges
from mailwright.llm.columns import id_column, text_hash, unique_column_name
from mailwright.llm.tasks import Columns, with_text_metrics
from mailwright.llm.texts import Texts
from mailwright.llm.xxh64 import xxh64_of_ranges
from mailwright.operators.graph import connected_components
from mailwright.operators.joins import lookup_join
from mailwright.sources.scratch import stage

_SEED = 42
_FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit ``fingerprint``, the bitwise strict majority of the shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint zero. Very
    long texts are hashed in one-megabyte chunks without truncation.
    """
    return with_text_metrics(
        docs, partial(_compute_fingerprints, shingle_words), _FINGERPRINT_SCHEMA
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Fingerprints are deduplicated first, so exact duplicates add no search cost.

    All blank texts share one group. Duplicate rows and ids are preserved, and each row is grouped
    by its own text. ``component_id`` is null only if every id in the group is null. Empty input
    gives empty output. Other columns are dropped.
    """
    fingerprints = _stage_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, max_distance, max_cell_size
    )
    grouped = lookup_join(
        fingerprints.drop("text_hash"), representatives, ["fingerprint"]
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Keep exactly one row with the minimum id per near-duplicate group, preserving all columns."""
    representatives = _find_group_representatives(
        _stage_fingerprints(docs, shingle_words), max_distance, max_cell_size
    )
    keys_to_keep = representatives.select(
        F.concat_ws(":", "keeper.doc_id", "keeper.text_hash").alias("kept")
    )
    # A plain join key column on both sides lets the join reuse the dropDuplicates shuffle.
    join_key = unique_column_name(docs, "document")
    keyed_docs = docs.withColumn(
        join_key, F.concat_ws(":", id_column(docs), text_hash(docs))
    )
    deduped = keyed_docs.dropDuplicates([join_key])
    return deduped.join(
        keys_to_keep, deduped[join_key] == keys_to_keep["kept"], "left_semi"
    ).drop(join_key)


def _stage_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    return stage(
        fingerprints.select(
            id_column(fingerprints), text_hash(fingerprints), "fingerprint"
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``keeper``, the minimum-id document in its group."""
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "text_hash"
    )
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, max_cell_size
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members = stage(distinct.join(components, "fingerprint"))
    min_per_component = members.groupBy("component").agg(F.min("first").alias("keeper"))
    representatives = lookup_join(
        members.drop("first"), min_per_component, ["component"]
    )
    return distinct.join(representatives, "fingerprint", "left").select(
        "fingerprint", F.coalesce("keeper", "first").alias("keeper")
    )


def _compute_fingerprints(shingle_words: int, texts: Texts) -> Columns:
    margins = texts.summed(
        partial(_compute_bit_vote_margins, shingle_words), overlap=shingle_words
    )
    return {"fingerprint": np.packbits(margins > 0, bitorder="little").view("<i8")}


def _compute_bit_vote_margins(shingle_words: int, texts: Texts) -> np.ndarray:
    """Count ones minus zeros at each bit position across each text's shingle hashes."""
    words = texts.words()
    tokens = words.texts()
    normalized = np.insert(tokens.data, tokens.offsets[1:], ord(" ")).tobytes().lower()
    word_starts = tokens.offsets + np.arange(len(tokens.offsets))

    shingle_counts = np.minimum(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1)
    )
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    ends = np.minimum(
        starts + shingle_words, np.repeat(words.offsets[1:], shingle_counts)
    )
    hashes = xxh64_of_ranges(
        normalized, word_starts[starts], word_starts[ends] - 1, _SEED
    )

    offsets = sizes_to_offsets(shingle_counts)
    votes = [run_sums((hashes.view(np.int64) >> bit) & 1, offsets) for bit in range(64)]
    return 2 * np.stack(votes, axis=1) - shingle_counts[:, None]
