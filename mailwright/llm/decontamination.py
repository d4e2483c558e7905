"""Detect exact, edited or paraphrased copies of benchmark items in training documents.

Texts are normalized to lowercase words without punctuation. Rare n-grams from the benchmark items
(seeds) are the join key between training passages and items. Each candidate pair is then scored
with Smith-Waterman alignment.

The search broadcasts two bounded-size tables: hashed word frequencies and a Bloom filter of seeds.
The filter drops passages without a seed before any shuffle, so the benchmark can be any size and
the corpus is scanned only twice. It also encodes the approximate length of each seed's items, so
passages include only as much context as those items need.

Seeds shared by many items are never dropped. Items with identical words are aligned once, but text
shared by many distinct items costs one alignment per item for each occurrence in the corpus.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.llm.alignment import MATCH, smith_waterman
from mailwright.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_to_buckets,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_sums,
)
from mailwright.llm.columns import id_column, select_keyed_texts, text_column, text_hash
from mailwright.llm.tasks import Columns, to_list_array, map_batches, iter_text_batches
from mailwright.llm.texts import Texts
from mailwright.operators.joins import lookup_join, lookup_join_stored
from mailwright.sources.scratch import stage

logger = logging.getLogger(__name__)

_WORD_BUCKET_BITS = 17
_MAX_WORDS_PER_BATCH = 1 << 18
_FILTER_BITS_PER_SEED = 256
_NUM_BLOOM_PROBES = 4
_SLOTS = 1 << 22

_WORD_LIST_TYPE = pa.list_(pa.int32())
_SEED_TYPE = pa.struct({"seed": pa.int64(), "at": pa.int64()})
_WORD_COUNT_SCHEMA = pa.schema({"bucket": pa.int32(), "uses": pa.int64()})
_BLOOM_FILTER_SCHEMA = pa.schema({"slot": pa.int32(), "bits": pa.int64()})
_ITEM_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "item_words": _WORD_LIST_TYPE,
        "seeds": pa.list_(_SEED_TYPE),
    }
)
_SOURCE_FIELDS = {
    "doc_id": pa.int64(),
    "text_hash": pa.int64(),
    "first_word": pa.int64(),
}
_PASSAGE_SCHEMA = pa.schema(
    {**_SOURCE_FIELDS, "words": _WORD_LIST_TYPE, "seeds": pa.list_(_SEED_TYPE)}
)
_ALIGNMENT_SCHEMA = pa.schema(
    {
        **_SOURCE_FIELDS,
        **dict.fromkeys(["end_word", "item", "item_size", "score"], pa.int64()),
    }
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for seed selection and match detection.

    At each word of an item, the seed is the shortest n-gram of two or more words whose probability
    under the corpus word frequencies is at most ``max_seed_chance``, falling back to the n-gram of
    length ``max_seed_words``.

    A match must score at least ``min_similarity`` times the item's perfect score. Measured in
    matched words, this threshold is capped at ``enough_words`` and floored at ``min_words``. An
    item shorter than ``min_words`` must match in full, and is searched for only if its probability
    is at most ``max_short_item_chance``.

    ``filter_bits`` affects only performance. It caps the Bloom filter size (256 bits per seed).
    """

    max_seed_chance: float = 1e-7
    max_seed_words: int = 4
    max_short_item_chance: float = 1e-12
    min_similarity: float = 0.5
    min_words: int = 6
    enough_words: int = 25
    filter_bits: int = 1 << 29


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    Each row has the best alignment's ``score`` (2 per matched word, -1 per substitution, insertion
    or deletion), its ratio to a perfect score as ``similarity``, and the matched span of the
    document from ``first_word`` up to ``end_word``. Ties go to the earliest alignment.

    Null or empty texts on either side produce no matches, nor do empty tables. Very long texts are
    searched in full, using eight bytes per word. Duplicate rows are reported once; distinct texts
    with the same id, or a null id, are reported separately. Other columns are dropped.
    """
    return _find_matches(docs, benchmark, rules).drop("text_hash")


def find_unsearchable_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the ``item_id`` of each item too short and common to indicate contamination."""
    return (
        _build_seeded_items(docs, benchmark, rules)
        .filter(F.size("seeds") == 0)
        .select("item_id")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop rows whose own text matches a benchmark item, preserving all columns.

    Match keys are hashed into four million slots, and the occupied slots are broadcast. Rows in any
    other slot are clean, so only the few rows in occupied slots are shuffled for the exact check.
    """
    matches = stage(
        _find_matches(docs, benchmark, rules).select("doc_id", "text_hash").distinct()
    )
    doc_key = F.struct(id_column(docs), text_hash(docs))
    match_key = F.struct(matches["doc_id"], matches["text_hash"])

    def hash_to_slot(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(_SLOTS))

    slots = F.broadcast(
        matches.select(hash_to_slot(match_key).alias("slot")).distinct()
    )
    same_slot = hash_to_slot(doc_key) == slots["slot"]
    clean_docs, candidates = (
        docs.join(slots, same_slot, how) for how in ("left_anti", "left_semi")
    )
    return clean_docs.union(candidates.join(matches, doc_key == match_key, "left_anti"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    broadcast = docs.sparkSession.sparkContext.broadcast
    seeded_items = _build_seeded_items(docs, benchmark, rules)
    if num_unsearchable := seeded_items.filter(F.size("seeds") == 0).count():
        logger.warning(
            "%s benchmark items are too short to be searched for", num_unsearchable
        )
    # Deduplicate items with identical words; their ids are joined back after alignment.
    items = stage(seeded_items.drop("item_id").dropDuplicates(["item"]))
    seeds = stage(_explode_seeds(items))

    max_item_sizes = seeds.groupBy("size_class").agg(F.max("item_size")).collect()
    context_sizes = {
        size_class: 2 * size for size_class, size in sorted(max_item_sizes)
    }
    extract = partial(
        _extract_candidate_passages,
        broadcast(_build_bloom_filter(seeds, rules)),
        rules,
        context_sizes,
    )
    passages = map_batches(select_keyed_texts(docs), extract, _PASSAGE_SCHEMA)
    passages = stage(passages.withColumn("passage", F.monotonically_increasing_id()))

    pairs = lookup_join_stored(
        _seeded_stretches(passages, seeds), items.drop("seeds"), ["item"]
    )
    size = F.col("item_size")
    similarity_words = F.least(size * rules.min_similarity, F.lit(rules.enough_words))
    required_words = F.greatest(similarity_words, F.least(size, F.lit(rules.min_words)))
    aligned = stage(
        map_batches(pairs, _align_passages, _ALIGNMENT_SCHEMA).filter(
            F.col("score") >= MATCH * required_words
        )
    )
    alignment = F.struct(
        (-F.col("score")).alias("cost"), "first_word", "end_word", "item_size"
    )
    return (
        lookup_join(
            aligned, seeded_items.select("item", "item_id").distinct(), ["item"]
        )
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.min(alignment).alias("best"))
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            (-F.col("best.cost")).alias("score"),
            (-F.col("best.cost") / (MATCH * F.col("best.item_size"))).alias(
                "similarity"
            ),
            "best.first_word",
            "best.end_word",
        )
    )


def _build_seeded_items(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    word_probs = docs.sparkSession.sparkContext.broadcast(
        _estimate_word_probabilities(docs)
    )
    item_texts = benchmark.select(
        F.col("item_id").cast("bigint"), text_column(benchmark)
    )
    items = map_batches(
        item_texts, partial(_extract_item_seeds, word_probs, rules), _ITEM_SCHEMA
    )
    return stage(items.withColumn("item", F.xxhash64("item_words")))


def _hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    hashes, offsets = [], 0
    for words in map(Texts.plain_words, texts.in_slices()):
        hashes.append(words.hashes())
        offsets = offsets + words.offsets
    return np.concatenate(hashes), offsets


def _estimate_word_probabilities(docs: DataFrame) -> np.ndarray:
    """Return the smoothed relative frequency of each word hash bucket in the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(1 << _WORD_BUCKET_BITS, np.int64)
        for _, texts in iter_text_batches(batches):
            buckets = hash_to_buckets(_hash_words(texts)[0], _WORD_BUCKET_BITS)
            counts += np.bincount(buckets, minlength=len(counts))
        yield {"bucket": np.flatnonzero(counts), "uses": counts[counts > 0]}

    partial_counts = map_batches(
        docs.select(text_column(docs)), count_words, _WORD_COUNT_SCHEMA
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.ones(1 << _WORD_BUCKET_BITS)
    counts[totals["bucket"].to_numpy()] += totals["uses"].to_numpy()
    return counts / counts.sum()


def _iter_ngram_hashes(
    words: np.ndarray, max_ngram_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size from 2 to ``max_ngram_size``, with the hash at every start position."""
    hashes = words
    for size in range(2, max_ngram_size + 1):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + words[size - 1 :]
        yield size, hashes


def _extract_item_seeds(
    chances: Broadcast, rules: ContaminationRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows, texts in iter_text_batches(batches):
        words = texts.plain_words()
        hashes = words.hashes()
        positions = concat_ranges(np.zeros(len(texts), np.int64), words.counts)
        remaining_words = np.repeat(words.counts, words.counts) - positions
        ngram_probs = word_probs = chances.value[
            hash_to_buckets(hashes, _WORD_BUCKET_BITS)
        ]
        seeds = np.zeros_like(hashes)
        is_seeded = np.zeros(len(hashes), bool)
        for size, ngrams in _iter_ngram_hashes(hashes, rules.max_seed_words):
            ngram_probs = ngram_probs[:-1] * word_probs[size - 1 :]
            is_longest = size == rules.max_seed_words
            candidates = np.flatnonzero(
                (ngram_probs <= rules.max_seed_chance) | is_longest
            )
            selected = candidates[
                ~is_seeded[candidates] & (remaining_words[candidates] >= size)
            ]
            seeds[selected], is_seeded[selected] = ngrams[selected], True
        item_probs = np.exp(run_sums(np.log(word_probs), words.offsets, np.float64))
        is_searchable = (words.counts >= rules.min_words) | (
            item_probs <= rules.max_short_item_chance
        )
        indices = np.flatnonzero(is_seeded & is_searchable.repeat(words.counts))
        yield {
            "item_id": rows["item_id"],
            "item_words": to_list_array(hashes.astype(np.int32), words.offsets),
            "seeds": _build_seed_lists(
                seeds[indices],
                positions[indices],
                np.searchsorted(indices, words.offsets),
            ),
        }


def _build_seed_lists(
    seeds: np.ndarray, at: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        pa.StructArray.from_arrays([seeds.view(np.int64), at], type=_SEED_TYPE), offsets
    )


def _explode_seeds(items: DataFrame) -> DataFrame:
    """Return one row per ``seed`` and ``item``, with the seed's first and last position in the item."""
    return (
        items.select("item", F.size("item_words").alias("item_size"), F.inline("seeds"))
        .groupBy("seed", "item", "item_size")
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        .withColumn("size_class", F.ceil(F.log2("item_size")))
    )


def _size_class_keys(ngrams: np.ndarray, size_class: np.ndarray | int) -> np.ndarray:
    """Combine n-gram hashes with an item size class to form Bloom filter keys."""
    return mix64(ngrams ^ np.uint64(size_class))


def _bloom_probe(
    ngrams: np.ndarray, number: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot indices and bit masks for one probe of a Bloom filter with ``size`` 64-bit slots."""
    hashes = mix64(ngrams + np.uint64(number)) if number else ngrams
    position = hash_to_buckets(hashes, size.bit_length() + 5)
    return position >> 6, 1 << (position & 63)


def _build_bloom_filter(seeds: DataFrame, rules: ContaminationRules) -> np.ndarray:
    target_bits = min(_FILTER_BITS_PER_SEED * (seeds.count() + 1), rules.filter_bits)
    num_slots = 1 << ((target_bits - 1) // 64).bit_length()

    def compute_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ngrams = batch["seed"].to_numpy().view(np.uint64)
            keys = np.append(
                ngrams, _size_class_keys(ngrams, batch["size_class"].to_numpy())
            )
            for probe_index in range(_NUM_BLOOM_PROBES):
                slot, bits = _bloom_probe(keys, probe_index, num_slots)
                yield {"slot": slot, "bits": bits}

    probes = map_batches(
        seeds.select("seed", "size_class"), compute_bit_masks, _BLOOM_FILTER_SCHEMA
    )
    slot_masks = probes.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    slots = np.zeros(num_slots, np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return slots


def _query_bloom_filter(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    indices = np.arange(len(keys))
    for probe_index in range(_NUM_BLOOM_PROBES):
        slot, bits = _bloom_probe(keys, probe_index, len(slots))
        hits = np.flatnonzero(slots.take(slot) & bits)
        indices, keys = indices[hits], keys[hits]
    return indices


def _find_candidate_seeds(
    slots: np.ndarray, words: np.ndarray, max_ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the positions and hashes of n-grams that pass the Bloom filter, sorted by position."""
    candidates = []
    for start in range(0, len(words) + 1, _MAX_WORDS_PER_BATCH):
        for _, ngrams in _iter_ngram_hashes(
            words[start : start + _MAX_WORDS_PER_BATCH + max_ngram_size], max_ngram_size
        ):
            positions = _query_bloom_filter(slots, ngrams[:_MAX_WORDS_PER_BATCH])
            candidates.append((start + positions, ngrams[positions]))
    positions, seeds = map(np.concatenate, zip(*candidates, strict=True))
    order = np.argsort(positions, kind="stable")
    return positions[order], seeds[order]


def _extract_candidate_passages(
    bloom: Broadcast,
    rules: ContaminationRules,
    reaches: dict[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Extract the passages around candidate seeds, merging any that overlap.

    ``reaches`` maps each item size class to the number of context words on either side of a seed.
    """
    for rows, texts in iter_text_batches(batches):
        hashes, offsets = _hash_words(texts)
        positions, seeds = _find_candidate_seeds(
            bloom.value, hashes, rules.max_seed_words
        )
        radius = np.zeros(len(positions), np.int64)
        for size_class, context_size in reaches.items():
            radius[
                _query_bloom_filter(bloom.value, _size_class_keys(seeds, size_class))
            ] = context_size
        if not radius.any():
            continue
        positions, seeds, radius = (
            values[radius > 0] for values in (positions, seeds, radius)
        )

        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        lows = np.minimum.accumulate(
            np.maximum(positions - radius, offsets[doc_indices])[::-1]
        )[::-1]
        highs = np.maximum.accumulate(
            np.minimum(positions + radius, offsets[doc_indices + 1])
        )
        seed_offsets = np.flatnonzero(np.r_[True, lows[1:] >= highs[:-1], True])
        doc_indices = doc_indices[seed_offsets[:-1]]
        starts = lows[seed_offsets[:-1]]
        ends = highs[seed_offsets[1:] - 1]
        passage_words = hashes[concat_ranges(starts, ends - starts)].astype(np.int32)
        yield {
            "doc_id": rows["doc_id"].take(doc_indices),
            "text_hash": rows["text_hash"].take(doc_indices),
            "first_word": starts - offsets[doc_indices],
            "words": to_list_array(passage_words, sizes_to_offsets(ends - starts)),
            "seeds": _build_seed_lists(
                seeds,
                positions - np.repeat(starts, np.diff(seed_offsets)),
                seed_offsets,
            ),
        }


def _seeded_stretches(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join on seed and slice the candidate ``words`` per ``item``, padded by its length for insertions."""
    size = F.col("item_size")
    min_start = F.col("at") - F.col("last_at")
    max_start = F.col("at") - F.col("first_at")
    spans = (
        lookup_join_stored(
            passages.select("passage", F.inline("seeds")), seeds, ["seed"]
        )
        .groupBy("passage", "item", F.floor(min_start / size))
        .agg(
            F.greatest(F.min(min_start - size), F.lit(0)).cast("int").alias("low"),
            F.max(max_start + 2 * size).cast("int").alias("high"),
        )
    )
    return spans.join(passages, "passage").select(
        "doc_id",
        "text_hash",
        "item",
        (F.col("first_word") + F.col("low")).alias("first_word"),
        F.slice("words", F.col("low") + 1, F.col("high") - F.col("low")).alias("words"),
    )


def _align_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for pairs in batches:
        score, start, end = smith_waterman(pairs["item_words"], pairs["words"])
        word_offsets = pairs["first_word"].to_numpy()
        yield {
            **{name: pairs[name] for name in ("doc_id", "text_hash", "item")},
            "item_size": pairs["item_words"].value_lengths(),
            "score": score,
            "first_word": word_offsets + start,
            "end_word": word_offsets + end,
        }
