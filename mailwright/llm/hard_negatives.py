"""Mine hard negatives: rows with a different label that score nearly as high as an anchor's positives.

Every anchor is scored against every row, one bounded block of anchors at a time. Each scored pair
is encoded as a key that sorts by anchor, descending score and id, and a single secondary-sort
shuffle orders the keys. An iterator then scans each anchor's pairs: a positive opens a score
window, and subsequent negatives fill the open windows. Only those windows are held in memory.

Each task emits only viable candidates: its local top-k positives and, once those determine the
windows, its local top-k negatives per window. This pruning is lossless and makes the shuffle size
depend on the number of anchors and tasks rather than rows. Vectors are never shuffled.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailwright.llm.pair_scores import MAX_SCORE, TopKTracker, Vectors
from mailwright.llm.tasks import Columns, map_batches
from mailwright.sources.scratch import new_scratch_folder, stage

ANCHOR_BLOCK_VALUES = 1 << 21

TRIPLE_SCHEMA = """
    anchor_id bigint, positive_id bigint, rank int, negative_id bigint,
    positive_score bigint, negative_score bigint
"""
_PAIR_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["anchor", "anchor_id", "score", "id"], pa.int64()),
        "is_negative": pa.bool_(),
    }
)
# Fields: anchor index within its block, anchor id, MAX_SCORE - score, is_negative, and the row id
# offset to be unsigned. Positives therefore sort before negatives when scores tie.
_SORT_KEY_STRUCT = struct.Struct(">IqQ?Q")
_ID_OFFSET = 1 << 63


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive, inclusive.
    Scores are integer inner products, with each component x quantized to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale have to be at least 1")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("a window has to lie between 0 and 100 percent")

    def window(self, score: int | np.ndarray) -> tuple:
        """Return the inclusive score bounds for negatives, given their positive's score."""
        return -(-self.min_percent * score // 100), self.max_percent * score // 100


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    block_values: int = ANCHOR_BLOCK_VALUES,
) -> DataFrame:
    """Build training triples from a table of ``vec_id``, ``embedding`` and integer ``label``.

    For each anchor, all other rows are ranked by descending score, then by id. Its positives are
    the top rows with the same label. Each positive is paired with the top rows in its score window
    that have a different label, with ``rank`` starting at 1; the result is exact. ``block_values``
    is the approximate number of values in a block of anchors and their windows. It bounds the
    broadcast size and never affects the result.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored.
    Shorter or empty vectors are zero-padded, and scores are capped at 2 ** 56. Duplicate rows and
    ids are kept, including as anchors, but rows with the same id are never paired. A positive with
    an empty window produces no rows, nor does an empty table. Other columns are dropped, though
    ``is_anchor`` may reference them.
    """
    spark = embeddings.sparkSession
    candidates = _select_valid_embeddings(embeddings)
    anchors = stage(_select_valid_embeddings(embeddings.filter(is_anchor)))
    num_anchors, max_dim = anchors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    values_per_anchor = (max_dim or 0) + mining.positives * mining.negatives
    num_blocks = math.ceil(num_anchors * values_per_anchor / block_values)

    # Assign blocks by hashing each anchor's position in the staged files, which is stable across task retries.
    folder = new_scratch_folder(spark)
    block_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(max(num_blocks, 1))
    )
    anchors = anchors.withColumn("block", block_id)
    anchors.hint("rebalance", "block").write.partitionBy("block").parquet(
        f"{folder}/anchors"
    )
    anchors = spark.read.schema(anchors.schema).parquet(f"{folder}/anchors")

    # Each task keeps its top-k state across files, so fewer tasks emit fewer pairs.
    candidates = candidates.coalesce(spark.sparkContext.defaultParallelism)
    output_paths = [f"{folder}/triples/{block}" for block in range(num_blocks)]
    for block, path in enumerate(output_paths):
        block_anchors = Vectors.of(
            anchors.filter(F.col("block") == block).toArrow(), mining.scale
        )
        _mine_block(block_anchors, candidates, mining, path)
    return spark.read.schema(TRIPLE_SCHEMA).parquet(*output_paths)


def _select_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    column_types = {"vec_id": "bigint", "label": "bigint", "embedding": "array<double>"}
    columns = (
        embeddings[name].cast(dtype).alias(name) for name, dtype in column_types.items()
    )
    return embeddings.select(*columns).dropna()


def _mine_block(
    anchors: Vectors, candidates: DataFrame, mining: MiningConfig, path: str
) -> None:
    spark = candidates.sparkSession
    broadcast = spark.sparkContext.broadcast

    max_scores = np.full((len(anchors), 1), MAX_SCORE)
    positive_broadcast = broadcast((anchors, -max_scores, max_scores))
    find_positives = partial(_top_k_pairs, positive_broadcast, mining.positives, True)
    positives = stage(map_batches(candidates, find_positives, _PAIR_SCHEMA))

    negative_broadcast = broadcast(
        (anchors, *_negative_score_windows(positives, len(anchors), mining))
    )
    find_negatives = partial(_top_k_pairs, negative_broadcast, mining.negatives, False)
    pairs = positives.union(map_batches(candidates, find_negatives, _PAIR_SCHEMA))

    sorted_pairs = pairs.rdd.map(_encode_sort_key).repartitionAndSortWithinPartitions(
        spark.sparkContext.defaultParallelism, _decode_anchor
    )
    triples = sorted_pairs.keys().mapPartitions(partial(_generate_triples, mining))
    spark.createDataFrame(triples, TRIPLE_SCHEMA).write.parquet(path)
    positive_broadcast.destroy()
    negative_broadcast.destroy()


def _top_k_pairs(
    block: Broadcast, size: int, same_label: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    anchors, lows, highs = block.value
    tracker = TopKTracker(anchors, lows, highs, size, same_label)
    for batch in batches:
        tracker.see(Vectors.of(batch, anchors.scale))
    anchor_indices, scores, ids = tracker.pairs()
    yield {
        "anchor": anchor_indices,
        "anchor_id": anchors.ids[anchor_indices],
        "score": scores,
        "id": ids,
        "is_negative": np.full(len(ids), not same_label),
    }


def _negative_score_windows(
    positives: DataFrame, num_anchors: int, mining: MiningConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score bounds for negatives per anchor and positive; unused windows are empty."""
    rank = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score")))
    ranked = positives.select("anchor", rank.alias("place"), "score")
    top_positives = ranked.filter(F.col("place") <= mining.positives).toArrow()
    anchor_index, rank, score = (column.to_numpy() for column in top_positives.columns)
    lows = np.full((num_anchors, mining.positives), MAX_SCORE + 1)
    highs = lows - 1
    lows[anchor_index, rank - 1], highs[anchor_index, rank - 1] = mining.window(score)
    return lows, highs


def _encode_sort_key(pair: tuple) -> tuple[bytes, None]:
    anchor_index, anchor_id, score, row_id, is_negative = pair
    return (
        _SORT_KEY_STRUCT.pack(
            anchor_index, anchor_id, MAX_SCORE - score, is_negative, row_id + _ID_OFFSET
        ),
        None,
    )


def _decode_anchor(key: bytes) -> int:
    return _SORT_KEY_STRUCT.unpack(key)[0]


@dataclass
class _OpenWindow:
    positive_id: int
    score: int
    low: int
    high: int
    found: int = 0


def _generate_triples(mining: MiningConfig, keys: Iterable[bytes]) -> Iterator[tuple]:
    """Yield triples from each anchor's sorted keys, holding only its positives' windows in memory."""
    for (_, anchor_id), pairs in groupby(
        map(_SORT_KEY_STRUCT.unpack, keys), lambda pair: pair[:2]
    ):
        windows: list[_OpenWindow] = []
        for *_, inverted_score, is_negative, unsigned_id in pairs:
            score = MAX_SCORE - inverted_score
            row_id = unsigned_id - _ID_OFFSET
            if not is_negative:
                if len(windows) < mining.positives:
                    windows.append(_OpenWindow(row_id, score, *mining.window(score)))
                continue
            for window in windows:
                if (
                    window.found < mining.negatives
                    and window.low <= score <= window.high
                ):
                    window.found += 1
                    yield anchor_id, window.positive_id, window.found, row_id, window.score, score
