"""Tests for hard negative mining against a brute-force reference. All vectors are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailwright.llm import jobs
from mailwright.llm.hard_negatives import MiningConfig, mine_hard_negatives
from mailwright.llm.pair_scores import MAX_SCORE, TopKTracker, Vectors, inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df, rows_of, session_settings


def embeddings(rows):
    return make_df("vec_id bigint, embedding array<double>, label int", rows)


def reference_triples(
    rows, anchor_interval: int, config: MiningConfig = MiningConfig()
) -> Counter:
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = Counter()
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_interval == 0
    ):
        scored = sorted(
            (
                -sum(a * b for a, b in zip(anchor, vector, strict=False)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in valid_rows
            if vec_id != anchor_id
        )
        positives, negatives = (
            [(i, -s) for s, i, same_label in scored if same_label == k]
            for k in (True, False)
        )
        for positive_id, p in positives[: config.positives]:
            low, high = config.min_percent * p, config.max_percent * p
            hard_negatives = [(i, n) for i, n in negatives if low <= 100 * n <= high][
                : config.negatives
            ]
            for rank, (negative_id, n) in enumerate(hard_negatives, start=1):
                triples[anchor_id, positive_id, rank, negative_id, p, n] += 1
    return triples


def test_score_window_is_inclusive_and_ties_break_by_smaller_id(spark):
    scores = {1: 100, 2: 101, 3: 79, 4: 80, 6: 100, 7: 90}
    rows = [(0, [1.0], 0), (5, [100.0], 0), (8, [-4.0], 0), (9, [-4.0], 1)]
    rows += [(vec_id, [float(score)], 1) for vec_id, score in scores.items()]
    triples = mine_hard_negatives(
        embeddings(rows), F.col("vec_id") == 0, MiningConfig(scale=1)
    )
    assert rows_of(triples) == to_multiset(
        (0, 5, rank, vec_id, 100, scores[vec_id])
        for rank, vec_id in enumerate([1, 6, 7, 4], 1)
    )


@pytest.mark.parametrize(
    ("mining", "block_values"),
    [(MiningConfig(scale=4), 10**6), (MiningConfig(2, 3, 50, 95, scale=16), 250)],
    ids=["one block", "several blocks"],
)
def test_result_is_independent_of_block_and_task_splits(spark, mining, block_values):
    rng = random.Random(block_values)
    common_vector = [0.5, -0.25, 0.75, 0.5]
    rows = [
        (
            i,
            (
                common_vector
                if rng.random() < 0.33
                else [rng.uniform(-1, 1) for _ in common_vector]
            ),
            i % 3,
        )
        for i in rng.sample(range(-300, 300), 600)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        is_anchor = F.col("vec_id") % 10 == 0
        triples = rows_of(
            mine_hard_negatives(embeddings(rows), is_anchor, mining, block_values)
        )
    assert triples == reference_triples(rows, 10, mining) and len(triples) > 200


def test_top_k_output_stays_bounded_with_duplicate_vectors():
    def make_duplicate_vectors(ids: np.ndarray, label: int) -> Vectors:
        return Vectors(
            ids, np.full(len(ids), label), np.ones((len(ids), 2), np.int8), 1
        )

    bounds = np.full((300, 5), 2)
    tracker = TopKTracker(
        make_duplicate_vectors(-np.arange(1, 301), 0),
        bounds,
        bounds,
        3,
        same_label=False,
    )
    tracker.see(make_duplicate_vectors(np.arange(5_000)[::-1], 1))
    anchors, scores, ids = tracker.pairs()
    assert anchors.tolist() == sorted([*range(300)] * 3)
    assert set(scores) == {2} and ids.tolist() == [0, 1, 2] * 300


def test_large_scores_are_exact_until_clamped():
    left = np.array([[2**27 + 1, 1]])
    right = np.array([[2**27 + 1, 2], [-(2**50), 0]])
    assert inner_products(left, right).tolist() == [[(2**27 + 1) ** 2 + 2, -MAX_SCORE]]


def test_edge_case_rows(spark):
    rows = [(n, [1 - n / 100, n / 200], n % 2) for n in range(12)]
    rows += [
        rows[0],
        rows[3],
        (10, [0.9, 0.3], 1),
        (-(2**63), [0.9], 1),
        (2**63 - 1, [0.9], 1),
    ]
    rows += [
        (20, [], 0),
        (30, [0.0, 0.0], 1),
        (31, [0.9, 0.1, 7.0], 1),
        (41, [1e6, -1e6], 0),
    ]
    rows += [(None, [0.9, 0.0], 1), (50, None, 0), (60, [0.9, 0.0], None)]
    rows += [
        (70 + n, [0.9, x], 1)
        for n, x in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    df = with_conflicting_columns(embeddings(rows).withColumnRenamed("label", "id"))
    df = df.withColumns({"label": F.col("id"), "anchor": F.col("vec_id") % 10 == 0})
    expected = reference_triples(rows, 10)
    assert rows_of(mine_hard_negatives(df, F.col("anchor"))) == expected
    assert {triple[0] for triple in expected} == {0, 10, 20, 30}

    for subset in ([], rows[:1], rows[-4:]):
        assert mine_hard_negatives(embeddings(subset), F.lit(True)).collect() == []
    with pytest.raises(ValueError, match="percent"):
        MiningConfig(min_percent=90, max_percent=80)


def test_stored_embeddings_match_reference(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/embeddings.parquet").to_pylist()
    expected = reference_triples(
        [(r["vec_id"], r["embedding"], r["label"]) for r in rows], 100
    )
    assert (
        rows_of(jobs.hard_negative_triples(spark, small_dir)) == expected and expected
    )
