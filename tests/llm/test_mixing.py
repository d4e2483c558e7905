"""Tests for source mixing against iteratively redistributed targets. All documents are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from mailwright.llm import jobs
from mailwright.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix_report,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    edge_case_rows,
    read_stored_rows,
    split_words,
)
from tests.support import make_df, explain_plan, rows_of


def reference_targets(
    sizes: dict, weights: dict, config: MixConfig = MixConfig()
) -> dict:
    targets = dict.fromkeys(sizes, Fraction(0))
    uncapped_sources = {source for source in sizes if weights.get(source)}
    remaining = Fraction(config.share) * sum(sizes.values())
    while remaining and uncapped_sources:
        per_weight = remaining / sum(weights[source] for source in uncapped_sources)
        remaining = 0
        for source in list(uncapped_sources):
            targets[source] += per_weight * weights[source]
            if (overflow := targets[source] - config.max_repeats * sizes[source]) >= 0:
                targets[source], remaining = (
                    targets[source] - overflow,
                    remaining + overflow,
                )
                uncapped_sources.remove(source)
    return {source: float(target) for source, target in targets.items()}


def make_token_counts_df(rows):
    return make_df("doc_id bigint, source string, tokens bigint", rows)


def make_weights_df(weights):
    return make_df("source string, weight double", weights)


def collect_targets(plan_df) -> dict:
    return dict(plan_df.select("source", "target").distinct().collect())


@pytest.mark.parametrize(
    "recipe",
    [MixConfig(), MixConfig(0.3, 1), MixConfig(2.9), MixConfig(7.0, 2), MixConfig(0.0)],
    ids=str,
)
def test_targets_match_reference(like_a_cluster, recipe):
    sizes = {None: 40, "empty": 0, **{f"s{n}": 3**n for n in range(12)}}
    weights = {source: 1 + n % 4 for n, source in enumerate(sizes)}
    docs = make_token_counts_df(
        (n, source, size) for n, (source, size) in enumerate(sizes.items())
    )
    plan_df = plan_mix(docs, make_weights_df(weights.items()), recipe, F.col("tokens"))
    assert collect_targets(plan_df) == pytest.approx(
        reference_targets(sizes, weights, recipe)
    )


def test_copy_counts_follow_sampling_rate_with_stochastic_rounding(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["mid"] * 5 + ["rare"]
    docs = make_token_counts_df(
        (n, rng.choice(sources), rng.randint(1, 400)) for n in range(20_000)
    )
    weights = make_weights_df([("hot", 1), ("mid", 2), ("rare", 3)])
    plan_df = plan_mix(docs, weights, size=F.col("tokens"))
    rows = plan_df.collect()
    assert all(
        row.copies - math.floor(row.rate) in (0, 1) and row.copies <= 3 for row in rows
    )
    report = {row.source: row for row in mix_report(plan_df).collect()}
    assert report["hot"].rate < 1 < report["mid"].rate < report["rare"].rate == 3
    for row in report.values():
        assert abs(row.taken - row.target) <= 4 * row.spread <= 0.06 * row.target

    mixed_df = mix_sources(docs.repartition(5), weights, size=F.col("tokens"))
    expected = Counter((row.doc_id, n + 1) for row in rows for n in range(row.copies))
    assert rows_of(mixed_df, "doc_id", "copy") == expected
    reseeded_df = mix_sources(docs, weights, MixConfig(seed=1), F.col("tokens"))
    assert rows_of(reseeded_df, "doc_id", "copy") != expected
    assert "hashpartitioning" not in explain_plan(reseeded_df)


def test_excludes_sources_without_a_valid_weight(spark):
    names = ["twice", "once", "zero", "negative", "nan", "null", "unlisted"]
    docs = make_token_counts_df(
        [*((n, name, 30) for n, name in enumerate(names)), (8, "once", None)]
    )
    weights = [
        *zip(names, [1, 1, 0, -1, math.nan, None], strict=False),
        ("twice", 1),
        ("none", 9),
    ]
    plan_df = plan_mix(
        docs, make_weights_df(weights), MixConfig(share=0.5), F.col("tokens")
    )
    assert collect_targets(plan_df) == dict.fromkeys(names, 0) | {
        "twice": 70,
        "once": 35,
    }


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a", "é", "～", "🙂", None]
    docs = make_token_counts_df(
        (n, source, 1) for n, source in enumerate(sorted_sources[::-1] * 2)
    )
    weights = dict(assign_round_robin_weights(docs, [1, 2, 3]).collect())
    assert [weights[source] for source in sorted_sources] == [1, 2, 3, 1, 2, 3, 1]


def test_edge_case_rows_keep_columns_and_get_full_word_counts(like_a_cluster):
    rows = [
        (i, text, [None, "a", "b"][n % 3])
        for n, (i, text) in enumerate(edge_case_rows())
    ]
    rows.append((13, "ab \n" * 1_000_000 + " " * 1_000_000, "a"))
    schema = "doc_id bigint, text string, source string"
    docs = with_conflicting_columns(make_df(schema, rows)).withColumns(
        {"plan": F.lit(1), "size": F.lit("large")}
    )
    weights = assign_round_robin_weights(docs, [1, 2])
    plan_df = plan_mix(docs, weights)
    assert plan_df.columns == [*docs.columns, "source_size", "target", "rate", "copies"]
    expected = Counter(
        (i, source, len(split_words(text)), 1) for i, text, source in rows
    )
    assert rows_of(plan_df, "doc_id", "source", "size", "plan") == expected
    assert mix_sources(docs, weights).count() == plan_df.agg(F.sum("copies")).first()[0]

    empty_df = make_df(schema, [])
    null_df = make_df(schema, [(1, None, None)])
    assert (
        mix_sources(empty_df, assign_round_robin_weights(empty_df, [1])).collect() == []
    )
    assert rows_of(
        plan_mix(null_df, assign_round_robin_weights(null_df, [1])), "target", "copies"
    ) == {(0, 0): 1}


def test_stored_corpus_mix_is_within_tolerance_of_targets(spark, small_dir):
    sizes = {
        doc_id: len(split_words(text)) for doc_id, text in read_stored_rows(small_dir)
    }
    source_by_doc = dict(read_stored_rows(small_dir, column="source"))
    totals = Counter()
    sum_squares = Counter()
    sampled_totals = Counter()
    for doc_id, size in sizes.items():
        totals[source_by_doc[doc_id]] += size
        sum_squares[source_by_doc[doc_id]] += size * size
    targets = reference_targets(
        totals, {source: 1 + n % 3 for n, source in enumerate(sorted(totals))}
    )

    rows = jobs.source_mix(spark, small_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(sizes.items())
    for row in rows:
        source = source_by_doc[row.doc_id]
        assert (row.source_size, row.target) == (
            totals[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.copies * row.size <= 3 * row.size
        sampled_totals[source] += row.taken
    assert all(
        abs(sampled_totals[s] - targets[s]) <= 2 * math.sqrt(sum_squares[s])
        for s in totals
    )
    assert sorted(jobs.source_mix(spark, small_dir).collect()) == sorted(rows)
