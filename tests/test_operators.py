"""Test the distributed operators against simple reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from mailwright.operators import (
    attributes,
    draws,
    graph,
    joins,
    ranking,
    timeline,
    updates,
)
from tests.support import (
    at,
    to_multiset,
    collect_by_uid,
    make_df,
    sort_by_sampling_key,
    explain_plan,
    rows_of,
    session_settings,
    tile_numbers,
    expected_sample,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


class TestUpdates:
    def test_assignments_use_original_values_and_skip_null_conditions(self):
        df = make_df("uid int, a int, b int", [(1, 1, 2), (2, None, 5), (3, 0, 7)])
        swapped = updates.update_where(
            df, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")}
        )
        assert collect_by_uid(swapped, "a", "b") == {1: (2, 1), 2: (None, 5), 3: (0, 7)}

    def update(self, source, **options):
        target = make_df("uid int, label string", [(1, "old"), (2, "old"), (3, "keep")])
        assignments = {"label": F.col("source.label")}
        source = make_df("uid int, label string", source)
        return collect_by_uid(
            updates.update_from(target, source, ["uid"], assignments, **options),
            "label",
        )

    def test_duplicate_source_rows_update_once(self):
        source = [(1, "new"), (1, "new"), (3, "new"), (9, "new")]
        updated = self.update(source, condition=F.col("label") == "old")
        assert updated == {1: "new", 2: "old", 3: "keep"}

    def test_conflicting_source_rows_raise_without_tiebreaker(self):
        source = [(1, "b"), (1, "aa")]
        with pytest.raises(SparkRuntimeException, match="different rows"):
            self.update(source)
        assert self.update(source, prefer=F.length("label"))[1] == "aa"


class TestAttributes:
    @pytest.fixture
    def rows(self):
        attr_maps = [None, {}, {"k": "old", "other": None}]
        return make_df("uid int, attrs map<string,string>", enumerate(attr_maps))

    def test_upsert_overwrites_values_and_preserves_null_map(self, rows):
        updated = collect_by_uid(
            attributes.upsert_attrs(rows, {"k": 1, "skipped": None}), "attrs"
        )
        assert updated == {0: None, 1: {"k": "1"}, 2: {"k": "1", "other": None}}

    def test_default_fills_only_missing_attributes(self, rows):
        updated = collect_by_uid(
            attributes.set_default_attrs(rows, {"k": "new"}), "attrs.k"
        )
        assert updated == {0: None, 1: "new", 2: "old"}

    def test_insert_raises_on_existing_key(self, rows):
        updated = attributes.attr_insert(rows, {"k": "new"}, where=F.col("uid") < 2)
        assert collect_by_uid(updated, "attrs.k") == {0: None, 1: "new", 2: "old"}
        with pytest.raises(SparkRuntimeException, match="already set: k"):
            attributes.attr_insert(rows, {"k": "new"}).collect()

    def test_reset_also_replaces_null_map(self, rows):
        assert collect_by_uid(attributes.reset_attrs(rows), "attrs") == {
            0: {},
            1: {},
            2: {},
        }

    def test_unparseable_numbers_become_null(self):
        raw_values = [
            " 1 ",
            "1.5",
            "-2e3",
            "",
            "n/a",
            "NaN",
            "2d",
            "9" * 20,
            None,
            "3\n",
        ]
        rows = [
            (uid, {"whole": value, "real": value})
            for uid, value in enumerate(raw_values)
        ]
        df = make_df("uid int, attrs map<string,string>", rows)
        typed_df = attributes.extract_attrs(df, {"whole": "bigint", "real": "double"})
        parsed = {
            uid: pair
            for uid, pair in collect_by_uid(typed_df, "whole", "real").items()
            if any(pair)
        }
        assert parsed == {
            0: (1, 1.0),
            1: (None, 1.5),
            2: (None, -2000.0),
            7: (None, 1e20),
        }


class TestJoins:
    @pytest.fixture
    def rows(self):
        keys = [1] * 60 + [2] * 9 + [None] * 20 + list(range(3, 12))
        return make_df("key int, payload int", [(key, 0) for key in keys])

    @pytest.fixture
    def other(self):
        return make_df(
            "key int, name string",
            [(1, "a"), (1, "b"), (3, "c"), (99, "d"), (None, "e")],
        )

    @pytest.mark.parametrize(
        "how", ["inner", "left", "right", "left_semi", "left_anti"]
    )
    def test_salted_join_matches_unsalted_join(self, rows, other, how):
        salted = joins.skew_join(rows, other, ["key"], how)
        unsalted = rows.join(other, "key", how)
        assert salted.columns == unsalted.columns
        assert rows_of(salted) == rows_of(unsalted)

    def test_salting_spreads_duplicate_rows_across_partitions(self, rows, other):
        joined = joins.skew_join(rows, other, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert len({row.task for row in joined.collect() if row.key == 1}) > 1

    @pytest.mark.parametrize(
        ("limit", "salted"), [("1MB", False), ("64b", True), ("-1", True)]
    )
    def test_lookup_is_broadcast_only_within_size_threshold(
        self, spark, rows, other, limit, salted
    ):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
            joined = joins.lookup_join(rows, other, ["key"])
        assert ("_salt" in explain_plan(joined)) == salted
        assert ("SortMergeJoin" in explain_plan(joined)) == salted
        assert rows_of(joined) == rows_of(rows.join(other, "key"))


class TestRanking:
    @staticmethod
    def scores(count):
        rng = random.Random(count)
        return [(uid, rng.choice([0.5, 0.5, rng.random()])) for uid in range(count)]

    def test_ranks_are_consecutive_across_partitions_and_ties(self):
        scores = self.scores(500)
        ranked = ranking.with_rank(
            make_df("uid int, score double", scores), [F.desc("score"), "uid"]
        )
        ordered = sorted(scores, key=lambda row: (-row[1], row[0]))
        expected = {uid: (rank, 500) for rank, (uid, _) in enumerate(ordered, start=1)}
        assert collect_by_uid(ranked, "rank", "ranked") == expected

    def test_ranks_restart_in_each_group(self):
        df = make_df("uid int, run int", [(uid, int(uid >= 90)) for uid in range(100)])
        ranked = collect_by_uid(
            ranking.with_rank_per_group(df, ["run"], ["uid"]), "rank", "ranked"
        )
        assert ranked == {
            uid: (uid + 1, 90) if uid < 90 else (uid - 89, 10) for uid in range(100)
        }

    def test_ntile_puts_larger_buckets_first_for_any_row_count(self):
        cases = [
            (n, r, t)
            for n in range(45)
            for r, t in enumerate(tile_numbers(n, 10), start=1)
        ]
        df = make_df("ranked bigint, rank bigint, tile int", cases)
        tile = ranking.ntile_from_rank(F.col("rank"), F.col("ranked"), 10)
        assert rows_of(df.withColumn("tile", tile)) == to_multiset(cases)

    @pytest.mark.parametrize("count", [0, 7, 203])
    def test_ntile_expression_depends_only_on_current_row(self, count):
        scores = self.scores(count)
        df = make_df("uid int, score double", scores)
        (tile,) = ranking.build_ntile_expressions(
            df, [-F.col("score"), F.col("uid")], 10
        )
        ordered = [uid for uid, _ in sorted(scores, key=lambda row: (-row[1], row[0]))]
        expected = dict(zip(ordered, tile_numbers(count, 10), strict=True))
        assert collect_by_uid(df.withColumn("tile", tile), "tile") == expected


class TestDraws:
    @staticmethod
    def chosen(df, one_in, seed):
        sample = draws.draw(df, one_in, seed)
        return {row.uid for row in df.filter(sample.chosen).collect()}

    @pytest.mark.parametrize(
        ("count", "one_in"), [(0, 2), (9, 10), (23, 10), (5, 1), (300_001, 2)]
    )
    def test_selects_lowest_sampling_keys(self, spark, count, one_in):
        df = spark.range(count).toDF("uid")
        assert self.chosen(df, one_in, "seed") == expected_sample(
            range(count), one_in, "seed"
        )

    def test_samples_are_independent_of_uid_order_and_each_other(self, spark):
        df = spark.range(10_000).toDF("uid")
        first_sample = self.chosen(df, 2, "a/arms")
        second_sample = self.chosen(df, 2, "a/holdout")
        for subset in (second_sample, set(range(5_000)), set(range(0, 10_000, 2))):
            assert len(first_sample & subset) == pytest.approx(2_500, abs=100)

    def test_duplicate_uid_at_cutoff_raises(self):
        with pytest.raises(ValueError, match="more than once"):
            draws.draw(make_df("uid bigint", [(1,), (1,)]), 2, "seed")

    def test_split_assigns_members_round_robin(self, spark):
        groups = collect_by_uid(
            draws.balanced_split(spark.range(23).toDF("uid"), 10, "s"), "split_group"
        )
        assert groups == {
            uid: n % 10 for n, uid in enumerate(sort_by_sampling_key(range(23), "s"), 1)
        }
        assert {
            group for group, size in Counter(groups.values()).items() if size == 3
        } == {1, 2, 3}


class TestTimeline:
    @staticmethod
    def moments(count, seed):
        rng = random.Random(seed)
        return [
            (
                rng.choice([1, 1, 1, 2, 3]),
                at("2025-03-01") + timedelta(hours=3 * rng.randrange(200)),
            )
            for _ in range(count)
        ]

    @pytest.fixture
    def events(self):
        return [
            (*row, index % 4) for index, row in enumerate(self.moments(250, seed=1))
        ]

    @pytest.fixture
    def instants(self):
        return [*self.moments(120, seed=2), (9, at("2025-03-05"))]

    @staticmethod
    def frames(instants, events):
        schema = "uid int, ts timestamp_ntz"
        return make_df(schema, instants), make_df(f"{schema}, issue int", events)

    def test_nearest_events(self, instants, events):
        def get_expected_row(uid, ts):
            user_events = sorted(
                (event_ts, issue)
                for event_uid, event_ts, issue in events
                if event_uid == uid
            )
            previous_event = max(
                (e for e in user_events if e[0] <= ts), key=lambda e: e[0], default=None
            )
            return (
                uid,
                ts,
                previous_event,
                next((e for e in user_events if e[0] >= ts), None),
            )

        result = timeline.find_nearest_events(*self.frames(instants, events), ["uid"])
        assert rows_of(result) == to_multiset(
            get_expected_row(*instant) for instant in set(instants)
        )

    def test_spans_use_inclusive_lookback_bounds(
        self, instants, events, foreign_settings
    ):
        matches = {}
        for uid, ts in instants:
            for event_uid, event_ts, issue in events:
                if event_uid == uid and ts - timedelta(days=2) <= event_ts <= ts:
                    matches.setdefault((uid, issue, ts), []).append(event_ts)
        result = timeline.compute_event_spans(
            *self.frames(instants, events), ["uid"], "issue", 2
        )
        assert rows_of(result) == to_multiset(
            (*key, min(t), max(t)) for key, t in matches.items()
        )


class TestGraph:
    def test_connected_components_of_long_chain_star_and_cycle(self):
        chain = range(100)
        star = range(1_000, 1_040)
        cycle = range(2_000, 2_003)
        edges = [(n, n + 1) for n in chain[:-1]] + [(star[-1], n) for n in star]
        edges += [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_000, 2_001)]
        components = {}
        for row in graph.connected_components(
            make_df("node long, peer long", edges)
        ).collect():
            components.setdefault(row.component, []).append(row.node)
        assert sorted(map(sorted, components.values())) == [
            list(chain),
            list(star),
            list(cycle),
        ]

    def test_transitive_closure_handles_long_chains_and_cycles(self):
        edges = [(n, n + 1) for n in range(9)] + [
            (20, 21),
            (21, 20),
            (21, 22),
            (23, 23),
        ]
        expected = [(a, b) for a in range(10) for b in range(a + 1, 10)]
        expected += [(20, 21), (20, 22), (21, 20), (21, 22)]
        result = graph.transitive_closure(make_df("node long, peer long", edges))
        assert rows_of(result) == to_multiset(expected)
