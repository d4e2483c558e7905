"""Tests for exact aggregates that avoid a full scan: bitmap unions and Parquet footer statistics."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailwright import catalog
from mailwright.operators import bitmaps
from mailwright.plans import audits
from mailwright.sources.footers import read_footer_time_range
from tests.season import SALE, WARM_UP, make_send, write_season
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    make_df,
    on,
    explain_plan,
    rows_of,
)


class TestBitmaps:
    def test_union_of_partial_bitmaps_gives_exact_distinct_counts(self, spark):
        rng = random.Random(3)
        boundary_uids = [
            None,
            0,
            1,
            -1,
            32_767,
            32_768,
            32_769,
            -32_768,
            2**63 - 1,
            -(2**63),
        ]
        uids = boundary_uids + [rng.randrange(-100_000, 100_000) for _ in range(500)]
        rows = [
            (rng.choice(["a", None]), n % 4, rng.choice(uids)) for n in range(3_000)
        ]
        predicates = {"everyone": F.lit(True), "positive": F.col("uid") > 0}
        loads_df = make_df("k string, load int, uid bigint", rows)
        bitmaps_df = bitmaps.build_member_bitmaps(loads_df, ["k", "load"], predicates)
        uids_by_key = {
            k: {uid for key, _, uid in rows if key == k} - {None} for k in ("a", None)
        }
        expected = [
            (k, len(ids), sum(uid > 0 for uid in ids)) for k, ids in uids_by_key.items()
        ]
        assert rows_of(
            bitmaps.sizes(bitmaps.union_bitmaps(bitmaps_df, ["k"]), ["k"])
        ) == to_multiset(expected)

    def test_funnel_stream_stores_bitmaps_instead_of_member_rows(self, spark, tmp_path):
        log = [
            make_send(uid, SALE, "2025-05-11", opened=uid % 2)
            for uid in range(1, 40_001)
        ]
        data_dir = write_season(tmp_path / "data", email_activity=log)
        funnel_df = catalog.discover_jobs()["stream_issue_funnel"](
            spark, data_dir, output_dir=str(tmp_path)
        )
        assert funnel_df.collect() == [(SALE, on("2025-05-11"), 40_000, 20_000, 0)]
        (file,) = (tmp_path / "issue_funnel" / "members").rglob("*.parquet")
        assert pq.read_metadata(file).num_rows == 2

    def test_reach_curve_counts_cumulative_distinct_members(self, spark, tmp_path):
        large_uid = 10**9
        uids_by_day = {
            "2025-05-02": [1, large_uid],
            "2025-05-03": [1, 2],
            "2025-05-04": [large_uid, None],
        }
        log = [
            make_send(uid, WARM_UP, day, opened=int(uid == 1))
            for day in uids_by_day
            for uid in uids_by_day[day]
        ]
        data_dir = write_season(tmp_path, email_activity=log)
        curve_df = catalog.discover_jobs()["campaign_reach_curve"](
            spark, data_dir
        ).orderBy("send_date")
        metrics_df = curve_df.select(
            "recipients", "recipients_so_far", "openers", "openers_so_far"
        )
        assert metrics_df.collect() == [(2, 2, 1, 1), (2, 3, 1, 1), (1, 3, 0, 1)]


class TestFooters:
    TIMES = [at("2025-03-09 02:30:00.000001"), None, at("2024-01-01")]

    def test_freshness_uses_aggregate_pushdown_for_flat_sources(self, spark, small_dir):
        freshness_df = audits.source_freshness(spark, small_dir)
        plan = explain_plan(freshness_df, "formatted")
        sql = catalog.result_sql()["source_freshness"]
        assert len(re.findall(r"PushedAggregation: \[COUNT.*MIN.*MAX", plan)) == 6
        assert assert_matches_sql(freshness_df, small_dir, sql) == 8

    def test_time_range_resolves_column_by_name(
        self, spark, tmp_path, foreign_settings
    ):
        data = pa.table({"other": [at("2001-01-01")] * 3, "time": self.TIMES})
        pq.write_table(data, tmp_path / "0.parquet", row_group_size=2)
        time_range_df = read_footer_time_range(spark, str(tmp_path), "time")
        assert time_range_df.collect() == [(2, self.TIMES[2], self.TIMES[0])]

    @pytest.mark.parametrize(
        ("columns", "options"),
        [
            ({"time": TIMES}, {"write_statistics": False}),
            ({"time": pa.array([at("2025-01-01")], pa.timestamp("ms"))}, {}),
            ({"time": pa.array([None], pa.timestamp("us"))}, {}),
            ({"uid": [7, 8, 9], "time": TIMES}, {}),
        ],
        ids=["no statistics", "milliseconds", "only nulls", "another order"],
    )
    def test_time_range_is_none_if_any_footer_is_unusable(
        self, spark, tmp_path, columns, options
    ):
        pq.write_table(pa.table({"time": self.TIMES}), tmp_path / "0.parquet")
        pq.write_table(pa.table(columns), tmp_path / "1.parquet", **options)
        assert read_footer_time_range(spark, str(tmp_path), "time") is None
