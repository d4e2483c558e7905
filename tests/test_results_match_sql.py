"""Test that deterministic jobs match their reference SQL and use scalable query plans."""

from __future__ import annotations

import re
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from mailwright import catalog
from mailwright.defaults import FIRST_UNMERGED_LOAD
from mailwright.sources.csv_files import export_csv
from mailwright.sources.schemas import SCHEMAS
from mailwright.sources.tables import Tables
from mailwright.streaming.runner import TriggerConfig
from tests.support import (
    assert_matches_sql,
    explain_plan,
    read_rows,
    rows_of,
    session_settings,
    write_tables,
)

JOBS = catalog.discover_jobs()
STATEMENTS = catalog.result_sql()
CROSS_JOIN_PATTERN = "CartesianProduct|NestedLoopJoin"
PYTHON_UDF_PATTERN = "EvalPython|InPandas|InArrow"
GLOBAL_WINDOW_PATTERN = r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"
# Allowed exceptions: approx_audience_overlap cross joins per-campaign sketches, send_fatigue has
# only one row per distinct weekly send count, and contact_cap_replay makes sequential decisions.
EXPECTED_PLAN_PATTERNS = {
    "approx_audience_overlap": [CROSS_JOIN_PATTERN],
    "send_fatigue": [GLOBAL_WINDOW_PATTERN],
    "contact_cap_replay": [PYTHON_UDF_PATTERN],
}


def assert_stays_distributed(name: str, plans: list[str]) -> None:
    matched = [
        pattern
        for pattern in (CROSS_JOIN_PATTERN, PYTHON_UDF_PATTERN, GLOBAL_WINDOW_PATTERN)
        if re.search(pattern, "".join(plans))
    ]
    assert plans and matched == EXPECTED_PLAN_PATTERNS.get(name, [])


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_data(spark, small_dir, name):
    assert (
        assert_matches_sql(JOBS[name](spark, small_dir), small_dir, STATEMENTS[name])
        > 0
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_and_skewed_data(
    spark, odd_dir, like_a_cluster, foreign_settings, plans, name
):
    assert assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, STATEMENTS[name]) > 0
    assert_stays_distributed(name, plans)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - STATEMENTS.keys()))
def test_jobs_without_reference_sql_have_scalable_plans(
    spark, tiny_dir, tmp_path, plans, name
):
    if name == "audience_pool_load":
        export_csv(Tables(spark, tiny_dir).audiences, tiny_dir := f"{tmp_path}/files")
    options = {}
    if name == "member_erasure":
        options["requests"] = f"{tiny_dir}/opt_out_event.parquet"
    assert JOBS[name](spark, tiny_dir, **options).collect()
    assert_stays_distributed(name, plans)


@pytest.mark.parametrize(
    "writer",
    [
        "first_click_captures",
        "capture_incremental_merge",
        "stream_first_click_captures",
    ],
)
def test_reports_read_capture_table_from_any_writer(spark, odd_dir, tmp_path, writer):
    options = (
        {"pace": TriggerConfig(files_per_batch=2)}
        if writer.startswith("stream")
        else {}
    )
    JOBS[writer](spark, odd_dir, output_dir=str(tmp_path), **options)
    for name in ("capture_summary", "campaign_pacing"):
        result = JOBS[name](spark, odd_dir, published=f"{tmp_path}/captures")
        assert "email_activity" not in explain_plan(result)
        assert assert_matches_sql(result, odd_dir, STATEMENTS[name]) > 0


def test_dashboard_refresh_matches_sql_as_of_load_cutoff(spark, odd_dir, tmp_path):
    def is_loaded_before_cutoff(row: dict) -> bool:
        return (row.get("load_date") or date.min) < FIRST_UNMERGED_LOAD

    loaded_rows = {
        name: list(filter(is_loaded_before_cutoff, read_rows(odd_dir, name)))
        for name in SCHEMAS
    }
    pre_cutoff_dir = write_tables(tmp_path / "earlier", **loaded_rows)
    for cutoff, data_dir in ((FIRST_UNMERGED_LOAD, pre_cutoff_dir), (None, odd_dir)):
        options = {"loaded_before": cutoff, "output_dir": str(tmp_path)}
        totals = JOBS["dashboard_refresh"](spark, odd_dir, **options)
        row_counts = dict(totals.groupBy("report").sum("row_count").collect())
        assert len(row_counts) == 4
        for report, row_count in row_counts.items():
            assert (
                assert_matches_sql(spark.table(report), data_dir, STATEMENTS[report])
                == row_count
            )
    refreshes_df = JOBS["dashboard_refresh_run"](
        spark, odd_dir, output_dir=str(tmp_path)
    )
    first_refresh, second_refresh = (
        rows_of(refreshes_df.where(f"refresh = {n}").drop("refresh")) for n in (1, 2)
    )
    assert first_refresh != second_refresh == rows_of(totals)


def test_backfill_lookback_filter_is_pushed_down_to_both_log_scans(spark, small_dir):
    plan = explain_plan(JOBS["engagement_backfill"](spark, small_dir), "formatted")
    for ts_column in ("send_ts", "event_ts"):
        assert re.search(
            rf"PushedFilters: .*GreaterThanOrEqual\({ts_column},.*LessThan\({ts_column},",
            plan,
        )


def test_clean_send_log_layout_supports_data_skipping_by_date(
    spark, tiny_dir, tmp_path
):
    JOBS["email_activity_intake"](spark, tiny_dir, output_dir=str(tmp_path))
    clean_df = Tables(spark, [tiny_dir, str(tmp_path)]).activity
    assert len(clean_df.inputFiles()) > 12
    for file in clean_df.inputFiles():
        dates = pq.ParquetFile(urlparse(file).path).read()["send_date"].to_pylist()
        assert dates == sorted(dates) and dates[0].replace(day=1) == dates[-1].replace(
            day=1
        )
    assert "EqualTo(send_date" in explain_plan(
        clean_df.where("send_date = '2025-05-05'"), "formatted"
    )


def test_catalog_joins_do_not_shuffle_send_log(spark, small_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(JOBS["campaign_sends"](spark, small_dir))
    assert "Exchange" not in plan[: plan.index("FileScan parquet [uid")]


def test_audience_scan_pushes_down_campaign_filter_and_prunes_columns(spark, small_dir):
    plan = explain_plan(JOBS["offer_reach"](spark, small_dir), "formatted")
    assert re.search(r"PushedFilters: \[.*EqualTo\(sales_campaign_id,\d+\)", plan)
    assert (
        "ReadSchema: struct<sales_campaign_id:bigint,offer:string,iid:string>" in plan
    )


def test_campaign_date_filter_is_pushed_down_to_send_log_scan(spark, small_dir):
    plan = explain_plan(JOBS["issue_funnel"](spark, small_dir), "formatted")
    assert re.search(
        r"GreaterThanOrEqual\(send_date,.*LessThanOrEqual\(send_date,", plan
    )
