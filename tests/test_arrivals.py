"""Test that logs are ingested incrementally by file arrival, regardless of the dates they hold."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mailwright import catalog
from mailwright.plans import captures, loads
from mailwright.reports.capture_table import CaptureMerger
from mailwright.reports.live_captures import create_live_captures_view
from mailwright.rules import EmailRules
from mailwright.sources.deliveries import DELIVERED_LOGS, load_delivery
from mailwright.sources.tables import Tables
from tests.season import (
    CATALOGS,
    HARBOR,
    WARM_UP,
    make_click,
    of,
    make_send,
    write_season,
)
from tests.support import (
    SimulatedCrash,
    arrow_table,
    assert_matches_sql,
    to_multiset,
    collect_by_uid,
    on,
    rows_of,
    stopping_at_commit,
)

STATEMENTS = catalog.result_sql()
LOGS = ("email_activity", "link_click")


def add_files(data_dir: Path, file_name: str, **logs: list[dict]) -> None:
    for log, rows in logs.items():
        path = data_dir / f"{log}.parquet" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(log, rows), path)


def make_activity_logs(
    *events: tuple[int, str, str | None], issue: int = WARM_UP
) -> dict:
    """Build a send row and a click row for each ``(uid, event_date, load_date)`` tuple."""
    rows = [
        (uid, day, {"load_date": load_date and on(load_date)})
        for uid, day, load_date in events
    ]
    return {
        "email_activity": [
            make_send(uid, issue, day, clicked=1, **overrides)
            for uid, day, overrides in rows
        ],
        "link_click": [
            make_click(uid, issue, day, **overrides) for uid, day, overrides in rows
        ],
    }


@pytest.fixture
def growing(tmp_path) -> Path:
    """Create a data directory without the two log tables so tests can add them file by file."""
    audience = [of(HARBOR, uid, profile={"be_count": 1}) for uid in range(9)]
    static_dir = write_season(tmp_path / "static", campaign_audience=audience)
    ignore_logs = shutil.ignore_patterns(*(f"{log}.parquet" for log in LOGS))
    return shutil.copytree(static_dir, tmp_path / "data", ignore=ignore_logs)


class TestIncrementalCaptureRefresh:
    def test_late_arriving_files_are_processed_regardless_of_load_date(
        self, spark, growing, tmp_path
    ):
        def refresh() -> None:
            captures.dashboard_refresh(
                spark, str(growing), output_dir=f"{tmp_path}/out"
            )

        initial_logs = make_activity_logs(
            (1, "2025-05-05", "2052-05-05"), (2, "2025-05-05", "2025-05-06")
        )
        add_files(growing, "a.parquet", **initial_logs)
        refresh()
        back_dated = (2, "2025-05-02", "2019-01-01")
        undated = (3, "2025-05-03", None)
        late_logs = make_activity_logs(
            back_dated, undated, (4, "2025-05-04", "2025-06-01")
        )
        add_files(growing, "b [1] {2}.parquet", **late_logs)
        refresh()
        days_by_uid = collect_by_uid(
            spark.table("first_click_captures"), "days_since_lb_start"
        )
        assert days_by_uid == {1: 5, 2: 2, 3: 3, 4: 4}
        for report in (
            "first_click_captures",
            "capture_summary",
            "order_comparison_report",
        ):
            assert (
                assert_matches_sql(
                    spark.table(report), str(growing), STATEMENTS[report]
                )
                > 0
            )

    def test_scans_only_new_modified_and_partially_processed_files(
        self, spark, growing, tmp_path, plans
    ):
        def run_merge(cutoff_date: str | None = None) -> tuple[set, set]:
            merger = CaptureMerger(Tables(spark, str(growing)), f"{tmp_path}/out")
            plans.clear()
            merger.catch_up(cutoff_date and on(cutoff_date))
            scans = " ".join(re.findall("FileScan parquet.*", "\n".join(plans)))
            scanned_files = set(re.findall(r"link_click.parquet/(\w)\.parquet", scans))
            return scanned_files, set(collect_by_uid(merger.table.read(), "issue_id"))

        add_files(growing, "a.parquet", **make_activity_logs((1, "2025-05-05", None)))
        assert run_merge() == ({"a"}, {1})
        logs_spanning_cutoff = make_activity_logs(
            (2, "2025-05-05", "2025-05-18"), (3, "2025-05-05", "2025-05-19")
        )
        add_files(growing, "b.parquet", **logs_spanning_cutoff)
        assert run_merge("2025-05-19") == ({"b"}, {1, 2})
        assert run_merge("2025-05-19") == (set(), {1, 2})
        updated_logs = make_activity_logs(
            (1, "2025-05-05", None), (4, "2025-05-05", None)
        )
        add_files(growing, "a.parquet", **updated_logs)
        assert run_merge() == ({"a", "b"}, {1, 2, 3, 4})
        assert "GreaterThanOrEqual(load_date,2025-05-19)" in "".join(plans)
        assert run_merge() == (set(), {1, 2, 3, 4})

    def test_includes_clicks_that_arrive_before_their_mail_issue(
        self, spark, growing, tmp_path
    ):
        def merge_and_verify() -> int:
            merger = CaptureMerger(Tables(spark, str(growing)), f"{tmp_path}/out")
            merger.catch_up()
            sql = STATEMENTS["first_click_captures"]
            return assert_matches_sql(merger.table.read(), str(growing), sql)

        add_files(growing, "a.parquet", **make_activity_logs((1, "2025-05-05", None)))
        add_files(
            growing,
            "b.parquet",
            **make_activity_logs((2, "2025-05-05", None), issue=77),
        )
        assert merge_and_verify() == 1
        updated_issues = [{**CATALOGS["mail_issue"][0], "issue_id": 77}]
        pq.write_table(
            arrow_table("mail_issue", updated_issues), growing / "mail_issue.parquet"
        )
        assert merge_and_verify() == 1


class TestDeliveries:
    def test_files_load_exactly_once_and_live_view_stays_current(
        self, spark, tmp_path, monkeypatch, caplog
    ):
        source_dir = write_season(tmp_path / "data")
        output_dir = str(tmp_path / "out")
        first_dir = tmp_path / "first"
        second_dir = tmp_path / "second"
        other_session = spark.newSession()
        duplicate_logs = make_activity_logs(*[(1, "2025-05-05", "2052-01-01")] * 2)
        add_files(first_dir, "a.parquet", **duplicate_logs)
        totals_df = loads.delivery_load(
            spark, source_dir, delivery=str(first_dir), output_dir=output_dir
        )
        expected_log_totals = [(log, on("2052-01-01"), 2, 1) for log in LOGS]
        assert rows_of(totals_df) == to_multiset(
            [("captures", on("2025-05-05"), 1, 1), *expected_log_totals]
        )
        assert collect_by_uid(
            other_session.table("live_captures"), "days_since_lb_start"
        ) == {1: 5}

        add_files(second_dir, "again/a.parquet", **duplicate_logs)
        for file_name in ("b.parquet", "again/b.parquet"):
            add_files(
                second_dir,
                file_name,
                **make_activity_logs((1, "2025-05-02", None), (2, "2025-05-03", None)),
            )
        with stopping_at_commit(monkeypatch, "/link_click/"), pytest.raises(
            SimulatedCrash
        ):
            load_delivery(spark, str(second_dir), output_dir)
        assert [other_session.table(f"delivered_{log}").count() for log in LOGS] == [
            4,
            2,
        ]
        for _ in range(2):
            load_delivery(spark, str(second_dir), output_dir)
            assert [
                other_session.table(f"delivered_{log}").count()
                for log in DELIVERED_LOGS
            ] == [4, 4, 0]
        assert collect_by_uid(
            other_session.table("live_captures"), "days_since_lb_start"
        ) == {1: 2, 2: 3}

        create_live_captures_view(
            Tables(spark, source_dir), EmailRules(content_alias_prefix="it's")
        )
        assert other_session.table("live_captures").collect() == []
        add_files(first_dir, "a.parquet", link_click=[])
        load_delivery(spark, str(first_dir), output_dir)
        assert "another file of that name" in caplog.text

    def test_same_file_name_in_different_partitions_is_not_deduplicated(
        self, spark, tmp_path
    ):
        opt_outs = arrow_table("opt_out_event", [{"uid": 1}]).drop_columns("channel")
        for channel in ("footer", "support"):
            partition_dir = (
                tmp_path / "inbox" / "opt_out_event.parquet" / f"channel={channel}"
            )
            partition_dir.mkdir(parents=True)
            pq.write_table(opt_outs, partition_dir / "0.parquet")
            load_delivery(spark, f"{tmp_path}/inbox", f"{tmp_path}/out")
        loaded_df = spark.table("delivered_opt_out_event")
        assert rows_of(loaded_df, "uid", "channel") == to_multiset(
            [(1, "footer"), (1, "support")]
        )

    def test_loaded_tables_and_live_view_match_sources(self, spark, odd_dir):
        loads.delivery_load(spark, odd_dir)
        other_session = spark.newSession()
        for log in DELIVERED_LOGS:
            assert (
                assert_matches_sql(
                    other_session.table(f"delivered_{log}"), odd_dir, f"FROM {log}"
                )
                > 0
            )
        view_df = other_session.table("live_captures")
        sql = STATEMENTS["first_click_captures"]
        assert assert_matches_sql(view_df, odd_dir, sql) > 0
        assert view_df.dtypes == captures.first_click_captures(spark, odd_dir).dtypes
