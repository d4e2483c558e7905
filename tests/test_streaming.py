"""Tests that streaming jobs match batch results despite out-of-order data and restarts."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from mailwright import catalog
from mailwright.operators import joins
from mailwright.operators.joins import HotKeys
from mailwright.reports import attribution
from mailwright.sources.warehouse import CatalogTable
from mailwright.streaming.runner import TriggerConfig
from tests.season import (
    LAGOON_WARM_UP,
    WARM_UP,
    make_sync_change,
    make_click,
    make_send,
    write_season,
)
from tests.support import (
    SimulatedCrash,
    arrow_table,
    assert_matches_sql,
    at,
    stopping_at_commit,
    table,
)

STREAMED_TABLES = {
    "stream_member_visits": ["web_event"],
    "stream_sync_membership": ["sync_log"],
    "stream_live_sales": ["ledger_line"],
    "stream_first_click_captures": ["email_activity"],
    "stream_negative_feedback": ["link_click"],
    "stream_issue_funnel": ["email_activity"],
    "stream_click_to_payment": ["link_click", "ledger_line"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_batches_match_sql_after_crash(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    data_dir = tmp_path / "data"
    sql = catalog.result_sql()[name]

    def get_deferred_files(folder, files):
        return (
            set(files) - {"0.parquet"}
            if Path(folder).stem in STREAMED_TABLES[name]
            else set()
        )

    def run_job():
        options = {
            "pace": TriggerConfig(files_per_batch=1),
            "output_dir": str(tmp_path),
        }
        return catalog.discover_jobs()[name](spark, str(data_dir), **options)

    shutil.copytree(odd_dir, data_dir, ignore=get_deferred_files)
    assert_matches_sql(run_job(), str(data_dir), sql)

    shutil.copytree(odd_dir, data_dir, dirs_exist_ok=True)
    result_table = "/captures/" if name == "stream_first_click_captures" else "/table/"
    with stopping_at_commit(monkeypatch, result_table), pytest.raises(
        StreamingQueryException
    ):
        run_job()
    assert assert_matches_sql(run_job(), odd_dir, sql) > 0


@pytest.mark.parametrize(
    "name", ["stream_member_visits", "stream_live_sales", "stream_issue_funnel"]
)
def test_batch_committed_before_crash_is_applied_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job = catalog.discover_jobs()[name]
    original_commit = CatalogTable.commit

    def commit_then_crash(*args):
        original_commit(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CatalogTable, "commit", commit_then_crash)
        job(
            spark,
            odd_dir,
            pace=TriggerConfig(files_per_batch=2, every="1 second"),
            output_dir=str(tmp_path),
        )
    result_df = job(spark, odd_dir, output_dir=str(tmp_path))
    assert assert_matches_sql(result_df, odd_dir, catalog.result_sql()[name]) > 0


def test_stream_reads_partitioned_source(spark, tiny_dir, tmp_path):
    shutil.copy(f"{tiny_dir}/mail_issue.parquet", tmp_path)
    activity_df = spark.read.parquet(f"{tiny_dir}/email_activity.parquet")
    activity_df.write.partitionBy("opened").parquet(
        f"{tmp_path}/email_activity.parquet"
    )
    result_df = catalog.discover_jobs()["stream_issue_funnel"](spark, str(tmp_path))
    assert (
        assert_matches_sql(
            result_df, tiny_dir, catalog.result_sql()["stream_issue_funnel"]
        )
        > 0
    )


def _make_payment(order_item_id: int, timestamp: str) -> dict:
    keys = {"order_item_id": order_item_id, "deliver_to_uid": 1, "source_code": "S"}
    return {**keys, "transaction_name": "Payment", "order_date": at(timestamp)}


def _make_rows_for_day(day: str, issue_id: int) -> dict[str, list[dict]]:
    """Build one row per streaming source for a single day, campaign, interaction and order range."""
    return {
        "web_event": [{"uid": 1, "url": "/premium", "event_ts": at(day)}],
        "sync_log": [make_sync_change("a", 1, day, iid=f"IX-{issue_id}")],
        "email_activity": [make_send(1, issue_id, day, clicked=1)],
        "link_click": [make_click(1, issue_id, day, url="vote=down", source_code="S")],
        "ledger_line": [_make_payment(issue_id << 24, day)],
    }


@pytest.mark.parametrize(
    "name",
    [
        "stream_click_to_payment",
        "stream_first_click_captures",
        "stream_issue_funnel",
        "stream_negative_feedback",
    ],
)
def test_late_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, plans, name
):
    def process_batch(day: str, issue_id: int) -> tuple[set[str], set[str]]:
        """Add one file per source, run the job and return the partitions read and written."""
        for source in STREAMED_TABLES[name]:
            batch = arrow_table(source, _make_rows_for_day(day, issue_id)[source])
            pq.write_table(batch, data_dir / f"{source}.parquet" / f"{day}.parquet")
        existing_dirs = set(output_dir.rglob("rows-*/*=*"))
        plans.clear()
        catalog.discover_jobs()[name](spark, str(data_dir), output_dir=str(output_dir))
        scanned = {
            folder.name for folder in existing_dirs if str(folder) in "".join(plans)
        }
        return scanned, {
            folder.name
            for folder in set(output_dir.rglob("rows-*/*=*")) - existing_dirs
        }

    batches = [
        ("2025-04-08", LAGOON_WARM_UP),
        ("2025-05-14", WARM_UP),
        ("2025-04-07", LAGOON_WARM_UP),
    ]
    static_dir = write_season(
        tmp_path / "static",
        member_account=[{"uid": 1, "customer_id": 1}],
        link_click=[make_click(1, issue_id, day) for day, issue_id in batches],
    )
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    stream_dirs = [f"{source}.parquet" for source in STREAMED_TABLES[name]]
    shutil.copytree(static_dir, data_dir, ignore=lambda *_: stream_dirs)
    for folder in stream_dirs:
        (data_dir / folder).mkdir()

    (_, april), (_, may), (scanned, written) = (
        process_batch(*args) for args in batches
    )
    assert april and may and april.isdisjoint(may)
    assert written == april and scanned and scanned <= april


@pytest.mark.parametrize("name", ["stream_member_visits", "stream_sync_membership"])
def test_aggregates_are_compacted_only_after_half_have_changed(
    spark, tmp_path, plans, name
):
    (source,) = STREAMED_TABLES[name]
    (tmp_path / f"{source}.parquet").mkdir()

    def process_batch(num_members: int) -> tuple[int, bool]:
        """Run one batch; return the number of rows written and whether it read existing rows."""
        template_row = _make_rows_for_day("2025-05-14", WARM_UP)[source][0]
        key, key_type = ("uid", int) if "uid" in template_row else ("account_id", str)
        rows = [template_row | {key: key_type(n)} for n in range(num_members)]
        pq.write_table(
            arrow_table(source, rows),
            tmp_path / f"{source}.parquet" / f"{num_members}.parquet",
        )
        existing_files = set(tmp_path.glob("*/table/**/*.parquet"))
        plans.clear()
        assert (
            catalog.discover_jobs()[name](
                spark, str(tmp_path), output_dir=str(tmp_path)
            ).count()
            == 100
        )
        new_files = set(tmp_path.glob("*/table/**/*.parquet")) - existing_files
        has_file_scan = "FileScan" in "".join(plans)
        return sum(pq.read_metadata(file).num_rows for file in new_files), has_file_scan

    assert [process_batch(n) for n in (100, 30, 20)] == [
        (100, False),
        (30, False),
        (20, False),
    ]
    assert process_batch(1) == (101, True)


def test_negative_feedback_lookup_scans_one_account_bucket(
    spark, tmp_path, monkeypatch, plans
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    data_dir = write_season(
        tmp_path,
        member_account=[{"uid": n, "customer_id": n // 2} for n in range(200)],
        link_click=[make_click(7, WARM_UP, "2025-05-02", url="vote=down")],
    )
    feedback_df = catalog.discover_jobs()["stream_negative_feedback"](spark, data_dir)
    assert sorted(row.uid for row in feedback_df.collect()) == [14, 15]
    (lookup_plan,) = (plan for plan in plans if "Join [customer_id" in plan)
    assert "member_account" not in lookup_plan
    assert re.search(r"PartitionFilters: \[[^]]*\(part#\d+ = \d+\)\]", lookup_plan)


def test_skewed_payment_click_join_is_spread_across_tasks(like_a_cluster, monkeypatch):
    partition_counts, original_join = [], HotKeys.join

    def spy_on_join(self, rows, other, how="inner", spread_by=None):
        joined_df = original_join(self, rows, other, how, spread_by)
        partition_counts.append(
            joined_df.select(F.spark_partition_id()).distinct().count()
        )
        return joined_df

    monkeypatch.setattr(HotKeys, "join", spy_on_join)
    timestamps = [f"2025-05-02 10:{minute:02d}" for minute in range(30)] + [
        "2025-05-02 11:00"
    ] * 30
    ledger_df = table(
        "ledger_line",
        *(_make_payment(item_id, ts) for item_id, ts in enumerate(timestamps)),
    )
    clicks_df = table(
        "link_click",
        *(make_click(1, n, "2025-05-01", source_code="S") for n in range(5)),
    )
    matches_df = attribution.find_clicks_before_payments(
        attribution.get_payments_with_source_code(ledger_df),
        attribution.get_email_clicks(clicks_df, "source_code"),
    )
    assert matches_df.count() == 300
    assert partition_counts == [3, 3]
