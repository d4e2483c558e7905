"""Tests for stored tables, exports and loads: round trips, idempotency and crash recovery."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from mailwright.delivery import sync
from mailwright.plans import delivery, loads
from mailwright.sources import scratch
from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.csv_files import export_csv
from mailwright.sources.store import LogTable, SnapshotTable, read_snapshot
from mailwright.sources.sync_log import SyncLog
from tests.support import (
    SimulatedCrash,
    at,
    to_multiset,
    make_df,
    member,
    on,
    rows_of,
    stopping_at_commit,
    table,
    write_tables,
)

SCHEMA = "key bigint, amount bigint"
# Synthetic strings that exercise quoting, escaping and null handling in CSV and JSON.
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'say "hi"',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb\r",
    "\\",
    "\\N",
    "null",
    "東風 🙂",
]


def rows(*pairs):
    return make_df(SCHEMA, pairs)


class TestTables:
    def test_failed_replace_preserves_previous_snapshot(
        self, spark, tmp_path, monkeypatch
    ):
        snapshot_table = SnapshotTable(spark, str(tmp_path), SCHEMA)
        assert snapshot_table.read().count() == 0
        first_version = snapshot_table.replace(rows((1, 1)))
        with stopping_at_commit(monkeypatch, str(tmp_path)), pytest.raises(
            SimulatedCrash
        ):
            snapshot_table.replace(rows((2, 2)))
        assert rows_of(snapshot_table.read()) == to_multiset([(1, 1)])
        snapshot_table.replace(rows())
        assert snapshot_table.read().count() == 0
        assert snapshot_table.superseded() == [first_version.path]

    def test_log_append_resolves_columns_by_name_and_is_idempotent(
        self, spark, tmp_path
    ):
        log = LogTable(spark, str(tmp_path), SCHEMA)
        for step in ("a", "a", "b"):
            log.append(rows((1, 5)).select("amount", "key"), once=step)
        assert rows_of(log.read()) == to_multiset([(1, 5), (1, 5)])
        assert log.superseded() == []

    def test_partitions_are_overwritten_and_read_independently(self, spark, tmp_path):
        target = AudienceTable(spark, str(tmp_path))
        other_member = member(20, sales_campaign_id=-2)
        target.load(table("campaign_audience", member(10), member(11), other_member))
        target.load(target.read_campaign(1).filter("uid = 11"))
        assert rows_of(target.read(), "sales_campaign_id", "uid") == to_multiset(
            [(1, 11), (-2, 20)]
        )
        (file,) = target.read_campaign(-2).inputFiles()
        assert "sales_campaign_id=-2" in file
        assert target.read_campaign(3).count() == 0


class TestScratch:
    def test_stages_intermediate_results_in_checkpoint_dir(self, spark):
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        (file,) = scratch.stage(rows((1, 1))).inputFiles()
        assert f"{checkpoint_dir}/scratch-{spark.sparkContext.applicationId}/" in file
        assert scratch.resolve_output_folder(spark).startswith(checkpoint_dir)

    def test_configured_checkpoint_dir_overrides_existing_one(self):
        checkpoint_dirs = ["file:/tmp/earlier"]
        context = SimpleNamespace(
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        session = SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///all"}
        )
        assert (
            scratch.get_shared_folder(session)
            == scratch.get_shared_folder(session)
            == "hdfs:///all"
        )
        assert checkpoint_dirs == ["file:/tmp/earlier", "hdfs:///all"]

    def test_cluster_without_checkpoint_dir_raises(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


class TestDelivery:
    @staticmethod
    def tables(folder, members, **extra_tables):
        campaign = {"sales_campaign_id": 1, "campaign": "HarborMay25"}
        return write_tables(
            folder, sales_campaign=[campaign], campaign_audience=members, **extra_tables
        )

    def test_list_export_preserves_edge_case_ids_and_overwrites_on_rerun(
        self, spark, tmp_path
    ):
        accounts = [
            {"uid": uid, "account_guid": text}
            for uid, text in enumerate(EDGE_CASE_STRINGS)
        ]

        def run_export(offer):
            members = [member(account["uid"], offer=offer) for account in accounts]
            data_dir = self.tables(tmp_path / offer, members, member_account=accounts)
            return rows_of(
                delivery.audience_list_export(spark, data_dir, output_dir=str(tmp_path))
            )

        expected_ids = [text and text.lower() for text in EDGE_CASE_STRINGS]
        assert run_export("report_only") == to_multiset(
            ("owners", text, 4) for text in expected_ids
        )
        assert run_export("offer_2") == to_multiset(
            ("offers", text, 3) for text in expected_ids
        )
        (owners_file,) = max((tmp_path / "campaigns/1/lists").iterdir()).glob(
            "list_name=owners/*.csv"
        )
        assert owners_file.read_text() == "external_id,aid\n"

    def test_alternating_segment_key_is_assigned_to_every_other_uid(
        self, spark, tmp_path
    ):
        data_dir = self.tables(
            tmp_path, [member(uid, offer="offer_2") for uid in (40, 10, 50, 20, 30)]
        )
        segment_keys = rows_of(delivery.segment_key_export(spark, data_dir))
        assert segment_keys == to_multiset((uid, "L2", 1, None) for uid in (10, 30, 50))

    def test_latest_change_is_ranked_by_timestamp_then_id_then_removal(self, spark):
        early, late = at("2025-05-01"), at("2025-05-02")
        changes_by_account = {
            "by time": [(late, 1, 1), (early, 9, 0)],
            "by id": [(late, 1, 1), (late, None, 0)],
            "tied": [(late, 1, 1), (late, 1, 0)],
        }
        log = (
            {
                "iid": "IX",
                "account_id": account_id,
                "date_created": ts,
                "id": n,
                "add_or_remove": action,
            }
            for account_id, changes in changes_by_account.items()
            for ts, n, action in changes
        )
        membership_df = sync.get_current_membership(table("sync_log", *log)).select(
            "account_id", "is_member"
        )
        assert dict(membership_df.collect()) == {
            "by time": True,
            "by id": True,
            "tied": False,
        }

    def test_batch_retirement_is_atomic_and_idempotent(
        self, spark, tmp_path, monkeypatch
    ):
        timestamps = [
            "2025-05-01 23:59",
            "2025-05-01 23:59",
            "2025-05-02",
            "2025-05-02 09:00",
            "2025-05-02 09:00",
        ]
        log = [
            {"iid": "IX-NURTURE", "add_or_remove": 1, "date_created": at(ts)}
            for ts in timestamps
        ]
        data_dir = write_tables(
            tmp_path / "data", sync_log=[*log, {"id": 9, "iid": "other"}]
        )
        with stopping_at_commit(monkeypatch, "sync_log/00000001"), pytest.raises(
            SimulatedCrash
        ):
            delivery.sync_batch_retire(spark, data_dir, output_dir=str(tmp_path))
        for _ in range(2):
            removals_df = delivery.sync_batch_retire(
                spark, data_dir, output_dir=str(tmp_path)
            )
            assert rows_of(removals_df, "id", "add_or_remove") == to_multiset(
                [(10, 0)] * 3
            )
        assert SyncLog(spark, str(tmp_path)).read().count() == 9


class TestLoads:
    def test_pool_load_round_trips_csv_and_is_idempotent(
        self, spark, tmp_path, foreign_settings
    ):
        edge_case_members = [
            member(
                uid,
                treatment=text,
                attrs={"note": text, text or "k": "v"},
                profile={"percentile_group": text},
            )
            for uid, text in enumerate(EDGE_CASE_STRINGS)
        ]
        dst_gap_ts = at("2025-03-09 02:30:00.000001")
        sparse_member = member(
            1,
            sales_campaign_id=2,
            last_engaged_ts=dst_gap_ts,
            attrs=None,
            suppressions={"a": None},
        )
        pools_df = table("campaign_audience", *edge_case_members, sparse_member)
        export_csv(pools_df, f"{tmp_path}/files")
        for _ in range(2):
            loads.audience_pool_load(
                spark, f"{tmp_path}/files", output_dir=str(tmp_path)
            )
        loaded_df = AudienceTable(spark, str(tmp_path)).read()
        assert loaded_df.schema == pools_df.schema
        assert sorted(loaded_df.collect()) == sorted(pools_df.collect())
        assert read_snapshot(spark, f"{tmp_path}/pool_quarantine").count() == 0

    def test_invalid_pool_rows_are_quarantined(self, spark, tmp_path):
        columns = table("campaign_audience").columns
        # Synthetic rows, most deliberately corrupted, each with its expected quarantine reason.
        cases = [
            ({"uid": "1", "attrs": "{}"}, None),
            ({"uid": "1", "attrs": "{}"}, None),
            ({"uid": "2", "treatment": "a"}, "conflicting_key"),
            ({"uid": "2", "offer": "a"}, "conflicting_key"),
            ({}, "missing_key"),
            ({"uid": "3", "can_mail": "yes"}, "unreadable_row"),
            ({"uid": "4", "attrs": "{oops"}, "unreadable_json"),
            ({"uid": "5", "suppressions": '"{""a"":""x""}"'}, "unreadable_json"),
            ({"uid": "6", "product_access": '"{""a"":1,""a"":0}"'}, "unreadable_json"),
            ({"uid": "7", "profile": "[1]"}, "unreadable_json"),
            ({"uid": "8", "attrs": '"{""a"":""1""} junk"'}, "unreadable_json"),
            ({"uid": "9", "profile": " "}, "unreadable_json"),
            ({"uid": "10", "suppressions": '"{}{""opt_out"":1}"'}, "unreadable_json"),
            ({"uid": "11", "suppressions": '"{},0] junk"'}, "unreadable_json"),
            ({"uid": "12", "profile": "{}] junk"}, "unreadable_json"),
        ]
        lines = [columns] + [
            ["1", *(record.get(name, "") for name in columns[1:])]
            for record, _ in cases
        ]
        (tmp_path / "pool.csv").write_bytes(
            "".join(",".join(line) + "\r\n" for line in lines).encode()
        )
        loaded_df = loads.audience_pool_load(
            spark, f"{tmp_path}/pool.csv", crlf=True, output_dir=str(tmp_path)
        )
        assert rows_of(
            loaded_df, "uid", "attr_count", "reason_count", "profiled"
        ) == to_multiset([(1, 0, None, False)])
        quarantine_df = read_snapshot(spark, f"{tmp_path}/pool_quarantine")
        assert rows_of(quarantine_df, "problem") == to_multiset(
            (reason,) for _, reason in cases if reason
        )

    def test_intake_quarantines_duplicate_and_invalid_rows(
        self, spark, tmp_path, like_a_cluster
    ):
        send_times = {"send_date": on("2025-05-01"), "send_ts": at("2025-05-01 12:00")}
        valid_row = {"uid": 1, "issue_id": 1, "opened": 0, "clicked": 0, **send_times}
        log = [valid_row] * 11 + [{**valid_row, "clicked": 1}] * 2
        data_dir = write_tables(
            tmp_path / "data", email_activity=log, mail_issue=[{"issue_id": 1}]
        )
        for _ in range(2):
            loads.email_activity_intake(spark, data_dir, output_dir=str(tmp_path))
        assert rows_of(
            read_snapshot(spark, f"{tmp_path}/email_activity"), "status", "outcome"
        ) == {
            ("accepted", "accepted"): 1,
            ("quarantined", "repeat"): 10,
            ("quarantined", "bad_click"): 2,
        }
