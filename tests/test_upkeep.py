"""Tests that batch exports, re-ingestion and opt-outs neither lose nor duplicate sync log rows."""

from __future__ import annotations

import pytest

from mailwright.delivery.upkeep import get_maintenance_report_table
from mailwright.plans import delivery
from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.sync_log import SyncLog
from mailwright.sources.tables import Tables
from tests.season import HARBOR, LAGOON, make_sync_change, of, write_season
from tests.support import (
    SimulatedCrash,
    at,
    to_multiset,
    collect_by_uid,
    on,
    rows_of,
    stopping_at_commit,
    table,
)


def processed(row: dict, day: str = "2025-06-20") -> dict:
    return {**row, "date_processed": at(day)}


def test_each_reingested_row_replaces_one_stored_duplicate(
    spark, tmp_path, like_a_cluster
):
    base_rows = [make_sync_change("a", 1, "2025-05-01")] * 2
    duplicate, null_account = (
        make_sync_change(account_id, 0, "2025-06-16", number=None)
        for account_id in ("a", None)
    )
    log = SyncLog(spark, str(tmp_path))
    log.append(table("sync_log", duplicate, duplicate, null_account))

    def ingest_and_read(*extract_rows: dict):
        log.take_in(table("sync_log", *base_rows, *extract_rows))
        return rows_of(spark.newSession().table("stored_sync_log"))

    def build_expected(*rows: dict):
        return rows_of(table("sync_log", *base_rows, *rows))

    assert ingest_and_read() == build_expected(duplicate, duplicate, null_account)
    assert ingest_and_read(processed(duplicate), null_account) == build_expected(
        processed(duplicate), duplicate, null_account
    )
    processed_rows = [processed(duplicate, "2025-06-21")] * 3 + [
        processed(null_account)
    ]
    assert (
        ingest_and_read(*processed_rows)
        == ingest_and_read(*processed_rows)
        == build_expected(*processed_rows)
    )
    assert ingest_and_read() == build_expected(*processed_rows)
    assert len(log.superseded()) == 4


def test_reingested_retired_batch_is_not_duplicated(spark, tmp_path):
    additions = [make_sync_change("a", 1, "2025-05-01")] * 2
    output_dir = str(tmp_path / "out")
    first_dir = write_season(tmp_path / "first", sync_log=additions)
    removals = [
        r.asDict()
        for r in delivery.sync_batch_retire(
            spark, first_dir, output_dir=output_dir
        ).collect()
    ]
    extract_rows = [*additions, *map(processed, removals)]
    second_dir = write_season(tmp_path / "second", sync_log=extract_rows)
    expected = rows_of(table("sync_log", *extract_rows))
    assert rows_of(Tables(spark, [second_dir, output_dir]).sync_log) == expected
    assert (
        delivery.sync_batch_retire(
            spark, [second_dir, output_dir], output_dir=output_dir
        ).count()
        == 2
    )
    assert rows_of(SyncLog(spark, output_dir).read()) == expected


def test_upkeep_applies_opt_outs_and_syncs_active_campaign(
    spark, tmp_path, monkeypatch
):
    audience_fields = {"treatment": "tier_2", "offer": "offer_3", "iid": "IX-HARBOR"}
    output_dir = tmp_path / "out"
    initial_log = [
        processed(make_sync_change(guid, 1, "2025-05-10", 7, "IX-HARBOR"))
        for guid in ("G1", "g2", "gone")
    ]
    opt_outs = [
        (1, "IX-HARBOR", None),
        (2, "IX-HARBOR", on("2025-05-26")),
        (3, "ix-harbor", None),
    ]
    tables = {
        "campaign_audience": [
            *(of(HARBOR, uid, **audience_fields) for uid in (1, 2, 3)),
            of(LAGOON, 1),
        ],
        "member_account": [
            {"uid": uid, "account_guid": f"G{uid}"} for uid in (1, 2, 3)
        ],
        "opt_out_event": [
            {"uid": uid, "iid": iid, "load_date": day} for uid, iid, day in opt_outs
        ],
    }

    def run_upkeep(data_dir: str, day: str, **options) -> dict:
        options |= {"as_of": at(day), "output_dir": str(output_dir)}
        result_df = delivery.campaign_upkeep(spark, data_dir, **options)
        return collect_by_uid(result_df, *result_df.columns[1:])

    first_dir = write_season(tmp_path / "first", sync_log=initial_log, **tables)
    assert (
        run_upkeep(first_dir, "2025-05-26", campaign="Typo") == {}
        and not output_dir.exists()
    )
    assert run_upkeep(first_dir, "2025-05-26") == {
        1: (0, None, None, 1, 1, 1),
        2: (1, "2", "L3", 1, 0, 0),
        3: (1, "2", "L3", 1, 0, 1),
    }

    sent_changes = [("g1", 0), ("gone", 0), ("g3", 1)]
    processed_rows = [
        processed(make_sync_change(*row, "2025-05-26", 8, "IX-HARBOR"))
        for row in sent_changes
    ]
    second_dir = write_season(
        tmp_path / "second", sync_log=initial_log + processed_rows, **tables
    )
    with stopping_at_commit(monkeypatch, "/keys/"), pytest.raises(SimulatedCrash):
        run_upkeep(second_dir, "2025-06-05")
    assert run_upkeep(second_dir, "2025-06-05") == {
        1: (0, None, None, 1, 1, 0),
        2: (0, None, None, 1, 1, 1),
        3: (1, "2", "L3", 1, 0, 0),
    }
    assert rows_of(SyncLog(spark, str(output_dir)).read(), "id") == {
        (7,): 3,
        (8,): 3,
        (9,): 1,
    }
    reports_df = (
        get_maintenance_report_table(spark, str(output_dir), HARBOR).read().drop("iid")
    )
    expected = [(at("2025-05-26"), 1, 1, 2, 3), (at("2025-06-05"), 1, 0, 1, 1)]
    assert rows_of(reports_df) == to_multiset(expected)
    member_df = AudienceTable(spark, str(output_dir)).read().filter("uid = 1")
    states = rows_of(
        member_df, "sales_campaign_id", "can_mail", "iid", "suppressions.opt_out"
    )
    assert states == to_multiset([(HARBOR, 0, "IX-HARBOR", 1), (LAGOON, 1, None, None)])
