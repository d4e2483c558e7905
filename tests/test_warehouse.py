"""Tests for catalog tables: cross-session visibility, partition pruning and bucketed joins."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mailwright.plans import builds, captures, suppressions
from mailwright.publication import publish_folder
from mailwright.session import with_settings
from mailwright.sources.audience_table import BUCKETS_SETTING, AudienceTable
from mailwright.sources.store import read_snapshot
from mailwright.sources.tables import Tables
from mailwright.sources.warehouse import CatalogLog, CatalogTable, sql_text
from tests.season import (
    HARBOR,
    LAGOON,
    MAY,
    WARM_UP,
    make_click,
    of,
    make_send,
    write_season,
)
from tests.support import (
    SimulatedCrash,
    to_multiset,
    collect_by_uid,
    make_df,
    explain_plan,
    rows_of,
    stopping_at_commit,
)

SCHEMA = "key bigint, amount bigint"


def rows(*pairs):
    return make_df(SCHEMA, pairs)


def make_parity_table(spark, base_dir) -> CatalogTable:
    return CatalogTable(
        spark, f"{base_dir}/it's a table", SCHEMA, (F.col("key") % 2).alias("parity")
    )


def find_file_scan(plan: str, table_name: str) -> str:
    return next(
        line for line in plan.splitlines() if "FileScan" in line and table_name in line
    )


@pytest.fixture
def blank_catalog(spark, tmp_path):
    """Yield a session with an empty database, simulating a new application without a metastore."""
    session = spark.newSession()
    session.sql(f"CREATE DATABASE blank LOCATION {sql_text(f'{tmp_path}/database')}")
    session.catalog.setCurrentDatabase("blank")
    yield session
    spark.sql("DROP DATABASE blank CASCADE")


class TestCatalogTables:
    def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
        self, spark, tmp_path
    ):
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("amount").alias("amount"))

        target = make_parity_table(spark, tmp_path)
        target.replace(rows((None, 14), (2, 12), (3, 13)))
        for step in ("a", "b", "b", "c"):
            version = target.merge(rows((None, 100), (9, 1)), sum_by_key, once=step)
        assert rows_of(target.read()) == to_multiset(
            [(None, 314), (2, 12), (3, 13), (9, 3)]
        )
        assert len(target.written(version)) == 2 and "parity=0" not in target.written(
            version
        )
        assert rows_of(target.read(like=rows((None, 0), (4, 0)))) == to_multiset(
            [(None, 314), (2, 12)]
        )
        with pytest.raises(ValueError, match="only a part"):
            read_snapshot(spark, target.root)
        target.replace(rows((7, 7)))
        assert target.read().collect() == [(7, 7)] and len(target.superseded()) == 9

    def test_other_session_sees_only_committed_writes(
        self, spark, tmp_path, monkeypatch
    ):
        target = make_parity_table(spark, tmp_path)
        other_session = spark.newSession()
        target.publish("amounts")
        assert other_session.table("amounts").collect() == []
        target.replace(rows((1, 1), (2, 2)))
        with stopping_at_commit(monkeypatch, "_COMMITTED"), pytest.raises(
            SimulatedCrash
        ):
            target.replace_partitions(rows((3, 3)))
        assert rows_of(other_session.table("amounts")) == to_multiset([(1, 1), (2, 2)])
        target.replace_partitions(rows((5, 5)))
        assert rows_of(other_session.table("amounts")) == to_multiset([(5, 5), (2, 2)])

    def test_recovers_from_crash_between_commit_and_catalog_registration(
        self, spark, tmp_path, monkeypatch
    ):
        make_parity_table(spark, tmp_path).replace(rows((1, 1), (2, 2), (None, 3)))
        with monkeypatch.context() as patch:
            patch.setattr(CatalogTable, "_register", lambda _: True)
            make_parity_table(spark, tmp_path).replace(rows((3, 3), (4, 4)))
            make_parity_table(spark, tmp_path).replace_partitions(rows((6, 6)))
        assert rows_of(make_parity_table(spark, tmp_path).read()) == to_multiset(
            [(3, 3), (6, 6)]
        )

    def test_log_retains_all_batches_and_returns_latest_row_per_key(
        self, spark, tmp_path
    ):
        log = CatalogLog(spark, str(tmp_path), SCHEMA, by=None)
        for batch_id in (*range(12), 11):
            log.append(
                rows((None, batch_id), (batch_id % 5, batch_id)), once=str(batch_id)
            )
        assert log.read().count() == 24
        latest_by_key = dict(log.newest_per_key(["key"]).collect())
        assert latest_by_key == {None: 11, 0: 10, 1: 11, 2: 7, 3: 8, 4: 9}

    @pytest.mark.parametrize("text", ["it's", "a\\b", "${spark.master}", "{x}", ""])
    def test_sql_string_literal_round_trips(self, spark, text):
        assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text


def test_captures_and_dashboards_persist_across_sessions(
    spark, tmp_path, blank_catalog
):
    def write_extract(name: str, uids: list[int]) -> str:
        return write_season(
            tmp_path / name,
            campaign_audience=[
                of(HARBOR, uid, profile={"be_count": 1}) for uid in (1, 2)
            ],
            email_activity=[
                make_send(uid, WARM_UP, "2025-05-04", clicked=1) for uid in uids
            ],
            link_click=[make_click(uid, WARM_UP, "2025-05-04") for uid in uids],
        )

    def get_captured_uids(session) -> list[set]:
        dfs = [
            session.table(n)
            for n in ("captures", "first_click_captures", "capture_summary")
        ]
        for name in ("capture_comparison_report", "order_comparison_report"):
            dfs.append(session.table(name).selectExpr("capture_uid AS uid").dropna())
        return [{row.uid for row in df.collect()} for df in dfs]

    other_session = spark.newSession()
    output_dir = str(tmp_path / "out")
    captures.first_click_captures(
        spark, write_extract("first", [1]), output_dir=output_dir
    )
    captures.dashboard_refresh(spark, str(tmp_path / "first"), output_dir=output_dir)
    assert get_captured_uids(other_session) == [{1}] * 5
    captures.dashboard_refresh(
        spark, write_extract("second", [1, 2]), output_dir=output_dir
    )
    assert get_captured_uids(other_session) == [{1, 2}] * 5

    assert not blank_catalog.catalog.listTables()
    assert "control_totals" in publish_folder(blank_catalog, output_dir)
    assert get_captured_uids(blank_catalog) == [{1, 2}] * 5
    captures.first_click_captures(spark, write_extract("third", [2]))
    assert collect_by_uid(other_session.table("captures"), "issue_id") == {2: WARM_UP}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> list[str]:
    base_dir = tmp_path_factory.mktemp("audiences")
    uids = range(30)
    data_dir = write_season(
        base_dir / "data",
        campaign_audience=[
            of(campaign_id, uid)
            for campaign_id in (LAGOON, HARBOR, MAY)
            for uid in uids
        ],
        member_account=[
            {"uid": uid, "opt_out_iids": ["IX"] * (uid < 7)} for uid in uids
        ],
    )
    with with_settings(spark, {BUCKETS_SETTING: 3}):
        builds.reset_treatments(spark, data_dir, output_dir=f"{base_dir}/out")
    return [data_dir, f"{base_dir}/out"]


class TestStoredAudiences:
    def test_campaign_filter_prunes_partitions(self, spark, folders):
        catalog_df = (
            spark.newSession()
            .table("stored_audience")
            .filter(f"sales_campaign_id = {MAY}")
        )
        for audience_df in (
            Tables(spark, folders).audience("NurtureMay25"),
            catalog_df,
        ):
            scan = find_file_scan(explain_plan(audience_df), "campaign_audience")
            assert re.search(
                rf"PartitionFilters: \[[^]]*\(sales_campaign_id#\d+L = {MAY}\)", scan
            )
            assert len(audience_df.inputFiles()) == 3 and audience_df.count() == 30

    def test_campaign_join_uses_dynamic_partition_pruning(self, spark, folders, plans):
        campaigns_df = Tables(spark, folders).campaigns.filter("email_name = 'Harbor'")
        joined_df = (
            spark.table("stored_audience")
            .join(campaigns_df, "sales_campaign_id")
            .select("uid")
        )
        assert len(joined_df.collect()) == 30
        scan = find_file_scan(explain_plan(joined_df), "campaign_audience")
        assert re.search(
            r"PartitionFilters: \[[^]]*dynamicpruning\w+\(sales_campaign_id", scan
        )

    def test_suppression_join_does_not_shuffle_bucketed_audience(
        self, spark, folders, plans
    ):
        data_dir, output_dir = folders
        with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            options = {
                "campaign": "NurtureMay25",
                "iid": "IX",
                "output_dir": output_dir,
            }
            updated_df = suppressions.suppress_opt_outs(spark, data_dir, **options)
        (plan,) = (plan for plan in plans if "SortMergeJoin" in plan)
        scan = find_file_scan(plan, "campaign_audience")
        assert "Bucketed: true" in scan and "Exchange" not in plan[: plan.index(scan)]
        assert collect_by_uid(updated_df, "can_mail") == {
            uid: int(uid >= 7) for uid in range(30)
        }
        assert len(updated_df.inputFiles()) == 3
        suppressed_df = AudienceTable(spark, output_dir).stopped_members(MAY)
        assert collect_by_uid(suppressed_df, "stopped_by") == dict.fromkeys(
            range(7), "opt_out"
        )
