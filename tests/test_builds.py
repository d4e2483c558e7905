"""End-to-end tests for campaign builds: output rows, persisted state and crash recovery."""

from __future__ import annotations

import csv
from collections import Counter

import pytest

from mailwright.audience.builds import (
    Build,
    BuildError,
    build_and_store,
    end_phase,
    scored_campaign,
)
from mailwright.defaults import AS_OF
from mailwright.plans import builds, suppressions, treatments
from mailwright.rules import ScoredRules
from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.store import read_snapshot
from mailwright.sources.tables import Tables
from tests import plain_builds
from tests.support import (
    SimulatedCrash,
    at,
    collect_by_uid,
    member,
    read_rows,
    rows_of,
    stopping_at_commit,
    table,
    expected_sample,
    write_tables,
)


def assert_same_members(result_df, expected: dict[int, dict], columns=None) -> None:
    columns = columns or result_df.columns[1:]
    expected_values = {
        uid: tuple(row.get(name) for name in columns) for uid, row in expected.items()
    }
    assert collect_by_uid(result_df, *columns) == expected_values


def read_stored_audience(spark, output_dir) -> dict[tuple[int, int], dict]:
    rows = AudienceTable(spark, str(output_dir)).read().collect()
    rows_by_key = {
        (row.sales_campaign_id, row.uid): row.asDict(recursive=True) for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_tiered_build_matches_reference_and_persists_output(spark, small_dir, tmp_path):
    expected = plain_builds.reference_tiered_build(small_dir)
    result_df = builds.tiered_campaign_build(spark, small_dir, output_dir=str(tmp_path))
    assert_same_members(result_df, expected)

    campaign_id = Tables(spark, small_dir).campaign("SummitJun25").sales_campaign_id
    mutable_columns = ("can_mail", "treatment", "offer", "iid", "attrs", "suppressions")
    stored_rows = read_stored_audience(spark, tmp_path)
    source_rows = read_rows(small_dir, "campaign_audience")
    assert len(stored_rows) == len(source_rows)
    for before in source_rows:
        after = stored_rows[before["sales_campaign_id"], before["uid"]]
        changed_columns = {name for name in before if before[name] != after[name]}
        assert changed_columns <= set(
            mutable_columns if before["sales_campaign_id"] == campaign_id else ()
        )

    phase_counts = (
        AudienceTable(spark, str(tmp_path)).phase_counts(campaign_id).collect()
    )
    assert sum(row.members for row in phase_counts) == 4 * len(expected)
    final_counts = {
        (r.can_mail, r.treatment, r.offer): r.members
        for r in phase_counts
        if r.phase == "final"
    }
    assert final_counts == Counter(
        (r["can_mail"], r["treatment"], r["offer"]) for r in expected.values()
    )


def test_scored_build_matches_reference(spark, small_dir):
    expected = plain_builds.reference_scored_build(small_dir)
    assert {"low_mailed", "low_held", "top_scored"} < {
        row["treatment"] for row in expected.values()
    }
    assert_same_members(builds.scored_campaign_build(spark, small_dir), expected)


def test_builds_match_reference_on_edge_case_and_skewed_data(
    spark, odd_dir, like_a_cluster, foreign_settings
):
    assert_same_members(
        builds.tiered_campaign_build(spark, odd_dir),
        plain_builds.reference_tiered_build(odd_dir),
    )
    assert_same_members(
        builds.scored_campaign_build(spark, odd_dir),
        plain_builds.reference_scored_build(odd_dir),
    )


@pytest.mark.parametrize(
    "job", [builds.tiered_campaign_build, builds.campaign_release_run]
)
def test_unknown_campaign_returns_no_rows_and_writes_nothing(
    spark, tiny_dir, tmp_path, job
):
    assert (
        job(spark, tiny_dir, campaign="Unheard", output_dir=str(tmp_path)).count() == 0
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("retile", "sizes"),
    [(True, (40, 3, 33, 24)), (False, (40, 6, 54, 0))],
    ids=["retiled", "once"],
)
def test_scored_build_segment_sizes(spark, tmp_path, retile, sizes):
    uids = range(100)
    product_fields = {
        "product_type": "subscription",
        "brand": "home",
        "is_subscription": 1,
        "is_backend": 0,
    }
    data_dir = write_tables(
        tmp_path,
        sales_campaign=[{"sales_campaign_id": 1, "campaign": "N"}],
        campaign_audience=[member(uid) for uid in uids],
        member_account=[
            {"uid": uid, "scores": [{"run_ts": at("2025-06-01"), "value": uid}]}
            for uid in uids
        ],
        product_catalog=[{"product_id": 1, "product_code": "TIER1", **product_fields}],
        member_subscription=[
            {"uid": uid, "product_id": 1, "status": 1} for uid in uids
        ],
        mail_issue=[
            {"issue_id": n, "issue_name": f"BE-{n}-STEP-Nurture"} for n in (1, 2)
        ],
        email_activity=[{"uid": uid, "issue_id": n} for uid in uids for n in (1, 2)],
    )
    build = scored_campaign(
        Tables(spark, data_dir), "N", AS_OF, "IX", ScoredRules(retile=retile)
    )
    segment_counts = Counter(
        collect_by_uid(build.audience, "treatment", "can_mail").values()
    )
    segments = [("top_scored", 1), ("low_mailed", 1), ("low_held", 0), (None, 0)]
    assert tuple(segment_counts[segment] for segment in segments) == sizes


def test_scored_build_supports_cross_campaign_eligibility(spark, tmp_path):
    not_single = {"single_product": "0"}
    current_rows = [
        member(1, can_mail=0, nevermail=1),
        member(2),
        member(3, attrs=not_single),
    ]
    prior_rows = [
        member(1, sales_campaign_id=0),
        member(2, sales_campaign_id=0, attrs=not_single),
    ]
    campaign = {"sales_campaign_id": 1, "campaign": "N"}
    data_dir = write_tables(
        tmp_path, sales_campaign=[campaign], campaign_audience=current_rows + prior_rows
    )
    rules = ScoredRules(across_campaigns=True)
    build = scored_campaign(Tables(spark, data_dir), "N", AS_OF, "IX", rules)
    actual = collect_by_uid(build.audience, "iid", "suppressions")
    assert actual == {1: ("IX", {}), 2: (None, {"not_single": 1}), 3: ("IX", {})}


@pytest.mark.parametrize(
    ("uids", "treatment", "complaint"),
    [
        ([1], "t", "1 members lost"),
        ([1, 2, 2], "t", "doubled"),
        ([2, 2], "t", "1 members lost, 1 members added or doubled"),
        ([1, 2], None, "without a treatment"),
    ],
)
def test_invalid_build_raises_and_is_not_committed(
    spark, tmp_path, uids, treatment, complaint
):
    data_dir = write_tables(
        tmp_path, sales_campaign=[{"sales_campaign_id": 1, "campaign": "N"}]
    )
    input_df = table("campaign_audience", member(1), member(2))
    output_df = table(
        "campaign_audience", *(member(uid, treatment=treatment) for uid in uids)
    )
    build = Build(input_df, end_phase(output_df, "final"))
    with pytest.raises(BuildError, match=complaint):
        build_and_store(Tables(spark, data_dir), "N", lambda: build, str(tmp_path))
    assert AudienceTable(spark, str(tmp_path)).latest() is None


def test_build_evaluates_rules_once_and_collects_metrics_during_write(
    spark, tiny_dir, tmp_path, plans
):
    result_df = builds.tiered_campaign_build(spark, tiny_dir, output_dir=str(tmp_path))
    (final_rule_plan,) = (plan for plan in plans if "IX-SUMMIT" in plan)
    assert "Exchange" not in final_rule_plan[: final_rule_plan.index("CollectMetrics")]
    totals = AudienceTable(spark, str(tmp_path)).notes()["totals"]
    expected = (result_df.count(), result_df.filter("can_mail = 1").count(), 0)
    assert (totals["members"], totals["mailable"], totals["untreated"]) == expected


def test_corrections_are_cumulative_and_survive_failed_commit(
    spark, tiny_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    scores = rows_of(builds.latest_score_upsert(spark, tiny_dir, output_dir=output_dir))
    after_upsert = read_stored_audience(spark, output_dir)
    with stopping_at_commit(monkeypatch, "campaign_audience"), pytest.raises(
        SimulatedCrash
    ):
        builds.reset_treatments(spark, tiny_dir, output_dir=output_dir)
    assert read_stored_audience(spark, output_dir) == after_upsert

    builds.reset_treatments(spark, tiny_dir, output_dir=output_dir)
    after_reset = read_stored_audience(spark, output_dir)
    assert after_reset != after_upsert
    assert all(
        after_reset[key]["attrs"] == row["attrs"] for key, row in after_upsert.items()
    )
    assert (
        rows_of(builds.latest_score_upsert(spark, tiny_dir, output_dir=output_dir))
        == scores
    )
    assert read_stored_audience(spark, output_dir) == after_reset


def test_nothing_is_committed_if_copying_other_campaigns_fails(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def fail(*_):
        raise SimulatedCrash

    monkeypatch.setattr(AudienceTable, "_copy_others", fail)
    with pytest.raises(SimulatedCrash):
        builds.reset_treatments(spark, tiny_dir, output_dir=str(tmp_path))
    assert read_stored_audience(spark, tmp_path) == {}


def test_restarted_release_reuses_committed_stages(
    spark, tiny_dir, tmp_path, monkeypatch
):
    with stopping_at_commit(monkeypatch, "/keys/"), pytest.raises(SimulatedCrash):
        builds.campaign_release_run(spark, tiny_dir, output_dir=str(tmp_path))
    commit_markers = set(tmp_path.rglob("_COMMITTED"))
    result_df = builds.campaign_release_run(spark, tiny_dir, output_dir=str(tmp_path))
    (new_marker,) = set(tmp_path.rglob("_COMMITTED")) - commit_markers
    assert len(commit_markers) == 4 and "keys" in new_marker.parts

    expected = plain_builds.reference_tiered_build(tiny_dir)
    assert_same_members(
        result_df, expected, ["segment", "settled_offer", "can_mail", "offer", "arm"]
    )
    keys_by_uid = {}
    for csv_path in new_marker.parent.glob("*/*.csv"):
        for record in csv.DictReader(csv_path.read_text(encoding="utf-8").splitlines()):
            keys_by_uid.setdefault(int(record["uid"]), []).append(record["segment_key"])
    list_id_by_offer = {
        "offer_4": "1",
        "offer_3": "2",
        "offer_2": "3",
        "report_only": "4",
    }
    for row in result_df.collect():
        assert (row.segment_keys or "") == ",".join(
            sorted(keys_by_uid.get(row.uid, []))
        )
        if (
            row.can_mail == 1
            and row.external_id is not None
            and row.offer in list_id_by_offer
        ):
            assert list_id_by_offer[row.offer] in row.aids.split(",")
            if row.offer == "offer_3":
                assert row.segment_keys == (
                    "L3,L3Test" if row.arm == "test" else "L3,L3Ctrl"
                )


def test_release_restarted_after_correction_excludes_suppressed_members(
    spark, small_dir, tmp_path, monkeypatch
):
    options = {"campaign": "SummitJun25", "output_dir": str(tmp_path)}
    audience_table = AudienceTable(spark, str(tmp_path))
    campaign_id = Tables(spark, small_dir).campaign("SummitJun25").sales_campaign_id
    with stopping_at_commit(monkeypatch, "/keys/"), pytest.raises(SimulatedCrash):
        builds.campaign_release_run(spark, small_dir, **options)
    phase_counts = rows_of(audience_table.phase_counts(campaign_id))
    arms = collect_by_uid(audience_table.read_campaign(campaign_id), "attrs.arm")

    suppressions.suppress_crm_opt_outs(spark, small_dir, **options)
    suppressed_by_uid = collect_by_uid(
        audience_table.stopped_members(campaign_id), "stopped_by"
    )
    members = builds.campaign_release_run(spark, small_dir, **options).collect()
    mailable_external_ids = {row.external_id for row in members if row.can_mail == 1}
    suppressed_rows = [row for row in members if row.uid in suppressed_by_uid]
    assert len(suppressed_rows) > 20 and all(
        row.can_mail == 0 and row.segment_keys is None for row in suppressed_rows
    )
    assert all(
        row.aids is None or row.external_id in mailable_external_ids
        for row in suppressed_rows
    )
    assert {row.uid: row.arm for row in members} == arms
    assert rows_of(audience_table.phase_counts(campaign_id)) == phase_counts


def test_monthly_rerun_reports_corrected_audience(spark, tiny_dir, tmp_path):
    options = {"campaign": "NurtureJun25", "output_dir": str(tmp_path)}
    count_before = (
        builds.nurture_month_run(spark, tiny_dir, **options)
        .filter("can_mail = 1")
        .count()
    )
    suppressions.suppress_product_access(
        spark, tiny_dir, product_codes=("TIER1",), **options
    )
    count_after = (
        builds.nurture_month_run(spark, tiny_dir, **options)
        .filter("can_mail = 1")
        .count()
    )
    (counts_path,) = tmp_path.glob("campaigns/*/treatment_counts")
    report_rows = (
        read_snapshot(spark, str(counts_path)).filter("can_mail = 1").collect()
    )
    assert sum(row.members for row in report_rows) == count_after < count_before


class TestSingleDraws:
    @pytest.fixture(params=["small_dir", "odd_dir"])
    def data_dir(self, request):
        return request.getfixturevalue(request.param)

    def test_holdout(self, spark, data_dir):
        unengaged = plain_builds.find_unengaged_members(data_dir)
        sampled_uids = expected_sample(unengaged, 10, "SummitJun25/holdout")
        assignments = {True: ("unengaged_kept", 1), False: ("unengaged_held", 0)}
        result_df = treatments.unengaged_holdout(spark, data_dir)
        assert collect_by_uid(
            result_df, "pool_size", "kept_size", "treatment", "can_mail", "unengaged"
        ) == {
            uid: (
                len(unengaged),
                len(sampled_uids),
                *assignments[uid in sampled_uids],
                None if uid in sampled_uids else row["reason"],
            )
            for uid, row in unengaged.items()
        }

    def test_ab_and_balanced_splits(self, spark, data_dir):
        mailable = collect_by_uid(
            Tables(spark, data_dir).audience("SummitJun25").filter("can_mail = 1"),
            "iid",
        )
        test_arm_uids = expected_sample(mailable, 2, "SummitJun25/arms")
        split_df = treatments.ab_test_split(spark, data_dir)
        assert collect_by_uid(split_df, "arm", "pool_size", "test_size") == {
            uid: (
                "test" if uid in test_arm_uids else "control",
                len(mailable),
                len(mailable) // 2,
            )
            for uid in mailable
        }
        variants = collect_by_uid(
            treatments.balanced_split(spark, data_dir), "split_group"
        )
        sizes = Counter(variants.values())
        assert variants.keys() == mailable.keys()
        assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) <= 1

    def test_exploration_sample(self, spark, data_dir):
        tiles = collect_by_uid(
            treatments.score_deciles(spark, data_dir).filter("tile > 4"), "tile"
        )
        sampled_uids = expected_sample(tiles, 10, "NurtureJun25/exploration")
        assignments = {True: ("low_mailed", 1), False: ("low_held", 0)}
        result_df = treatments.score_exploration_sample(spark, data_dir)
        assert collect_by_uid(
            result_df, "tile", "pool_size", "mailed_size", "treatment", "can_mail"
        ) == {
            uid: (
                tile,
                len(tiles),
                len(sampled_uids),
                *assignments[uid in sampled_uids],
            )
            for uid, tile in tiles.items()
        }
