"""Integration tests for chained jobs, where each job reads the output of upstream jobs."""

from __future__ import annotations

from mailwright.plans import audits, builds, delivery, features, loads, models
from mailwright.sources.csv_files import export_csv
from mailwright.sources.tables import Tables
from tests.support import at, collect_by_uid, rows_of


def test_loaded_pool_is_built_audited_and_synced(spark, tiny_dir, tmp_path):
    inbox_dir, pool_dir, build_dir = (
        str(tmp_path / name) for name in ("inbox", "pools", "built")
    )
    pool_df = Tables(spark, tiny_dir).audience("NurtureJun25").filter("email_valid = 1")
    export_csv(pool_df, inbox_dir)
    loads.audience_pool_load(spark, inbox_dir, output_dir=pool_dir)
    audience_df = builds.scored_campaign_build(
        spark, [tiny_dir, pool_dir], output_dir=build_dir
    )
    assert rows_of(audience_df, "uid") == rows_of(pool_df, "uid")

    data_dirs = [tiny_dir, build_dir]
    waterfall = audits.suppression_waterfall(
        spark, data_dirs, campaign="NurtureJun25"
    ).collect()
    assert (
        sum(row.members for row in waterfall)
        == audience_df.filter("can_mail = 0").count()
    )
    assert any("not_single" in (row.reason or "") for row in waterfall)
    assert rows_of(audits.offer_reach(spark, data_dirs)) == rows_of(
        audits.offer_reach(spark, tiny_dir)
    )

    removed_count = delivery.sync_batch_retire(
        spark, tiny_dir, output_dir=build_dir
    ).count()
    source_count = Tables(spark, tiny_dir).sync_log.count()
    assert (
        removed_count > 0
        and Tables(spark, data_dirs).sync_log.count() == source_count + removed_count
    )


def test_monthly_run_rebuilds_from_newly_loaded_pool(spark, tiny_dir, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    builds.nurture_month_run(spark, tiny_dir, output_dir=output_dir)
    pool_df = Tables(spark, tiny_dir).audience("NurtureJun25").filter("uid % 2 = 0")
    export_csv(pool_df, inbox_dir)
    loads.audience_pool_load(spark, inbox_dir, output_dir=output_dir)
    rebuilt_df = builds.nurture_month_run(
        spark, [tiny_dir, output_dir], output_dir=output_dir
    )
    assert rows_of(rebuilt_df, "uid") == rows_of(pool_df, "uid")
    treatments = collect_by_uid(rebuilt_df.filter("can_mail = 1"), "treatment")
    assert treatments and None not in treatments.values()


def test_model_predictions_become_latest_scores(spark, tiny_dir, tmp_path):
    options = {"cutoff": at("2025-06-16"), "output_dir": str(tmp_path)}
    predictions_df = models.click_propensity_model(spark, tiny_dir, **options)
    latest_df = features.latest_scores(spark, [tiny_dir, str(tmp_path)])
    assert collect_by_uid(latest_df, "score") == collect_by_uid(predictions_df, "score")


def test_downstream_jobs_read_only_accepted_sends(spark, tiny_dir, tmp_path):
    counts = loads.email_activity_intake(
        spark, tiny_dir, output_dir=str(tmp_path)
    ).collect()
    activity_df = Tables(spark, [tiny_dir, str(tmp_path)]).activity
    accepted_count = sum(row.row_count for row in counts if row.outcome == "accepted")
    assert activity_df.count() == activity_df.distinct().count() == accepted_count
