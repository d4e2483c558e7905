"""Overlays that jobs write to an output folder instead of modifying the read-only source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.store import LogTable
from mailwright.sources.sync_log import SyncLog

MUTABLE_TABLES = ("campaign_audience", "member_account", "sync_log")


def campaign_folder(folder: str, campaign_id: int) -> str:
    """Return a campaign's path for lists, checks and reports, so campaigns can share ``folder``."""
    return f"{folder}/campaigns/{campaign_id}"


def score_runs_table(spark: SparkSession, folder: str) -> LogTable:
    """Return the table of click scores computed by jobs rather than supplied with the accounts."""
    schema = "uid bigint, run_ts timestamp_ntz, value double, model_id bigint"
    return LogTable(spark, f"{folder}/click_scores", schema)


def apply_changes(table: str, source: DataFrame, folder: str) -> DataFrame:
    """Overlay a source table with the rows that jobs have updated or inserted in ``folder``."""
    spark = source.sparkSession
    match table:
        case "campaign_audience":
            return AudienceTable(spark, folder).laid_over(source)
        case "member_account":
            runs = score_runs_table(spark, folder)
            return _with_score_runs(source, runs.read()) if runs.current() else source
        case "sync_log":
            return SyncLog(spark, folder).laid_over(source)
        case _:
            return source


def _with_score_runs(accounts: DataFrame, runs: DataFrame) -> DataFrame:
    # Each member has one entry per run, so the collected arrays stay as small as the upstream ones.
    new_scores = F.collect_list(F.struct("run_ts", "value", "model_id")).alias(
        "learned"
    )
    all_scores = F.concat(
        F.coalesce("scores", F.array()), F.coalesce("learned", F.array())
    )
    joined = accounts.join(runs.groupBy("uid").agg(new_scores), "uid", "left")
    return joined.withColumn("scores", all_scores).drop("learned")
