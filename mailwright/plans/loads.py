"""Jobs that ingest raw data, load valid rows and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.functions import bags
from mailwright.functions.members import attribute
from mailwright.reports import captures, scanners
from mailwright.reports.live_captures import (
    compute_daily_totals,
    create_live_captures_view,
)
from mailwright.rules import EmailRules
from mailwright.sources import intake
from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.deliveries import load_delivery
from mailwright.sources.erasure import erase_members
from mailwright.sources.pools import read_pools
from mailwright.sources.scratch import resolve_output_folder
from mailwright.sources.screened import QUARANTINED, ValidatedLog
from mailwright.sources.store import save
from mailwright.sources.tables import DataDir, Tables


def audience_pool_load(
    spark: SparkSession,
    data_dir: str,
    *,
    crlf: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the pool CSV files in ``data_dir`` into the audience table, and summarize each row.

    Each pool overwrites its campaign's stored rows, so reloading is idempotent. Rejected rows are
    written to ``pool_quarantine``. Use ``crlf`` for files with Windows line endings.
    """
    folder = resolve_output_folder(spark, output_dir)
    parsed_pools = read_pools(spark, data_dir, "\r\n" if crlf else "\n")
    save(parsed_pools.rejected, f"{folder}/pool_quarantine")
    audience_table = AudienceTable(spark, folder)
    audience_table.load(parsed_pools.accepted)
    return audience_table.read().select(
        "sales_campaign_id",
        "uid",
        "can_mail",
        "treatment",
        "last_engaged_ts",
        bags.key_count("attrs").alias("attr_count"),
        bags.key_count("suppressions").alias("reason_count"),
        bags.key_count("product_access").alias("access_count"),
        attribute("note").alias("note"),
        F.col("profile").isNotNull().alias("profiled"),
    )


def email_activity_intake(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Split the send log into valid and quarantined rows, and count outcomes per load date."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    raw_df = tables.read("email_activity", without=folder)
    stored_df = intake.store_activity(raw_df, tables.issues, folder)
    return stored_df.groupBy("load_date", "outcome").agg(
        F.count("*").alias("row_count")
    )


def scanner_click_filter(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    burst_clicks: int = 8,
    burst_seconds: int = 300,
    rules: EmailRules = EmailRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine click bursts from link scanners, and report the impact per email.

    Downstream jobs that use this output folder read only the accepted clicks.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    raw_df = tables.read("link_click", without=folder)
    is_scanner = F.col("is_scanner")
    classified_df = scanners.with_scanner_flag(raw_df, burst_clicks, burst_seconds)
    validation_df = classified_df.withColumn("is_accepted", ~is_scanner).drop(
        "is_scanner"
    )
    stored_df = ValidatedLog(spark, folder, "link_click").replace(raw_df, validation_df)
    flagged_df = stored_df.withColumn("is_scanner", F.col("status") == QUARANTINED)
    unfiltered_captures_df, filtered_captures_df = (
        captures.first_click_captures(
            tables.campaigns, tables.issues, tables.activity, clicks_df, rules
        )
        for clicks_df in (flagged_df, stored_df.filter(F.col("status") != QUARANTINED))
    )
    return scanners.summarize_scanner_impact(
        flagged_df, unfiltered_captures_df, filtered_captures_df, rules
    )


def delivery_load(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    delivery: str | None = None,
    rules: EmailRules = EmailRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Load a delivery's new log files, create the live capture view, and return daily totals.

    ``delivery`` defaults to the data folder. The target tables are
    ``delivered_email_activity``, ``delivered_link_click`` and ``delivered_opt_out_event``, and the
    view is ``live_captures``.
    """
    tables = Tables(spark, data_dir)
    load_delivery(
        spark, delivery or tables.root, resolve_output_folder(spark, output_dir)
    )
    create_live_captures_view(tables, rules)
    return compute_daily_totals(spark)


def member_erasure(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    requests: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rewrite the tables without the members who requested erasure, and return change counts.

    ``requests`` is the path to a Parquet table of their ``uid`` values, and defaults to
    ``erasure_request.parquet`` in the data folder. Each erasure requires its own output folder.
    """
    tables = Tables(spark, data_dir)
    requests_df = spark.read.parquet(
        requests or f"{tables.root}/erasure_request.parquet"
    )
    return erase_members(tables, requests_df, resolve_output_folder(spark, output_dir))
