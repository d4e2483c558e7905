"""Maintenance job that keeps an active campaign's audience, delivery files and sync log consistent."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.audience.corrections import apply_correction
from mailwright.audience.suppressions import suppress_opt_outs
from mailwright.delivery import lists, sync
from mailwright.functions.dates import timestamp_lit
from mailwright.operators.joins import skew_join
from mailwright.operators.updates import attach, mark
from mailwright.rules import DeliveryRules
from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.changes import campaign_folder
from mailwright.sources.schemas import ADD, REMOVE
from mailwright.sources.scratch import stage
from mailwright.sources.store import LogTable
from mailwright.sources.sync_log import SyncLog
from mailwright.sources.tables import Tables

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = """
    run_at timestamp_ntz, iid string, stopped bigint, adds bigint, removes bigint, pending bigint
"""


def get_maintenance_report_table(
    spark: SparkSession, folder: str, campaign_id: int
) -> LogTable:
    """Return the table of per-run counts: stopped members, batch adds/removes and total pending."""
    return LogTable(
        spark, f"{campaign_folder(folder, campaign_id)}/upkeep", _REPORT_SCHEMA
    )


def run_delivery_maintenance(
    tables: Tables,
    campaign: str,
    iid: str,
    as_of: datetime,
    folder: str,
    delivery: DeliveryRules = DeliveryRules(),
) -> DataFrame:
    """Apply received opt-outs, sync membership to the platform and re-export the delivery files.

    The sync batch and report are written once per as-of time. Everything else is recomputed from
    stored state, so reruns and restarts give the same result as an uninterrupted run. An unknown
    campaign is a no-op. Returns each member's exported state after the run, with their account's
    ``adds``, ``removes`` and ``pending`` row counts from the sync log.
    """
    campaign_id = tables.campaign(campaign).sales_campaign_id
    log = SyncLog(tables.spark, folder).empty()
    if campaign_id is not None:
        _suppress_opted_out(tables, campaign, iid, as_of, folder)
        log = _sync_membership(tables, campaign, iid, as_of, folder)
    audience = tables.audience(campaign, folder)
    accounts = tables.accounts
    members = lists.export_delivery_files(
        audience, accounts, delivery, folder, campaign_id
    )

    action = F.col("add_or_remove")
    conditions = {
        "adds": action == ADD,
        "removes": action == REMOVE,
        "pending": F.isnull("date_processed"),
    }
    account_counts = (
        log.filter(F.col("iid") == iid)
        .groupBy(F.lower("account_id").alias("external_id"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    member_counts = skew_join(
        lists.external_ids(accounts), account_counts, ["external_id"]
    )
    members_with_counts = attach(
        members, member_counts.drop("external_id"), zero=list(conditions)
    )
    return stage(
        members_with_counts.select(
            "uid", "can_mail", "aids", "segment_keys", *conditions
        )
    )


def _suppress_opted_out(
    tables: Tables, campaign: str, iid: str, as_of: datetime, folder: str
) -> None:
    is_loaded = F.isnull("load_date") | (F.col("load_date") < timestamp_lit(as_of))
    opt_outs = tables.opt_outs.filter((F.col("iid") == iid) & is_loaded)

    def apply_opt_outs(audience: DataFrame) -> DataFrame:
        return suppress_opt_outs(mark(audience, opt_outs, "opted_out"))

    apply_correction(
        tables, campaign, "opt_out", apply_opt_outs, folder, as_of, keep_iid=True
    )


def _sync_membership(
    tables: Tables, campaign: str, iid: str, as_of: datetime, folder: str
) -> DataFrame:
    """Append the membership diff to the sync log, write the run report and return the log."""
    spark = tables.spark
    campaign_id = tables.campaign(campaign).sales_campaign_id
    log = sync.refresh_sync_log(tables, folder)
    idempotency_key = f"upkeep of {campaign} in {iid} at {as_of}"
    log_df = log.read()
    changes = sync.membership_diff(
        tables.audience(campaign, folder), tables.accounts, log_df, iid
    )
    batch = log.rows_of(
        log.append(sync.build_sync_batch(changes, log_df, iid, as_of), idempotency_key)
    )

    stopped_members = AudienceTable(spark, folder).stopped_members(campaign_id)
    metric_dfs = {
        "stopped": stopped_members.filter(F.col("stopped_at") == timestamp_lit(as_of)),
        "adds": batch.filter(F.col("add_or_remove") == ADD),
        "removes": batch.filter(F.col("add_or_remove") == REMOVE),
        "pending": log_df.filter((F.col("iid") == iid) & F.isnull("date_processed")),
    }
    report = spark.range(1, numPartitions=1).select(
        timestamp_lit(as_of).alias("run_at"),
        F.lit(iid).alias("iid"),
        *(
            df.select(F.count("*")).scalar().alias(name)
            for name, df in metric_dfs.items()
        ),
    )
    report_table = get_maintenance_report_table(spark, folder, campaign_id)
    logger.info(
        "%s: %s",
        idempotency_key,
        report_table.rows_of(report_table.append(report, idempotency_key)).first(),
    )
    return log_df
