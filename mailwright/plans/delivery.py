"""Jobs that export and sync audiences to the messaging platform.

Exports always use the audience state in their own output folder, so they cannot reintroduce a
member who was suppressed by a correction stored there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mailwright.defaults import (
    AS_OF,
    LAST_NURTURE,
    LAST_UPSELL,
    LAST_UPSELL_IID,
    NURTURE_IID,
)
from mailwright.delivery import lists, sync
from mailwright.delivery.upkeep import run_delivery_maintenance
from mailwright.labels import Offer, Treatment
from mailwright.rules import DeliveryRules
from mailwright.sources.scratch import resolve_output_folder
from mailwright.sources.tables import DataDir, Tables


def audience_list_export(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    rules: DeliveryRules = DeliveryRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Export a campaign's offer and owner lists as CSV, and read back the exported rows."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    campaign_id = tables.campaign(campaign).sales_campaign_id
    audience_df = tables.audience(campaign, folder)
    return lists.export_audience_lists(
        audience_df, tables.accounts, rules.lists, folder, campaign_id
    )


def segment_key_export(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    rules: DeliveryRules = DeliveryRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Export one CSV list per segment key of a campaign, and read back the exported rows."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    campaign_id = tables.campaign(campaign).sales_campaign_id
    audience_df = tables.audience(campaign, folder)
    return lists.export_segment_keys(
        audience_df, tables.accounts, rules.keys, folder, campaign_id
    )


def segment_members(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    offer: str = Offer.TIER_3,
    treatment: str = Treatment.TIER_2,
) -> DataFrame:
    """List the mailable members with the given offer and treatment."""
    return lists.segment_members(
        Tables(spark, data_dir).audience(campaign), offer, treatment
    )


def sync_batch_retire(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    iid: str = NURTURE_IID,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Append removals for an interaction's latest batch of adds to the stored sync log.

    The stored log combines the current source log with rows from earlier runs that are not yet in
    the source. The job is idempotent per interaction and as-of time: reruns return the same rows.
    """
    return sync.retire_batch(
        Tables(spark, data_dir), iid, as_of, resolve_output_folder(spark, output_dir)
    )


def sync_membership_diff(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_NURTURE,
    iid: str = NURTURE_IID,
) -> DataFrame:
    """Compute the adds and removes needed to sync the platform with an audience."""
    tables = Tables(spark, data_dir)
    return sync.membership_diff(
        tables.audience(campaign), tables.accounts, tables.sync_log, iid
    )


def campaign_upkeep(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    iid: str = LAST_UPSELL_IID,
    as_of: datetime = AS_OF,
    rules: DeliveryRules = DeliveryRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Apply new opt-outs to an active campaign, log the platform changes, and re-export its files.

    Use the same output folder for every run, with the latest extract as input.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return run_delivery_maintenance(tables, campaign, iid, as_of, folder, rules)
