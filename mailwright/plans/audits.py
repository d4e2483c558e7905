"""Jobs that audit audiences and sources before and after a build."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.audience import audits, engagement
from mailwright.audience.release import store_release_checks
from mailwright.defaults import (
    AS_OF,
    LAST_NURTURE,
    LAST_UPSELL,
    NEXT_NURTURE,
    NURTURE_SERIES,
    PREVIOUS_UPSELL,
    TREND_START,
)
from mailwright.functions.members import (
    attribute,
    is_mailable,
    is_ready_to_mail,
    get_suppression,
)
from mailwright.labels import Treatment
from mailwright.operators.attributes import extract_attrs
from mailwright.reports import campaigns
from mailwright.rules import POOL_REASONS
from mailwright.sources.footers import read_footer_time_range
from mailwright.sources.scratch import resolve_output_folder
from mailwright.sources.tables import DataDir, Tables

_ACCOUNT_TIMESTAMP_COLUMNS = {"crm": "emails.crm_updated_at", "scores": "scores.run_ts"}
_TABLE_TIMESTAMP_COLUMNS = {
    "email_activity": "send_ts",
    "link_click": "click_ts",
    "web_event": "event_ts",
    "member_subscription": "date_modified",
    "ledger_line": "order_date",
    "sync_log": "date_created",
}


def audience_release_checks(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Count release check violations per campaign and write out the failing rows."""
    tables = Tables(spark, data_dir)
    return store_release_checks(
        tables.audiences, tables.accounts, resolve_output_folder(spark, output_dir)
    )


def segment_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count every audience by the usual combinations of mailability, treatment, offer and iid."""
    return audits.segment_counts(Tables(spark, data_dir).audiences)


def offer_reach(
    spark: SparkSession, data_dir: DataDir, *, campaign: str = LAST_UPSELL
) -> DataFrame:
    """Count members per offer and interaction id to verify that every offer will be delivered."""
    return audits.count_members(
        Tables(spark, data_dir).audience(campaign), "offer", "iid"
    )


def offer_reach_to_date(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count distinct members per offer across all campaigns."""
    return audits.count_distinct_members(Tables(spark, data_dir).audiences, "offer")


def arm_balance(
    spark: SparkSession, data_dir: DataDir, *, campaign: str = LAST_UPSELL
) -> DataFrame:
    """Count mailable members per treatment, offer and test arm."""
    members = Tables(spark, data_dir).audience(campaign).filter(is_mailable())
    return audits.count_members(
        members, "treatment", "offer", attribute("arm").alias("arm")
    )


def suppression_effect(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    reason: str = "new_member",
) -> DataFrame:
    """Show which segments are affected by a suppression reason."""
    audience = Tables(spark, data_dir).audience(campaign)
    return audits.count_members(
        audience, get_suppression(reason).alias(reason), "can_mail", "treatment"
    )


def suppression_waterfall(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_NURTURE,
    as_of: datetime = AS_OF,
    reasons: tuple[str, ...] = POOL_REASONS,
) -> DataFrame:
    """Count unmailable members by their first matching exclusion reason."""
    return audits.suppression_waterfall(
        Tables(spark, data_dir).audience(campaign), as_of, reasons
    )


def suppression_overlap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the members each exclusion blocks per campaign, in total and as the only reason."""
    return audits.suppression_overlap(Tables(spark, data_dir).audiences)


def mailability_by_status(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_NURTURE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Recompute mailability, including email validity, and count by membership status."""
    return audits.mailability_by_status(
        Tables(spark, data_dir).audience(campaign), as_of
    )


def audience_preview(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    size: int = 199,
) -> DataFrame:
    """Show the first few members who are ready to be mailed, for a spot check."""
    audience = (
        Tables(spark, data_dir).audience(campaign).withColumn("arm", attribute("arm"))
    )
    return audits.audience_preview(audience, size, is_ready_to_mail()).select(
        "uid", "member_status", "treatment", "offer", "iid", "last_engaged_ts", "arm"
    )


def attribute_extract(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_NURTURE,
    max_sends: int = 1,
) -> DataFrame:
    """Extract the stored send history and score of mailable members who are new to the series."""
    types = {
        "send_count": "bigint",
        "send_bucket": "string",
        "model_score": "double",
        "model_id": "bigint",
    }
    typed_df = extract_attrs(
        Tables(spark, data_dir).audience(campaign).filter(is_mailable()), types
    )
    return typed_df.filter(F.col("send_count").between(0, max_sends)).select(
        "uid", *types
    )


def never_sent(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    series: str | None = None,
) -> DataFrame:
    """Find mailable members who have never been emailed, optionally within a given series."""
    tables = Tables(spark, data_dir)
    return engagement.find_never_emailed_members(
        tables.audience(campaign), tables.activity, tables.issues, series
    )


def untreated_members(
    spark: SparkSession, data_dir: DataDir, *, campaign: str = LAST_NURTURE
) -> DataFrame:
    """List mailable members without a treatment, with their scores, to see why they got none."""
    tables = Tables(spark, data_dir)
    return audits.untreated_members(tables.audience(campaign), tables.accounts)


def product_level_counts(
    spark: SparkSession, data_dir: DataDir, *, campaign: str = LAST_UPSELL
) -> DataFrame:
    """Count an audience's subscriptions by segment and product level."""
    tables = Tables(spark, data_dir)
    audience = tables.audience(campaign)
    return audits.product_level_counts(audience, tables.subscriptions, tables.products)


def last_product_held(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    treatment: str = Treatment.FORMER,
) -> DataFrame:
    """Count former members by the product of their most recently modified subscription."""
    tables = Tables(spark, data_dir)
    audience = tables.audience(campaign)
    return audits.count_by_latest_product(
        audience, tables.subscriptions, tables.products, treatment
    )


def treatment_migration(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    earlier: str = PREVIOUS_UPSELL,
    later: str = LAST_UPSELL,
) -> DataFrame:
    """Count treatment transitions between two campaigns, including members who joined or left."""
    tables = Tables(spark, data_dir)
    return audits.treatment_migration(tables.audience(earlier), tables.audience(later))


def recent_campaigns(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    count: int = 10,
    series: str | None = None,
) -> DataFrame:
    """List the most recent campaigns and their comparison campaigns to help configure a build."""
    return campaigns.recent_campaigns(
        Tables(spark, data_dir).campaigns, count, series
    ).select(
        "sales_campaign_id",
        "place",
        "campaign",
        "campaign_name",
        "email_name",
        "start_date",
        "comparison_1",
        "comparison_2",
    )


def recent_campaign_reach(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_NURTURE,
    series: str = NURTURE_SERIES,
    count: int = 5,
) -> DataFrame:
    """Compare a campaign's delivered audience size with other recent campaigns in the series."""
    tables = Tables(spark, data_dir)
    return audits.recent_campaign_reach(
        tables.audiences, tables.campaigns, series, campaign, count
    )


def audience_trend(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    series: str = NURTURE_SERIES,
    since: date = TREND_START,
) -> DataFrame:
    """Track the mailed and unscored portions of a series' audience across campaigns."""
    tables = Tables(spark, data_dir)
    return audits.audience_trend(tables.audiences, tables.campaigns, series, since)


def source_freshness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the earliest and latest timestamp in each non-static source to detect stale feeds.

    Flat tables use file footer statistics where possible and fall back to a scan.
    """
    tables = Tables(spark, data_dir)
    time_ranges = {
        name: audits.summarize_time_range(
            tables.accounts.select(F.explode(array_column))
        )
        for name, array_column in _ACCOUNT_TIMESTAMP_COLUMNS.items()
    }
    for table, column in _TABLE_TIMESTAMP_COLUMNS.items():
        location = tables.location(table)
        footer_range = location and read_footer_time_range(spark, location, column)
        time_ranges[table] = (
            audits.summarize_time_range(tables.read(table).select(column))
            if footer_range is None
            else footer_range
        )
    return audits.source_freshness(time_ranges)
