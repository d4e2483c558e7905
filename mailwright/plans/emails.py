"""Jobs that report on campaign email sends, engagement and sales attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.audience.suppressions import negative_feedback_clicks
from mailwright.defaults import LAST_UPSELL
from mailwright.reports import (
    attribution,
    click_paths,
    contact_cap,
    fatigue,
    sales,
    sends,
)
from mailwright.reports.campaigns import get_campaign_members
from mailwright.rules import EmailRules, PromotionFilter
from mailwright.sources.tables import DataDir, Tables


def campaign_sends(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    rules: EmailRules = EmailRules(),
) -> DataFrame:
    """List every send of a campaign's emails, with its open and click flags."""
    tables = Tables(spark, data_dir)
    campaigns_df = tables.campaigns_coded(campaign)
    return sends.campaign_sends(campaigns_df, tables.issues, tables.activity, rules)


def issue_funnel(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    rules: EmailRules = EmailRules(),
) -> DataFrame:
    """Count the recipients, openers and clickers of each of a campaign's emails by send date."""
    sends_df = campaign_sends(spark, data_dir, campaign=campaign, rules=rules)
    return sends.issue_funnel(sends_df, Tables(spark, data_dir).issues)


def campaign_reach_curve(
    spark: SparkSession, data_dir: DataDir, *, rules: EmailRules = EmailRules()
) -> DataFrame:
    """Count each campaign's cumulative distinct recipients, openers and clickers by day."""
    tables = Tables(spark, data_dir)
    sends_df = sends.campaign_sends(
        tables.campaigns, tables.issues, tables.activity, rules
    )
    return sends.reach_curve(sends_df)


def suppressed_but_mailed(
    spark: SparkSession, data_dir: DataDir, *, rules: EmailRules = EmailRules()
) -> DataFrame:
    """Find suppressed or held-out members who were sent their campaign's emails anyway."""
    tables = Tables(spark, data_dir)
    sends_df = sends.campaign_sends(
        tables.campaigns, tables.issues, tables.activity, rules
    )
    return sends.suppressed_but_mailed(
        get_campaign_members(tables.audiences, tables.campaigns), sends_df
    )


def issue_sources(
    spark: SparkSession, data_dir: DataDir, *, link_tag: str = LAST_UPSELL.lower()
) -> DataFrame:
    """List the source codes in each email's clicked links for a campaign's link tag."""
    return attribution.issue_sources(Tables(spark, data_dir).clicks, link_tag)


def email_order_attribution(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    link_tag: str | None = None,
    rules: EmailRules = EmailRules(),
) -> DataFrame:
    """Attribute a campaign's orders to email sends using the source codes in the emails' links.

    ``link_tag`` defaults to the lowercase campaign code.
    """
    tables = Tables(spark, data_dir)
    return attribution.email_order_attribution(
        campaign_sends(spark, data_dir, campaign=campaign, rules=rules),
        tables.issues,
        attribution.issue_sources(tables.clicks, link_tag or campaign.lower()),
        tables.orders.filter(F.col("campaign") == campaign),
    )


def last_click_attribution(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    promotions: PromotionFilter = PromotionFilter(),
    lookback_days: int = attribution.LOOKBACK_DAYS,
) -> DataFrame:
    """Attribute each campaign payment to the buyer's last email click, so cash totals reconcile."""
    tables = Tables(spark, data_dir)
    return attribution.last_click_attribution(
        tables.ledger, tables.clicks, promotions, lookback_days
    )


def multi_touch_attribution(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    link_tag: str | None = None,
) -> DataFrame:
    """Compute each campaign email's removal effect: the share of sales lost without it."""
    tables = Tables(spark, data_dir)
    clicks_df = tables.clicks.filter(
        F.col("utm_campaign") == (link_tag or campaign.lower())
    )
    return click_paths.multi_touch_attribution(
        clicks_df, sales.buyers(tables.orders, campaign)
    )


def send_fatigue(
    spark: SparkSession, data_dir: DataDir, *, rules: EmailRules = EmailRules()
) -> DataFrame:
    """Report opt-outs and negative feedback by members' weekly send frequency."""
    tables = Tables(spark, data_dir)
    feedback_df = negative_feedback_clicks(tables.clicks, rules)
    return fatigue.send_fatigue(
        tables.activity, tables.opt_outs, feedback_df, tables.accounts
    )


def contact_cap_replay(
    spark: SparkSession, data_dir: DataDir, *, cap: int = 3, days: int = 7
) -> DataFrame:
    """Replay the send log under a rolling contact cap to measure the impact on each email."""
    return contact_cap.contact_cap_replay(Tables(spark, data_dir).activity, cap, days)
