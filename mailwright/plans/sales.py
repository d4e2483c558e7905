"""Sales reporting jobs, with breakdowns by buyer, segment and experiment."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.defaults import (
    AS_OF,
    LAST_FULL_MONTH,
    LAST_UPSELL,
    NURTURE_SERIES,
    PREVIOUS_UPSELL,
)
from mailwright.labels import Offer
from mailwright.reports import movement, outcomes, sales, upgrades
from mailwright.reports.campaigns import (
    get_campaign_members,
    filter_past_year_campaigns,
)
from mailwright.reports.captures import first_click_captures
from mailwright.reports.sends import campaign_sends
from mailwright.rules import EmailRules, PromotionFilter
from mailwright.sources.scans import scan_campaign
from mailwright.sources.tables import DataDir, Tables


def live_sales(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    promotions: PromotionFilter = PromotionFilter(),
) -> DataFrame:
    """Report a campaign's payments from the ledger, before they reach the order report."""
    tables = Tables(spark, data_dir)
    campaign_info = tables.campaign(campaign)
    return sales.live_sales(
        sales.get_campaign_payments(
            tables.ledger, tables.products, campaign_info.start_date, promotions
        ),
        tables.products,
        tables.subscriptions,
        scan_campaign(tables.audiences, campaign_info.sales_campaign_id),
        campaign_info.start_date,
    )


def order_summary(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    as_of: datetime = AS_OF,
    except_tag: str = NURTURE_SERIES,
) -> DataFrame:
    """List sales-window orders for the past year's campaigns, with treatment and offer."""
    tables = Tables(spark, data_dir)
    campaigns = filter_past_year_campaigns(tables.campaigns, as_of, except_tag)
    return sales.order_summary(
        tables.orders, get_campaign_members(tables.audiences, campaigns)
    )


def buyer_accounts(
    spark: SparkSession, data_dir: DataDir, *, campaign: str = LAST_UPSELL
) -> DataFrame:
    """List a campaign's net buyers with the account ids of their email addresses."""
    tables = Tables(spark, data_dir)
    return sales.buyer_accounts(tables.orders, tables.accounts, campaign)


def cohort_sales(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    cohort: str = "spring_gift",
    offer: str = Offer.TIER_2,
    mailed_in: str = PREVIOUS_UPSELL,
    ordered_in: str = LAST_UPSELL,
) -> DataFrame:
    """Aggregate one campaign's orders for a cohort that received an offer in another campaign."""
    tables = Tables(spark, data_dir)
    orders = tables.orders.filter(F.col("campaign") == ordered_in)
    return sales.cohort_sales(
        tables.audience(mailed_in), tables.accounts, orders, cohort, offer
    )


def ledger_order_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile the order report with the ledger at the order item level."""
    tables = Tables(spark, data_dir)
    return sales.ledger_order_reconciliation(tables.orders, tables.ledger)


def campaign_funnel(
    spark: SparkSession, data_dir: DataDir, *, rules: EmailRules = EmailRules()
) -> DataFrame:
    """Compute the funnel (audience, clicks, captures, revenue) per campaign and treatment."""
    tables = Tables(spark, data_dir)
    email_tables = (tables.campaigns, tables.issues, tables.activity)
    return outcomes.campaign_funnel(
        _get_members_with_purchases(tables, tables.orders),
        campaign_sends(*email_tables, rules),
        first_click_captures(*email_tables, tables.clicks, rules),
    )


def profile_sales_breakdown(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report sales-window conversion and revenue by campaign, member profile and offer."""
    tables = Tables(spark, data_dir)
    members = _get_members_with_purchases(
        tables, sales.filter_sales_window_orders(tables.orders)
    )
    return outcomes.profile_sales_breakdown(members)


def ab_test_readout(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the test and control arms of every campaign and offer, with a significance score."""
    tables = Tables(spark, data_dir)
    return outcomes.ab_test_readout(_get_members_with_purchases(tables, tables.orders))


def holdout_lift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure the lift from mailing unengaged and low-scoring members, relative to holdouts."""
    tables = Tables(spark, data_dir)
    return outcomes.holdout_lift(_get_members_with_purchases(tables, tables.orders))


def _get_members_with_purchases(tables: Tables, orders: DataFrame) -> DataFrame:
    return sales.with_purchases(
        get_campaign_members(tables.audiences, tables.campaigns), orders
    )


def tier_upgrade_curves(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    as_of: datetime = AS_OF,
    ladder: tuple[str, ...] = upgrades.TIER_ORDER,
) -> DataFrame:
    """Estimate time to upgrade per tier, treating members who have not upgraded as censored."""
    tables = Tables(spark, data_dir)
    durations = upgrades.compute_tier_durations(
        tables.subscriptions, tables.products, as_of, ladder
    )
    return upgrades.estimate_upgrade_curves(durations)


def subscriber_movement(
    spark: SparkSession, data_dir: DataDir, *, through: date = LAST_FULL_MONTH
) -> DataFrame:
    """Count new, retained, churned and reactivated subscribers and tier changes per month."""
    tables = Tables(spark, data_dir)
    return movement.subscriber_movement(tables.subscriptions, tables.products, through)
