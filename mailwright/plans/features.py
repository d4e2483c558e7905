"""Jobs that compute member features: eligibility, holdings, engagement and credit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mailwright.audience import (
    credit,
    eligibility,
    engagement,
    holdings,
    linked,
    scores,
)
from mailwright.defaults import AS_OF, NEXT_NURTURE, NEXT_UPSELL
from mailwright.functions.members import is_mailable
from mailwright.rules import (
    CreditRules,
    EligibilityRules,
    EngagementRules,
    ProductRules,
)
from mailwright.sources.tables import DataDir, Tables


def flag_mailable(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    as_of: datetime = AS_OF,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Flag the eligible members of a pool and mark them as mailable."""
    flagged_df = eligibility.flag_mailable(
        Tables(spark, data_dir).audience(campaign), as_of, rules
    )
    return flagged_df.select("uid", "eligible", "can_mail")


def cross_campaign_eligibility(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    as_of: datetime = AS_OF,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Evaluate a pool's eligibility across campaigns and flag members qualified by a stale row."""
    tables = Tables(spark, data_dir)
    flagged_df = eligibility.flag_mailable_across_campaigns(
        tables.audience(campaign), tables.audiences, as_of, rules
    )
    return flagged_df.select(
        "uid",
        "eligible_here",
        "eligible_anywhere",
        "not_single_anywhere",
        "can_mail",
        "leaked",
    )


def product_holding_flags(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    as_of: datetime = AS_OF,
    rules: ProductRules = ProductRules(),
) -> DataFrame:
    """Flag members with one entry product, with several, or with a recent subscription."""
    tables = Tables(spark, data_dir)
    flagged_df = holdings.with_holdings(
        tables.audience(campaign), tables.subscriptions, tables.products, as_of, rules
    )
    return flagged_df.select("uid", *holdings.HOLDING_FLAGS)


def product_owners(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    rules: ProductRules = ProductRules(),
) -> DataFrame:
    """List every upsell tier that each audience member owns."""
    tables = Tables(spark, data_dir)
    product_codes = [tier.product_code for tier in rules.tiers]
    return holdings.product_owners(
        tables.audience(campaign), tables.subscriptions, tables.products, product_codes
    )


def multi_product_owners(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    product_code: str = "TIER2",
) -> DataFrame:
    """Find owners of the given product who also hold other active products."""
    tables = Tables(spark, data_dir)
    return holdings.multi_product_owners(
        tables.audience(campaign), tables.subscriptions, tables.products, product_code
    )


def engagement_features(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    as_of: datetime = AS_OF,
    rules: EngagementRules = EngagementRules(),
) -> DataFrame:
    """Count each audience member's recently clicked emails and premium page views."""
    tables = Tables(spark, data_dir)
    members_df = tables.audience(campaign).select("uid")
    return engagement.with_engagement(
        members_df, tables.activity, tables.issues, tables.page_views, as_of, rules
    )


def engagement_backfill(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    rules: EngagementRules = EngagementRules(),
) -> DataFrame:
    """Backfill click and visit counts for every audience as of the start of its list build."""
    tables = Tables(spark, data_dir)
    return engagement.engagement_backfill(
        tables.audiences,
        tables.campaigns,
        tables.activity,
        tables.issues,
        tables.page_views,
        rules,
    )


def latest_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each member's score and model ID from the latest click-model run."""
    return scores.latest_scores(Tables(spark, data_dir).accounts)


def period_credit(
    spark: SparkSession, data_dir: DataDir, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the unused credit for every active or prepaid subscription period."""
    tables = Tables(spark, data_dir)
    return credit.period_credit(
        tables.ledger, tables.subscriptions, tables.products, as_of
    )


def bundle_credit(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    as_of: datetime = AS_OF,
    target_code: str = CreditRules.target_code,
) -> DataFrame:
    """Sum the credit that each mailable member can apply to the target bundle."""
    tables = Tables(spark, data_dir)
    credit_df = credit.bundle_credit(
        tables.ledger, tables.subscriptions, tables.products, as_of, target_code
    )
    return credit_df.join(
        tables.audience(campaign).filter(is_mailable()), "uid", "left_semi"
    )


def nested_bundle_credit(
    spark: SparkSession, data_dir: DataDir, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum each member's credit towards every active bundle, expanding nested bundles."""
    tables = Tables(spark, data_dir)
    return credit.nested_bundle_credit(
        tables.ledger, tables.subscriptions, tables.products, as_of
    )


def linked_member_groups(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    placeholders: tuple[str, ...] = linked.PLACEHOLDER_ADDRESSES,
) -> DataFrame:
    """Group accounts that share email addresses, so one opt-out can apply to the whole group."""
    return linked.linked_member_groups(Tables(spark, data_dir).accounts, placeholders)
