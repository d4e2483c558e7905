"""Jobs that apply suppressions to a stored audience.

Each suppression job is a dry run unless ``output_dir`` is set. If it is, the result is written
there as a correction, and the interaction id of each suppressed member is also cleared.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from mailwright.audience import linked, suppressions
from mailwright.audience.corrections import apply_correction
from mailwright.audience.holdings import with_holdings
from mailwright.defaults import (
    AS_OF,
    LAST_NURTURE,
    LAST_UPSELL,
    LAST_UPSELL_IID,
    NEXT_NURTURE,
    NEXT_UPSELL,
    NURTURE_IID,
)
from mailwright.delivery import lists
from mailwright.functions import bags
from mailwright.functions.members import get_suppression
from mailwright.operators.updates import attach
from mailwright.rules import DeliveryRules, EmailRules, ProductRules, TieredRules
from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.scratch import resolve_output_folder
from mailwright.sources.tables import DataDir, Tables


def suppress_negative_feedback(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    feedback_campaigns: tuple[str, ...] = TieredRules.feedback_campaigns,
    rules: EmailRules = EmailRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Hold out members who clicked the thumbs-down link in any of ``feedback_campaigns``."""
    tables = Tables(spark, data_dir)
    reason = "negative_feedback"
    negative_feedback = suppressions.negative_feedback_by_member(
        suppressions.negative_feedback_clicks(tables.clicks, rules),
        tables.issues,
        tables.campaigns_coded(*feedback_campaigns),
        tables.accounts,
        rules,
    )

    def suppress(audience: DataFrame) -> DataFrame:
        flagged = suppressions.with_objection(audience, negative_feedback)
        return suppressions.suppress_negative_feedback(flagged)

    corrected = apply_correction(tables, campaign, reason, suppress, output_dir)
    return corrected.select("uid", "can_mail", "treatment", _suppression_reason(reason))


def suppress_new_members(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    as_of: datetime = AS_OF,
    rules: ProductRules = ProductRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Hold out single-product members who subscribed in the last two weeks."""
    tables = Tables(spark, data_dir)
    reason = "new_member"

    def suppress(audience: DataFrame) -> DataFrame:
        enriched = with_holdings(
            audience, tables.subscriptions, tables.products, as_of, rules
        )
        return suppressions.suppress_new_members(enriched)

    corrected = apply_correction(tables, campaign, reason, suppress, output_dir)
    return corrected.select("uid", "can_mail", _suppression_reason(reason))


def suppress_not_single_product(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    as_of: datetime = AS_OF,
    rules: ProductRules = ProductRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Suppress members who do not hold exactly one entry product."""
    tables = Tables(spark, data_dir)
    reason = "not_single"

    def suppress(audience: DataFrame) -> DataFrame:
        enriched = with_holdings(
            audience, tables.subscriptions, tables.products, as_of, rules
        )
        return suppressions.suppress_not_single_product(enriched)

    corrected = apply_correction(tables, campaign, reason, suppress, output_dir)
    return corrected.select(
        "uid", "can_mail", _suppression_reason(reason), _suppression_reason_count()
    )


def suppress_prior_buyers(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    prior_campaign: str = TieredRules.prior_campaign,
    treatment: str = TieredRules.prior_buyer_treatment,
    output_dir: str | None = None,
) -> DataFrame:
    """Hold out top-tier members who already purchased in a prior campaign."""
    tables = Tables(spark, data_dir)
    reason = "prior_buyer"

    def suppress(audience: DataFrame) -> DataFrame:
        flagged = suppressions.with_prior_purchase(
            audience, tables.orders, prior_campaign
        )
        return suppressions.suppress_prior_buyers(flagged, treatment)

    corrected = apply_correction(tables, campaign, reason, suppress, output_dir)
    return corrected.select("uid", "can_mail", "treatment", _suppression_reason(reason))


def suppress_opt_outs(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    iid: str = NURTURE_IID,
    logged_requests: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Suppress members who opted out of the mailing's interaction id.

    If ``logged_requests`` is set, check the opt-out log as well as each account's opt-out list.
    """
    tables = Tables(spark, data_dir)
    reason = "opt_out"
    requests = tables.opt_outs if logged_requests else None

    def suppress(audience: DataFrame) -> DataFrame:
        flagged = suppressions.with_opt_outs(audience, tables.accounts, iid, requests)
        return suppressions.suppress_opt_outs(flagged)

    corrected = apply_correction(tables, campaign, reason, suppress, output_dir)
    return corrected.select(
        "uid", "can_mail", _suppression_reason(reason), _suppression_reason_count()
    )


def suppress_crm_opt_outs(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    output_dir: str | None = None,
) -> DataFrame:
    """Suppress members with an email address that is opted out in the CRM."""
    tables = Tables(spark, data_dir)
    reason = "crm_opt_out"
    suppress = partial(suppressions.suppress_crm_opt_outs, accounts=tables.accounts)
    corrected = apply_correction(tables, campaign, reason, suppress, output_dir)
    return corrected.select("uid", "can_mail", _suppression_reason(reason))


def suppress_linked_opt_outs(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    output_dir: str | None = None,
) -> DataFrame:
    """Suppress members transitively linked by shared addresses to an account with a CRM opt-out."""
    tables = Tables(spark, data_dir)
    reason = "linked_opt_out"
    groups = linked.linked_member_groups(tables.accounts)
    suppress = partial(linked.suppress_linked_opt_outs, groups=groups)
    corrected = apply_correction(tables, campaign, reason, suppress, output_dir)
    return corrected.select("uid", "can_mail", _suppression_reason(reason))


def suppress_product_access(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    product_codes: tuple[str, ...] = ("TIER4",),
    output_dir: str | None = None,
) -> DataFrame:
    """Suppress members who already have access to a product that the campaign sells."""
    tables = Tables(spark, data_dir)
    reason = "owns_product"
    suppress = partial(
        suppressions.suppress_product_access, product_codes=product_codes
    )
    corrected = apply_correction(tables, campaign, reason, suppress, output_dir)
    return corrected.select(
        "uid", "can_mail", _suppression_reason(reason), _suppression_reason_count()
    )


def suppress_unscored(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_NURTURE,
    output_dir: str | None = None,
) -> DataFrame:
    """Hold out and label mailable members who were not assigned an offer."""
    tables = Tables(spark, data_dir)
    reason = "unscored"
    corrected = apply_correction(
        tables, campaign, reason, suppressions.suppress_unscored, output_dir
    )
    return corrected.select("uid", "can_mail", "treatment", _suppression_reason(reason))


def audience_correction_run(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    corrections: tuple[str, ...] = ("negative_feedback", "opt_out"),
    iid: str = LAST_UPSELL_IID,
    delivery: DeliveryRules = DeliveryRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Apply late negative feedback and opt-outs to an audience, and re-export its lists and keys.

    ``corrections`` names one or more rules; each is written before the next runs. Returns every
    member as read back from storage, with the rule that suppressed them (``stopped_by``) and the
    ``aids`` their account is listed for.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    correction_jobs = {
        "negative_feedback": suppress_negative_feedback,
        "opt_out": partial(suppress_opt_outs, iid=iid, logged_requests=True),
        "crm_opt_out": suppress_crm_opt_outs,
        "linked_opt_out": suppress_linked_opt_outs,
    }
    if not set(corrections) <= correction_jobs.keys():
        raise ValueError(f"a correction must be one of {', '.join(correction_jobs)}")
    for name in corrections:
        correction_jobs[name](spark, data_dir, campaign=campaign, output_dir=folder)

    campaign_id = tables.campaign(campaign).sales_campaign_id
    audience = tables.audience(campaign, folder)
    exported = lists.export_delivery_files(
        audience, tables.accounts, delivery, folder, campaign_id
    )
    return attach(
        exported, AudienceTable(spark, folder).stopped_members(campaign_id)
    ).select(
        "uid",
        "can_mail",
        "treatment",
        "offer",
        "iid",
        "stopped_by",
        bags.key_list("suppressions").alias("reasons"),
        "aids",
    )


def _suppression_reason(name: str) -> Column:
    return get_suppression(name).alias(name)


def _suppression_reason_count() -> Column:
    return bags.key_count("suppressions").alias("reason_count")
