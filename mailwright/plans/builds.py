"""Jobs that build or correct a campaign in the stored audience table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.audience import scores, treatments
from mailwright.audience.builds import (
    build_and_store,
    scored_campaign,
    segment,
    tiered_campaign,
)
from mailwright.audience.cycle import run_nurture_month
from mailwright.audience.holdings import tag_single_product, with_holdings
from mailwright.audience.release import store_release_checks
from mailwright.defaults import (
    AS_OF,
    LAST_NURTURE,
    NEXT_NURTURE,
    NEXT_UPSELL,
    NURTURE_IID,
    UPSELL_IID,
)
from mailwright.delivery import lists
from mailwright.functions import bags
from mailwright.functions.members import attribute, is_mailable
from mailwright.functions.numbers import CREDIT_TYPE
from mailwright.labels import Treatment
from mailwright.operators.attributes import extract_attrs
from mailwright.operators.updates import mark
from mailwright.rules import DeliveryRules, ProductRules, ScoredRules, TieredRules
from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.changes import campaign_folder
from mailwright.sources.scratch import resolve_output_folder, stage
from mailwright.sources.tables import DataDir, Tables

_FEATURE_TYPES = {
    "single_product": "int",
    "multi_product": "int",
    "recent_subscriber": "int",
    "clicks": "bigint",
    "visits": "bigint",
}
_SCORE_TYPES = {"model_score": "double", "model_id": "bigint"}


def tiered_campaign_build(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    as_of: datetime = AS_OF,
    iid: str = UPSELL_IID,
    rules: TieredRules = TieredRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Build and store an upsell audience with each member's mailability, offer and test arm.

    Returns the stored rows with their features. ``segment`` and ``settled_offer`` report the
    treatment and offer only where they are independent of the random holdout assignment.
    """
    tables = Tables(spark, data_dir)
    build_fn = partial(tiered_campaign, tables, campaign, as_of, iid, rules)
    audience_df = build_and_store(
        tables, campaign, build_fn, resolve_output_folder(spark, output_dir)
    )
    return extract_attrs(
        audience_df, {**_FEATURE_TYPES, "arm": "string", "credit": CREDIT_TYPE}
    ).select(
        "uid",
        segment(),
        _settled_offer(),
        *_FEATURE_TYPES,
        "can_mail",
        "treatment",
        "offer",
        "arm",
        "credit",
        bags.key_list("suppressions").alias("reasons"),
        "iid",
    )


def scored_campaign_build(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    as_of: datetime = AS_OF,
    iid: str = NURTURE_IID,
    rules: ScoredRules = ScoredRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Build and store a nurture audience from send history and click scores.

    Returns the stored rows. ``segment`` is the treatment, or 'low' for the exploration pool.
    """
    tables = Tables(spark, data_dir)
    build_fn = partial(scored_campaign, tables, campaign, as_of, iid, rules)
    audience_df = build_and_store(
        tables, campaign, build_fn, resolve_output_folder(spark, output_dir)
    )
    attr_types = {"send_bucket": "string", "send_count": "bigint", **_SCORE_TYPES}
    suppression_reasons = bags.key_list("suppressions").alias("reasons")
    return extract_attrs(audience_df, attr_types).select(
        "uid",
        segment(),
        *attr_types,
        suppression_reasons,
        "can_mail",
        "treatment",
        "iid",
    )


def campaign_release_run(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    as_of: datetime = AS_OF,
    iid: str = UPSELL_IID,
    rules: TieredRules = TieredRules(),
    delivery: DeliveryRules = DeliveryRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Build and validate an upsell audience, then export its delivery lists and segment keys.

    A rerun with the same options and folder skips completed stages. If the audience has since been
    corrected, random assignments are preserved but the checks and files are regenerated.
    Failed checks are stored for review and do not exclude any members. Returns the exported data
    for each member.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    release_key = f"release {campaign} {as_of} {iid} {rules}"
    build_fn = partial(tiered_campaign, tables, campaign, as_of, iid, rules)
    audience_df = build_and_store(tables, campaign, build_fn, folder, release_key)
    accounts_df = tables.accounts
    campaign_id = tables.campaign(campaign).sales_campaign_id
    idempotency_key = AudienceTable(spark, folder).step_on_present_rows(release_key)
    if campaign_id is not None:
        checks_folder = campaign_folder(folder, campaign_id)
        store_release_checks(
            audience_df, accounts_df, checks_folder, rules.eligibility, idempotency_key
        )
    export_args = (folder, campaign_id, f"{idempotency_key} {delivery}")
    return lists.export_delivery_files(
        audience_df, accounts_df, delivery, *export_args
    ).select(
        "uid",
        "external_id",
        segment(),
        _settled_offer(),
        "can_mail",
        "offer",
        attribute("arm").alias("arm"),
        "aids",
        "segment_keys",
    )


def nurture_month_run(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    as_of: datetime = AS_OF,
    iid: str = NURTURE_IID,
    rules: ScoredRules = ScoredRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Run one month of the nurture cycle: build its audience and retire the previous mailing.

    Use the same output folder for every run, with that month's extract as input.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return run_nurture_month(tables, campaign, as_of, iid, folder, rules)


def single_product_tagging(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    as_of: datetime = AS_OF,
    rules: ProductRules = ProductRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Tag a stored audience's single-product members, reporting conflicts without overwriting."""
    tables = Tables(spark, data_dir)
    audience_table = AudienceTable(spark, resolve_output_folder(spark, output_dir))
    campaign_id = tables.campaign(campaign).sales_campaign_id
    tagged_df = stage(
        audience_table.present_rows(campaign_id, tables.audiences)
        .transform(with_holdings, tables.subscriptions, tables.products, as_of, rules)
        .transform(tag_single_product)
    )
    updated_df = audience_table.update(
        campaign_id, lambda _: tagged_df, tables.audiences
    )
    return updated_df.join(tagged_df.select("uid", "outcome"), "uid").select(
        "uid",
        "outcome",
        attribute("single_product").alias("single_product"),
        bags.key_count("attrs").alias("attr_count"),
    )


def latest_score_upsert(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_NURTURE,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest model run's score and model ID into a stored audience's attributes."""
    tables = Tables(spark, data_dir)
    audience_table = AudienceTable(spark, resolve_output_folder(spark, output_dir))

    def upsert_scores(audience_df: DataFrame) -> DataFrame:
        return scores.record_scores(scores.with_scores(audience_df, tables.accounts))

    updated_df = audience_table.update(
        tables.campaign(campaign).sales_campaign_id, upsert_scores, tables.audiences
    )
    flagged_df = mark(updated_df, scores.latest_scores(tables.accounts), "matched")
    return extract_attrs(flagged_df, _SCORE_TYPES).select(
        "uid", "matched", *_SCORE_TYPES, bags.key_count("attrs").alias("attr_count")
    )


def reset_treatments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_NURTURE,
    output_dir: str | None = None,
) -> DataFrame:
    """Clear a stored campaign's treatments, relabel first-time recipients and return all rows."""
    tables = Tables(spark, data_dir)
    audience_table = AudienceTable(spark, resolve_output_folder(spark, output_dir))

    def apply_reset(audience_df: DataFrame) -> DataFrame:
        is_first_send = attribute("send_bucket") == treatments.FIRST_SEND
        return treatments.reset_treatment(
            audience_df, Treatment.FIRST_MAIL, is_first_send
        )

    campaign_id = tables.campaign(campaign).sales_campaign_id
    audience_table.update(campaign_id, apply_reset, tables.audiences)
    all_audiences_df = (
        audience_table.laid_over(tables.audiences)
        if campaign_id is None
        else audience_table.read()
    )
    return all_audiences_df.select(
        "sales_campaign_id", "uid", "can_mail", "treatment", "offer"
    )


def _settled_offer() -> Column:
    is_deterministic = attribute("experiment").isNull() & is_mailable()
    return F.when(is_deterministic, F.col("offer")).alias("settled_offer")
