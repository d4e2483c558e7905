"""Jobs that preview a single assignment step on a stored audience.

Sampling is seeded by the campaign code, so it is reproducible but differs between campaigns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.audience import suppressions, treatments
from mailwright.audience.corrections import apply_correction
from mailwright.audience.credit import bundle_credit
from mailwright.audience.engagement import with_engagement, with_series_sends
from mailwright.audience.holdings import with_holdings
from mailwright.audience.scores import with_scores
from mailwright.defaults import (
    AS_OF,
    LAST_NURTURE,
    LAST_UPSELL,
    NEXT_NURTURE,
    NEXT_UPSELL,
    NURTURE_IID,
    NURTURE_SERIES,
    PREVIOUS_UPSELL,
)
from mailwright.functions.members import (
    attribute,
    needs_treatment,
    is_mailable,
    get_suppression,
)
from mailwright.labels import Treatment
from mailwright.operators import draws
from mailwright.operators.attributes import reset_attrs
from mailwright.operators.updates import attach
from mailwright.rules import CreditRules, TieredRules, TileRules
from mailwright.sources.scratch import checkpoint
from mailwright.sources.tables import DataDir, Tables

_STATE_COLUMNS = ("uid", "can_mail", "treatment")


def unengaged_holdout(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    as_of: datetime = AS_OF,
    rules: TieredRules = TieredRules(),
) -> DataFrame:
    """List unengaged single-product members, keeping a random 10% and holding out the rest."""
    tables = Tables(spark, data_dir)
    pool = checkpoint(
        tables.audience(campaign)
        .filter(is_mailable())
        .select(*_STATE_COLUMNS, "suppressions")
        .transform(
            with_holdings, tables.subscriptions, tables.products, as_of, rules.products
        )
        .transform(
            with_engagement,
            tables.activity,
            tables.issues,
            tables.page_views,
            as_of,
            rules.engagement,
        )
        .filter(treatments.is_unengaged())
    )
    assigned = treatments.unengaged_holdout(
        reset_attrs(pool), campaign, rules.keep_unengaged_one_in
    )
    return assigned.select(
        "uid",
        "pool_size",
        F.col("draw_size").alias("kept_size"),
        "treatment",
        "can_mail",
        get_suppression("unengaged").alias("unengaged"),
    )


def tier_offers(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    as_of: datetime = AS_OF,
    rules: TieredRules = TieredRules(),
) -> DataFrame:
    """Offer each mailable member the tier above their highest, falling back to the entry offer."""
    tables = Tables(spark, data_dir)
    return (
        tables.audience(campaign)
        .transform(
            with_holdings, tables.subscriptions, tables.products, as_of, rules.products
        )
        .transform(treatments.tier_waterfall, rules.products.tiers)
        .transform(treatments.fallback_offers, rules.entry_offer)
        .select(*_STATE_COLUMNS, "offer", "no_subs")
    )


def ab_test_split(
    spark: SparkSession, data_dir: DataDir, *, campaign: str = NEXT_UPSELL
) -> DataFrame:
    """Randomly split mailable members into equal-sized test and control arms."""
    assigned = treatments.ab_test(Tables(spark, data_dir).audience(campaign), campaign)
    test_size = F.col("draw_size").alias("test_size")
    return assigned.filter(is_mailable()).select("uid", "arm", "pool_size", test_size)


def balanced_split(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    groups: int = 4,
) -> DataFrame:
    """Randomly split mailable members into equal-sized groups for an A/B/n test."""
    pool = (
        Tables(spark, data_dir).audience(campaign).filter(is_mailable()).select("uid")
    )
    return draws.balanced_split(pool, groups, f"{campaign}/variants")


def credit_rules(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    as_of: datetime = AS_OF,
    rules: CreditRules = CreditRules(),
) -> DataFrame:
    """Suppress members with excess unused credit, and upgrade other high-credit members' offers."""
    tables = Tables(spark, data_dir)
    credit = bundle_credit(
        tables.ledger, tables.subscriptions, tables.products, as_of, rules.target_code
    )
    evaluated = treatments.apply_credit_rules(
        attach(tables.audience(campaign), credit), rules
    )
    return evaluated.select(
        "uid", "credit", "outcome", "can_mail", "treatment", "offer"
    )


def prior_send_history(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    series: str = NURTURE_SERIES,
) -> DataFrame:
    """Count prior sends in a series per mailable member, and label members new to the series."""
    tables = Tables(spark, data_dir)
    members = tables.audience(campaign).filter(is_mailable())
    enriched = with_series_sends(members, tables.activity, tables.issues, series)
    assigned = treatments.early_touch_treatment(enriched)
    return assigned.select("uid", "send_count", "send_bucket", "treatment")


def fill_send_history(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    series: str = NURTURE_SERIES,
) -> DataFrame:
    """Backfill missing send counts and buckets for mailable members, preserving manual entries."""
    tables = Tables(spark, data_dir)
    enriched = with_series_sends(
        tables.audience(campaign), tables.activity, tables.issues, series
    )
    history_cols = (attribute(key).alias(key) for key in ("send_count", "send_bucket"))
    return treatments.fill_send_history(enriched).select(
        "uid", "can_mail", *history_cols
    )


def score_deciles(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    rules: TileRules = TileRules(),
) -> DataFrame:
    """Rank scored, untreated members into exact deciles, and label the top deciles."""
    pool = _build_score_tile_pool(Tables(spark, data_dir), campaign, rules)
    return treatments.assign_top_tiles(pool, rules).select(
        "uid", "score", "tile", "treatment"
    )


def score_exploration_sample(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_NURTURE,
    rules: TileRules = TileRules(),
) -> DataFrame:
    """List members below the top deciles, sampling 10% for mailing and holding out the rest."""
    pool = _build_score_tile_pool(Tables(spark, data_dir), campaign, rules)
    assigned = treatments.assign_exploration_sample(reset_attrs(pool), campaign, rules)
    return assigned.filter(F.col("tile") > rules.top_tiles).select(
        "uid",
        "tile",
        "pool_size",
        F.col("draw_size").alias("mailed_size"),
        "treatment",
        "can_mail",
    )


def carry_over_assignments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    earlier: tuple[str, ...] = (LAST_UPSELL, PREVIOUS_UPSELL),
) -> DataFrame:
    """Give a follow-up mailing's members the treatment, offer and arm of their latest campaign.

    Members who were not mailed in that campaign stay untreated.
    """
    tables = Tables(spark, data_dir)
    history = tables.audiences_coded(*earlier)
    assigned = treatments.carry_over_assignments(tables.audience(campaign), history)
    return assigned.select(*_STATE_COLUMNS, "offer", attribute("arm").alias("arm"))


def close_out_audience(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_NURTURE,
    iid: str = NURTURE_IID,
    holdout: str = Treatment.LOW_HELD,
    output_dir: str | None = None,
) -> DataFrame:
    """Finalize a manually edited audience.

    Suppresses holdouts and untreated members, and assigns ``iid`` to the rest. The result is
    written to ``output_dir`` if set; otherwise this is a dry run.
    """

    def finalize(audience: DataFrame) -> DataFrame:
        return (
            suppressions.suppress_by_treatment(audience, holdout)
            .transform(suppressions.suppress_untreated)
            .transform(treatments.stamp_interaction_id, iid)
        )

    finalized = apply_correction(
        Tables(spark, data_dir), campaign, "close_out", finalize, output_dir
    )
    return finalized.select(*_STATE_COLUMNS, "iid")


def _build_score_tile_pool(
    tables: Tables, campaign: str, rules: TileRules
) -> DataFrame:
    untreated = (
        tables.audience(campaign).filter(needs_treatment()).select(*_STATE_COLUMNS)
    )
    pool = checkpoint(
        with_scores(untreated, tables.accounts).filter(F.col("scored") == 1)
    )
    return treatments.with_score_tiles(pool, rules.tiles)
