"""Tiered and scored builds that turn a raw member pool into a ready-to-mail audience.

A build first enriches the pool: each source is aggregated to one row per uid and joined with a
single shuffle of the pool. The result is staged in shared storage. All later rules, including
sampling and score tiles, are row-wise expressions over it. Order matters: each rule sees
``can_mail`` and ``treatment`` as set by the preceding rules. The rules are evaluated once, in the
job that writes the audience and collects its metrics.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mailwright.audience import suppressions, treatments
from mailwright.audience.credit import bundle_credit
from mailwright.audience.eligibility import (
    flag_mailable,
    flag_mailable_across_campaigns,
)
from mailwright.audience.engagement import (
    ENGAGEMENT_COUNTS,
    with_engagement,
    with_series_sends,
)
from mailwright.audience.holdings import HOLDING_FLAGS, with_holdings
from mailwright.audience.scores import record_scores, with_scores
from mailwright.functions.logic import any_of, flag
from mailwright.functions.members import attribute, needs_treatment, is_mailable
from mailwright.labels import Treatment
from mailwright.operators.attributes import attr_insert, reset_attrs
from mailwright.operators.updates import attach
from mailwright.rules import ScoredRules, TieredRules
from mailwright.session import side_by_side
from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.scans import scan_campaign
from mailwright.sources.scratch import stage
from mailwright.sources.store import Version
from mailwright.sources.tables import Tables

logger = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """Raised when a built audience fails validation and cannot be stored."""


def end_phase(members: DataFrame, name: str) -> DataFrame:
    """Append each row's current state to ``phases`` so all phases can be counted in one pass."""
    snapshot = F.array(
        F.struct(F.lit(name).alias("phase"), "can_mail", "treatment", "offer")
    )
    previous_phases = ["phases"] if "phases" in members.columns else []
    return members.withColumn("phases", F.concat(*previous_phases, snapshot))


@dataclass(frozen=True)
class Build:
    """A build's input ``pool`` and output ``members``, including their ``phases`` history."""

    pool: DataFrame
    members: DataFrame

    @property
    def audience(self) -> DataFrame:
        """The final audience, projected to the pool's columns."""
        return self.members.select(*self.pool.columns)

    def phase_counts(self) -> DataFrame:
        """Count members by mailability, treatment and offer after each phase."""
        # With a plain explode, the optimizer would infer a filter and inline every rule into it.
        states = self.members.select(
            F.posexplode_outer("phases").alias("place", "state")
        )
        numbered = states.select((F.col("place") + 1).alias("step"), "state.*")
        return numbered.groupBy(*numbered.columns).agg(F.count("*").alias("members"))

    def verify(self) -> None:
        """Raise unless every pool member appears exactly once and has a treatment if mailable."""
        before = self.pool.select(
            "uid", F.lit(-1).alias("change"), F.lit(0).alias("untreated")
        )
        after = self.audience.select("uid", F.lit(1), flag(needs_treatment()))
        member_stats = (
            before.union(after)
            .groupBy("uid")
            .agg(
                F.sum("change").alias("change"),
                F.count_if(F.col("change") > 0).alias("rows"),
                F.max("untreated").alias("untreated"),
            )
        )
        violations = {
            "lost": F.col("change") < 0,
            "added or doubled": (F.col("change") > 0) | (F.col("rows") > 1),
            "mailable without a treatment": F.col("untreated") > 0,
        }
        if not member_stats.filter(any_of(violations.values())).isEmpty():
            totals = member_stats.agg(*map(F.count_if, violations.values())).first()
            counts = zip(totals, violations, strict=True)
            raise BuildError(
                ", ".join(f"{n} members {violation}" for n, violation in counts if n)
            )


def tiered_campaign(
    tables: Tables,
    campaign: str,
    as_of: datetime,
    iid: str,
    rules: TieredRules = TieredRules(),
) -> Build:
    """Build an upsell audience that offers each member the tier above the highest they own."""
    pool = tables.audience(campaign)
    negative_feedback = suppressions.negative_feedback_by_member(
        suppressions.negative_feedback_clicks(tables.clicks, rules.emails),
        tables.issues,
        tables.campaigns_coded(*rules.feedback_campaigns),
        tables.accounts,
        rules.emails,
    )
    credit = bundle_credit(
        tables.ledger,
        tables.subscriptions,
        tables.products,
        as_of,
        rules.credit.target_code,
    )
    eligible = stage(
        flag_mailable(reset_attrs(pool), as_of, rules.eligibility)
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
        .transform(suppressions.with_objection, negative_feedback)
        .transform(
            suppressions.with_prior_purchase, tables.orders, rules.prior_campaign
        )
        .transform(attach, credit.select("uid", "credit"))
        .transform(
            attr_insert,
            {key: F.col(key) for key in (*HOLDING_FLAGS, *ENGAGEMENT_COUNTS)},
        )
        .transform(end_phase, "eligibility")
    )
    with_holdouts = (
        suppressions.suppress_negative_feedback(eligible)
        .transform(suppressions.suppress_new_members)
        .transform(treatments.unengaged_holdout, campaign, rules.keep_unengaged_one_in)
        .transform(end_phase, "holdouts")
    )
    with_offers = (
        treatments.tier_waterfall(with_holdouts, rules.products.tiers)
        .transform(treatments.fallback_offers, rules.entry_offer)
        .transform(treatments.ab_test, campaign)
        .transform(end_phase, "offers")
    )
    final = (
        treatments.apply_credit_rules(with_offers, rules.credit)
        .transform(suppressions.suppress_prior_buyers, rules.prior_buyer_treatment)
        .transform(treatments.stamp_interaction_id, iid)
        .transform(end_phase, "final")
    )
    return Build(pool, final)


def scored_campaign(
    tables: Tables,
    campaign: str,
    as_of: datetime,
    iid: str,
    rules: ScoredRules = ScoredRules(),
) -> Build:
    """Build a nurture audience: early-touch members, likely clickers and an exploration sample."""
    pool = tables.audience(campaign)
    if rules.across_campaigns:
        eligible = _build_cross_campaign_eligibility(tables, campaign, as_of, rules)
        not_single_product = F.col("not_single_anywhere") == 1
    else:
        eligible = flag_mailable(reset_attrs(pool), as_of, rules.eligibility)
        not_single_product = None
    opted_out = flag(suppressions.has_opted_out(iid)).alias("opted_out")
    enriched = stage(
        end_phase(eligible, "eligibility")
        .transform(
            with_holdings, tables.subscriptions, tables.products, as_of, rules.products
        )
        .transform(
            with_series_sends,
            tables.activity,
            tables.issues,
            rules.series,
            rules.emails,
        )
        .transform(with_scores, tables.accounts, opted_out)
        .transform(attr_insert, {"single_product": 1}, F.col("single_product") == 1)
        .transform(suppressions.suppress_not_single_product, not_single_product)
        .transform(suppressions.suppress_opt_outs)
        .transform(end_phase, "suppressions")
        .transform(treatments.early_touch_treatment)
        .transform(end_phase, "send_history")
    )
    tiled = treatments.with_score_tiles(
        enriched, rules.tiling.tiles, rules.tiling.top_tiles
    )
    tiled = treatments.assign_top_tiles(tiled, rules.tiling)
    if rules.retile:
        tiled = tiled.withColumn("tile", F.col("lower_tile"))
    final = (
        treatments.assign_exploration_sample(tiled, campaign, rules.tiling)
        .transform(end_phase, "ranking")
        .transform(suppressions.suppress_by_treatment, Treatment.LOW_HELD)
        .transform(suppressions.suppress_untreated)
        .transform(record_scores)
        .transform(treatments.stamp_interaction_id, iid)
        .transform(end_phase, "final")
    )
    return Build(pool, final)


def build_and_store(
    tables: Tables,
    campaign: str,
    build_fn: Callable[[], Build],
    folder: str,
    once: str | None = None,
) -> DataFrame:
    """Run a build, validate it, and commit it together with its totals and phase counts.

    Returns the campaign's current rows, including later corrections if the step had already run.
    """
    table = AudienceTable(tables.spark, folder)
    campaign_id = tables.campaign(campaign).sales_campaign_id
    if campaign_id is None:
        logger.warning("there is no campaign %r; nothing was built", campaign)
        return table.empty()

    def write(version: Version) -> dict:
        build = build_fn()
        observation = Observation()
        expected = {}
        # Observe after the last shuffle so retried tasks are not double-counted.
        members = build.members.repartition(table.buckets.count, "uid").observe(
            observation,
            *_uid_checksum_aggs(),
            F.count_if(is_mailable()).alias("mailable"),
            F.count_if(needs_treatment()).alias("untreated"),
        )
        pool_totals = (
            build.pool.select("uid")
            .distinct()
            .agg(*_uid_checksum_aggs(), F.lit(0).alias("untreated"))
        )
        with side_by_side(tables.spark) as submit:
            submit(lambda: expected.update(pool_totals.first().asDict()))
            written_rows = table.write(
                members, version, also=["phases"], by_bucket=True
            )
            written_build = Build(build.pool, written_rows)
        totals = observation.get
        if not expected.items() <= totals.items():
            written_build.verify()
        logger.info("wrote %s to %s: %s", campaign, version.path, totals)
        return {"totals": totals} | table.record_build(
            campaign_id, written_build.phase_counts(), version
        )

    return table.store(campaign_id, write, tables.audiences, once)


def segment() -> Column:
    """Return the experiment that assigned a member's treatment, falling back to the treatment."""
    return F.coalesce(attribute("experiment"), "treatment").alias("segment")


def _uid_checksum_aggs() -> list[Column]:
    """Return count and checksum aggregates for comparing uids; collisions are very unlikely."""
    checksum = F.sum(F.xxhash64("uid").cast("decimal(28,0)")).cast("string")
    return [F.count("*").alias("members"), checksum.alias("uid_checksum")]


def _build_cross_campaign_eligibility(
    tables: Tables, campaign: str, as_of: datetime, rules: ScoredRules
) -> DataFrame:
    campaign_id = tables.campaign(campaign).sales_campaign_id
    pool = reset_attrs(scan_campaign(tables.audiences, campaign_id))
    history = tables.audiences.filter(
        F.col("sales_campaign_id") != campaign_id
    ).unionByName(pool)
    return flag_mailable_across_campaigns(pool, history, as_of, rules.eligibility)
