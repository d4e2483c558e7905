"""Audit counts and data quality checks for built audiences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailwright.audience.eligibility import engaged_recently, is_eligible
from mailwright.audience.scores import latest_entries
from mailwright.functions import bags
from mailwright.functions.logic import all_matching_cases, first_matching_case
from mailwright.functions.members import (
    needs_treatment,
    is_mailable,
    is_ready_to_mail,
    get_suppression,
)
from mailwright.functions.text import contains_ignore_case
from mailwright.labels import Treatment
from mailwright.operators import bitmaps
from mailwright.operators.joins import broadcast_dimension
from mailwright.operators.updates import attach
from mailwright.reports.campaigns import filter_campaigns_by_series
from mailwright.rules import EXCLUSION_FLAGS, POOL_REASONS, EligibilityRules

SEGMENT_GROUPINGS = (
    (),
    ("can_mail",),
    ("treatment",),
    ("can_mail", "treatment"),
    ("treatment", "offer"),
    ("can_mail", "treatment", "offer"),
    ("can_mail", "treatment", "iid"),
)

# Exclusions in waterfall priority order; suppression reasons are checked after these.
WATERFALL_EXCLUSIONS = (
    "top_tier_sub",
    "invalid_email",
    "is_canadian",
    "staff_email",
    "fe_former",
    "nevermail",
    "bouncer",
    "admin_blocked",
    "complainer",
    "privacy_opt_out",
    "inactive",
    "on_special_offers",
    "snoozed",
)


def count_members(audience: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count ``members`` grouped by columns or map values. Nulls form their own groups.

    An audience has one row per member, so a row count gives the distinct count in a single shuffle.
    """
    return audience.groupBy(*group_cols).agg(F.count("*").alias("members"))


def count_distinct_members(audiences: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct members per group, deduplicating across audiences."""
    conditions = {
        "members": F.lit(True),
        "mailable_members": is_mailable(),
        "delivered_members": is_mailable() & F.isnotnull("iid"),
    }
    return bitmaps.sizes(
        bitmaps.build_member_bitmaps(audiences, group_cols, conditions), group_cols
    )


def segment_counts(
    audiences: DataFrame, groupings: Sequence[Sequence[str]] = SEGMENT_GROUPINGS
) -> DataFrame:
    """Count each campaign's members for several grouping sets, identified by ``grouped_by``.

    The audiences are aggregated once at the finest grain, and those counts are then rolled up.
    """
    columns = list(dict.fromkeys(name for grouping in groupings for name in grouping))
    base_counts = count_members(audiences, "sales_campaign_id", *columns)
    grouping_structs = (
        F.struct(
            F.lit(",".join(grouping) or "total").alias("grouped_by"),
            *(
                F.when(F.lit(name in grouping), F.col(name)).alias(name)
                for name in columns
            ),
        )
        for grouping in groupings
    )
    return (
        base_counts.select(
            "sales_campaign_id", F.inline(F.array(*grouping_structs)), "members"
        )
        .groupBy("sales_campaign_id", "grouped_by", *columns)
        .agg(F.sum("members").alias("members"))
    )


def audience_preview(
    audience: DataFrame, limit: int, condition: Column | None = None
) -> DataFrame:
    """Return the matching members with the lowest uids, so spot checks are reproducible."""
    return (
        (audience if condition is None else audience.filter(condition))
        .orderBy("uid")
        .limit(limit)
    )


def mailability_by_status(
    audience: DataFrame, as_of: datetime, rules: EligibilityRules = EligibilityRules()
) -> DataFrame:
    """Count members by status and recomputed eligibility. Unlike a build, require a valid email."""
    passes_checks = is_eligible(as_of, rules) & (F.col("email_valid") == 1)
    mailable_flag = F.when(passes_checks, "Y").otherwise("N").alias("mailable")
    return count_members(audience, mailable_flag, "member_status")


def suppression_waterfall(
    audience: DataFrame,
    as_of: datetime,
    reasons: Sequence[str] = POOL_REASONS,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Count unmailable members by first matching reason, falling back to the suppressions JSON."""
    conditions = {name: F.col(name) == 1 for name in EXCLUSION_FLAGS}
    conditions["invalid_email"] = F.col("email_valid") == 0
    conditions["inactive"] = ~engaged_recently(as_of, rules).eqNullSafe(True)
    cases = [(name, conditions[name]) for name in WATERFALL_EXCLUSIONS]
    cases += [(name, get_suppression(name) == 1) for name in reasons]
    reason = F.coalesce(first_matching_case(cases), bags.canonical_json("suppressions"))
    return count_members(
        audience.filter(F.col("can_mail") == 0), reason.alias("reason")
    )


def suppression_overlap(
    audiences: DataFrame, rules: EligibilityRules = EligibilityRules()
) -> DataFrame:
    """Count affected members per campaign and blocker, and how many have no other blocker."""
    flags = all_matching_cases(
        (name, F.col(name) == 1) for name in rules.exclusion_flags
    )
    reasons = F.transform(
        F.map_keys("suppressions"), lambda key: F.concat(F.lit("reason:"), key)
    )
    blockers = F.concat(flags, F.coalesce(reasons, F.array()))
    return (
        audiences.select("sales_campaign_id", blockers.alias("blockers"))
        .withColumn("blocker", F.explode("blockers"))
        .groupBy("sales_campaign_id", "blocker")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.size("blockers") == 1).alias("sole_members"),
        )
    )


def untreated_members(audience: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mailable members without a treatment, with each distinct score the newest run gave them."""
    scored = attach(
        audience.filter(needs_treatment()).select("uid"), latest_entries(accounts)
    )
    return scored.select(
        "uid", F.explode_outer("entries.score").alias("score")
    ).distinct()


def recent_campaign_reach(
    audiences: DataFrame,
    campaigns: DataFrame,
    series: str,
    current_campaign: str,
    limit: int,
) -> DataFrame:
    """Count members with an interaction id in a series' latest campaigns, omitting zero counts."""
    latest_campaigns = (
        filter_campaigns_by_series(campaigns, series)
        .orderBy(F.desc_nulls_last("start_date"), F.desc("sales_campaign_id"))
        .limit(limit)
        .withColumn("is_this_campaign", F.col("campaign") == current_campaign)
        .select("sales_campaign_id", "campaign_name", "start_date", "is_this_campaign")
    )
    delivered = audiences.filter(F.col("iid").isNotNull())
    recent_recipients = delivered.join(
        broadcast_dimension(latest_campaigns), "sales_campaign_id"
    )
    return count_members(recent_recipients, *latest_campaigns.columns)


def audience_trend(
    audiences: DataFrame, campaigns: DataFrame, series: str, since: date
) -> DataFrame:
    """Count unscored and mailed members for each campaign in a series."""
    series_campaigns = filter_campaigns_by_series(campaigns, series).filter(
        F.col("start_date") >= since
    )
    return (
        audiences.join(broadcast_dimension(series_campaigns), "sales_campaign_id")
        .groupBy("sales_campaign_id", "campaign_name", "start_date")
        .agg(
            F.count_if(contains_ignore_case("treatment", Treatment.UNSCORED)).alias(
                "unscored"
            ),
            F.count_if(is_ready_to_mail()).alias("mailed"),
        )
        .filter((F.col("unscored") > 0) | (F.col("mailed") > 0))
    )


def treatment_migration(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Count state and treatment transitions between audiences, including members in only one."""

    def select_state(audience: DataFrame, prefix: str) -> DataFrame:
        state = F.when(is_mailable(), "mailable").otherwise("suppressed")
        return audience.select(
            "uid",
            state.alias(f"{prefix}_state"),
            F.col("treatment").alias(f"{prefix}_treatment"),
        )

    transitions = (
        select_state(earlier, "from")
        .join(select_state(later, "to"), "uid", "full")
        .drop("uid")
    )
    return count_members(
        transitions.fillna("absent", ["from_state", "to_state"]), *transitions.columns
    )


def product_level_counts(
    audience: DataFrame, subscriptions: DataFrame, products: DataFrame
) -> DataFrame:
    """Count subscriptions (not members) of any status per audience segment and product level."""
    subscription_products = products.filter(F.col("is_subscription") == 1)
    counts_per_member = (
        subscriptions.join(broadcast_dimension(subscription_products), "product_id")
        .groupBy("uid", "product_level")
        .count()
    )
    return (
        audience.join(counts_per_member, "uid")
        .groupBy("can_mail", "treatment", "offer", "product_level")
        .agg(F.sum("count").alias("subscriptions"))
    )


def count_by_latest_product(
    audience: DataFrame, subscriptions: DataFrame, products: DataFrame, treatment: str
) -> DataFrame:
    """Count a treatment's mailable members by the product of their last modified subscription.

    Members with ties are counted under each tied product.
    """
    catalog = products.select(
        "product_id", "product_name", F.lit(True).alias("catalogued")
    )
    members = audience.filter(is_mailable() & (F.col("treatment") == treatment))
    # Pre-aggregate by member and product name so the catalog size bounds each window partition.
    member_products = (
        subscriptions.join(broadcast_dimension(catalog), "product_id", "left")
        .groupBy("uid", "product_name", "catalogued")
        .agg(F.max("date_modified").alias("modified"))
        .join(members, "uid", "left_semi")
        .withColumn("latest", F.max("modified").over(Window.partitionBy("uid")))
    )
    latest_products = member_products.filter(
        F.col("catalogued") & (F.col("modified") == F.col("latest"))
    )
    return count_members(latest_products, "product_name")


def summarize_time_range(timestamps: DataFrame) -> DataFrame:
    """Summarize a single timestamp column as ``dated_rows``, ``oldest`` and ``newest``."""
    return timestamps.toDF("time").select(
        F.count("time").alias("dated_rows"),
        F.min("time").alias("oldest"),
        F.max("time").alias("newest"),
    )


def source_freshness(time_ranges: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``summarize_time_range`` results, labelling each with its ``source_name``."""
    summaries = (
        df.select(F.lit(name).alias("source_name"), "*")
        for name, df in time_ranges.items()
    )
    return reduce(DataFrame.unionByName, summaries)
