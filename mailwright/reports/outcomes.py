"""Results by audience segment: funnels, profile breakdowns and experiment readouts.

All reports expect one row per member, from ``get_campaign_members`` with ``with_purchases`` applied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions.logic import first_matching_case
from mailwright.functions.members import attribute, is_mailable
from mailwright.functions.numbers import safe_divide, total, total_cash
from mailwright.labels import Arm, Treatment
from mailwright.operators.updates import attach
from mailwright.reports.sends import flag_funnel_stages

BREAKDOWN_COLUMNS = (
    "profile.relationship_type",
    "profile.subscription_marketing",
    "profile.percentile_group",
    "profile.recency_target_group",
    "offer",
)

# The (mailed, held-out) treatment pair for each randomized holdout.
HOLDOUTS = {
    "unengaged": (Treatment.UNENGAGED_KEPT, Treatment.UNENGAGED_HELD),
    "low_score": (Treatment.LOW_MAILED, Treatment.LOW_HELD),
}


def campaign_funnel(
    members: DataFrame, sends: DataFrame, captures: DataFrame
) -> DataFrame:
    """Count members at each stage per campaign and treatment. Stages are counted independently."""
    join_keys = ["campaign", "uid"]
    return (
        attach(members, flag_funnel_stages(sends, "campaign"), on=join_keys)
        .transform(
            attach,
            captures.select(*join_keys, F.lit(1).alias("captured")),
            on=join_keys,
        )
        .groupBy("campaign", "treatment")
        .agg(
            F.count("*").alias("members"),
            F.count_if(is_mailable()).alias("mailable"),
            total("recipients").alias("reached"),
            total("openers").alias("openers"),
            total("clickers").alias("clickers"),
            total("captured").alias("captured"),
            total("bought").alias("buyers"),
            total_cash("cash").alias("cash"),
        )
    )


def profile_sales_breakdown(
    members: DataFrame, columns: Sequence[str] = BREAKDOWN_COLUMNS
) -> DataFrame:
    """Compute profiled members' conversion and cash per campaign, by each column and for 'all'."""
    dimensions = {
        path.rpartition(".")[2]: F.col(path).cast("string") for path in columns
    }
    dimensions["all"] = F.lit(None).cast("string")
    dimension_structs = (
        F.struct(F.lit(name).alias("dimension"), value.alias("dimension_value"))
        for name, value in dimensions.items()
    )
    return (
        members.filter(F.col("profile").isNotNull())
        .select("campaign", F.inline(F.array(*dimension_structs)), "bought", "cash")
        .groupBy("campaign", "dimension", "dimension_value")
        .agg(*_outcome_aggregates(F.lit(True)))
        .withColumn("conversion", safe_divide("buyers", "members"))
    )


def ab_test_readout(members: DataFrame) -> DataFrame:
    """Compare both arms per campaign and offer, with the pooled two-proportion ``z_score``."""
    arm = attribute("arm")
    arm_totals = (
        members.filter(is_mailable() & arm.isin(Arm.TEST, Arm.CONTROL))
        .groupBy("campaign", "offer")
        .agg(
            *_outcome_aggregates(arm == Arm.TEST, "test_"),
            *_outcome_aggregates(arm == Arm.CONTROL, "control_"),
        )
    )
    test_size = F.col("test_members")
    control_size = F.col("control_members")
    pooled_rate = (F.col("test_buyers") + F.col("control_buyers")) / (
        test_size + control_size
    )
    inverse_sizes = F.try_divide(F.lit(1.0), test_size) + F.try_divide(
        F.lit(1.0), control_size
    )
    rate_diff = safe_divide("test_buyers", "test_members") - safe_divide(
        "control_buyers", "control_members"
    )
    return arm_totals.withColumn(
        "z_score",
        F.try_divide(
            rate_diff, F.sqrt(pooled_rate * (1 - pooled_rate) * inverse_sizes)
        ),
    )


def get_holdout_members(
    members: DataFrame, holdouts: Mapping[str, tuple[str, str]] = HOLDOUTS
) -> DataFrame:
    """Return the members of randomized holdouts, with their ``experiment`` and a ``mailed`` flag."""
    treatment = F.col("treatment")
    experiment = first_matching_case(
        (name, treatment.isin(*arms)) for name, arms in holdouts.items()
    )
    is_mailed = treatment.isin([arms[0] for arms in holdouts.values()])
    labelled = members.withColumns({"experiment": experiment, "mailed": is_mailed})
    return labelled.filter(
        treatment.isin([arm for arms in holdouts.values() for arm in arms])
    )


def holdout_lift(members: DataFrame) -> DataFrame:
    """Compute the mailed group's lift in conversion and cash per member, by campaign and holdout."""
    is_mailed = F.col("mailed")
    return (
        get_holdout_members(members)
        .groupBy("campaign", "experiment")
        .agg(
            *_outcome_aggregates(is_mailed, "mailed_"),
            *_outcome_aggregates(~is_mailed, "held_"),
        )
        .withColumns(
            {
                name: safe_divide(f"mailed_{measure}", "mailed_members")
                - safe_divide(f"held_{measure}", "held_members")
                for name, measure in (
                    ("conversion_lift", "buyers"),
                    ("cash_lift", "cash"),
                )
            }
        )
    )


def _outcome_aggregates(condition: Column, prefix: str = "") -> list[Column]:
    return [
        F.count_if(condition).alias(f"{prefix}members"),
        F.count_if(condition & (F.col("bought") == 1)).alias(f"{prefix}buyers"),
        total_cash(F.when(condition, F.col("cash"))).alias(f"{prefix}cash"),
    ]
