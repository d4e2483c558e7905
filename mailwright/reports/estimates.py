"""Estimates from fixed-size sketches, which aggregate map-side so member rows are never shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.operators.joins import broadcast_dimension
from mailwright.sources.scratch import stage

# A sketch size of 2**14 gives a standard error of about 0.8% for both HLL and Theta sketches.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_monthly_reach_sketches(activity: DataFrame, issues: DataFrame) -> DataFrame:
    """Build recipient and clicker HLL sketches, with exact ``sends``, per mailing family and month."""
    clicker_uid = F.when(F.col("clicked") == 1, F.col("uid"))
    return (
        activity.dropna(subset=["uid", "send_date"])
        .join(broadcast_dimension(issues), "issue_id")
        .groupBy("mailing_family", F.trunc("send_date", "month").alias("send_month"))
        .agg(
            F.count("*").alias("sends"),
            F.hll_sketch_agg("uid", _HLL_PRECISION).alias("recipients"),
            F.hll_sketch_agg(clicker_uid, _HLL_PRECISION).alias("clickers"),
        )
    )


def estimate_reach_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate reach per family and month, plus a rollup row per family with a null month."""
    group_cols = ["mailing_family", "send_month"]
    return sketches.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        *_reach_aggregates()
    )


def estimate_reach_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate each family's reach over a range of months without rescanning the send log."""
    in_range = sketches.filter(
        F.col("send_month").between(first_month.replace(day=1), last_month)
    )
    return in_range.groupBy("mailing_family").agg(*_reach_aggregates())


def estimate_audience_overlap(members: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of campaigns.

    Each campaign is aggregated to one Theta sketch, so member rows are never joined. The result
    covers all campaign pairs, which makes this the only non-equi join here.
    """
    sketches = stage(
        members.groupBy("sales_campaign_id").agg(
            F.count("*").alias("members"),
            F.theta_sketch_agg("uid", _HLL_PRECISION).alias("sketch"),
        )
    )
    pairs = sketches.toDF("campaign_a", "members_a", "a").join(
        broadcast_dimension(sketches).toDF("campaign_b", "members_b", "b"),
        F.col("campaign_a") < F.col("campaign_b"),
    )
    size_a = F.col("members_a")
    size_b = F.col("members_b")
    overlap = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), size_a, size_b
    )
    return pairs.withColumn("in_both", overlap).select(
        "campaign_a",
        "campaign_b",
        size_a,
        size_b,
        (size_a + size_b - F.col("in_both")).alias("in_either"),
        "in_both",
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, value_col: str, ranks: Sequence[int], out_of: int
) -> DataFrame:
    """Estimate each group's quantile at ``rank / out_of`` for each rank, with its exact ``size``."""
    probabilities = [rank / out_of for rank in ranks]
    quantiles = df.groupBy(group_col).agg(
        F.lit(list(ranks)).alias("mark"),
        F.count(value_col).alias("size"),
        F.percentile_approx(
            F.col(value_col).cast("double"), probabilities, _QUANTILE_ACCURACY
        ).alias("value"),
    )
    exploded = quantiles.select(
        group_col, "size", F.inline(F.arrays_zip("mark", "value"))
    )
    return exploded.select(group_col, "mark", "size", "value")


def _reach_aggregates() -> list[Column]:
    distinct_counts = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("recipients", "clickers")
    )
    return [F.sum("sends").alias("sends"), *distinct_counts]
