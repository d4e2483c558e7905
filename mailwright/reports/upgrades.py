"""Time-to-upgrade analysis across product tiers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailwright.functions.dates import date_lit
from mailwright.functions.numbers import safe_divide
from mailwright.operators.joins import broadcast_dimension

TIER_ORDER = ("TIER1", "TIER2", "TIER3", "TIER4", "TOP")


def compute_tier_durations(
    subscriptions: DataFrame,
    products: DataFrame,
    as_of: datetime,
    tiers: Sequence[str] = TIER_ORDER,
) -> DataFrame:
    """Compute each member's ``days`` in each ``tier`` and whether they upgraded (``moved``).

    ``tiers`` lists product codes, lowest first. A duration runs from the first subscription to the
    tier, regardless of its later status, to the first subscription to any higher tier, or else the
    as-of date. A tier is omitted if the member had reached a higher one by its entry date.
    """
    code = F.col("product_code")
    start_date = F.col("start_date")
    entry_dates = [F.to_date(F.min(F.when(code == tier, start_date))) for tier in tiers]
    intervals = (
        F.struct(
            F.lit(tier).alias("tier"),
            entry_dates[index].alias("entered"),
            F.array_min(F.array(*entry_dates[index + 1 :])).alias("left"),
        )
        for index, tier in enumerate(tiers[:-1])
    )
    entry_date = F.col("entered")
    exit_date = F.col("left")
    return (
        subscriptions.filter(
            F.isnotnull("uid") & (start_date < F.date_add(date_lit(as_of), 1))
        )
        .join(
            broadcast_dimension(products.filter(code.isin(list(tiers)))), "product_id"
        )
        .groupBy("uid")
        .agg(F.array(*intervals).alias("stays"))
        .select("uid", F.inline("stays"))
        .filter(
            entry_date.isNotNull() & (exit_date.isNull() | (exit_date > entry_date))
        )
        .select(
            "uid",
            "tier",
            F.datediff(F.coalesce(exit_date, date_lit(as_of)), entry_date).alias(
                "days"
            ),
            exit_date.isNotNull().alias("moved"),
        )
    )


def estimate_upgrade_curves(durations: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of members upgraded, by tier and days elapsed.

    Members are aggregated by duration first, so each window partition holds one row per day.
    """
    counts = durations.groupBy("tier", "days").agg(
        F.count_if("moved").alias("upgraded"),
        F.count_if(~F.col("moved")).alias("censored"),
    )
    window = Window.partitionBy("tier")
    at_risk = F.sum(F.col("upgraded") + F.col("censored")).over(
        window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - safe_divide("upgraded", "at_risk")).over(
        window.orderBy("days")
    )
    return counts.withColumn("at_risk", at_risk).select(
        "tier",
        "days",
        "at_risk",
        "upgraded",
        "censored",
        (1 - survival).alias("upgraded_share"),
    )
