"""Filters and lookups for the campaign calendar."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailwright.functions.dates import date_lit
from mailwright.functions.text import contains_ignore_case
from mailwright.operators.joins import broadcast_dimension


def filter_campaigns_by_series(campaigns: DataFrame, series: str) -> DataFrame:
    """Return campaigns whose name contains ``series`` (case-insensitive)."""
    return campaigns.filter(contains_ignore_case("campaign_name", series))


def filter_past_year_campaigns(
    campaigns: DataFrame, as_of: datetime, except_tag: str
) -> DataFrame:
    """Return campaigns whose list build started at most a year ago, excluding ``except_tag``."""
    is_recent = F.col("list_build_start_date") >= F.add_months(date_lit(as_of), -12)
    return campaigns.filter(is_recent & (F.col("email_name") != except_tag))


def with_comparison_campaigns(selected: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the ``comparison_1`` and ``comparison_2`` campaign codes, where configured."""
    for i in (1, 2):
        codes = campaigns.select("sales_campaign_id", "campaign").toDF(
            "id", f"comparison_{i}"
        )
        join_cond = (F.col("has_comparison") == 1) & (
            F.col(f"comparison_id_{i}") == F.col("id")
        )
        selected = selected.join(codes, join_cond, "left").drop("id")
    return selected


def recent_campaigns(
    campaigns: DataFrame, count: int, series: str | None = None
) -> DataFrame:
    """Return the latest ``count`` campaigns, optionally for one series; ``place`` 1 is newest."""
    candidates = (
        campaigns if series is None else filter_campaigns_by_series(campaigns, series)
    )
    newest_first = F.desc("sales_campaign_id")
    latest = candidates.orderBy(newest_first).limit(count)
    ranked = latest.withColumn(
        "place", F.row_number().over(Window.orderBy(newest_first))
    )
    return with_comparison_campaigns(ranked, campaigns)


def get_campaign_members(audiences: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the campaigns' audience rows, with the ``campaign`` code used to join to orders."""
    codes = campaigns.select("sales_campaign_id", "campaign")
    return audiences.join(broadcast_dimension(codes), "sales_campaign_id")
