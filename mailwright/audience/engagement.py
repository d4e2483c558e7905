"""Member engagement metrics: clicks, visits and email sends.

The event logs are the largest tables and can be heavily skewed by a single account, so they are
always reduced to one row per member, with map-side partial aggregation, before joining an audience.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions.dates import date_lit, days, explode_date_range, timestamp_lit
from mailwright.functions.emails import is_series_email
from mailwright.functions.members import is_mailable
from mailwright.functions.text import starts_with_ignore_case
from mailwright.operators.joins import broadcast_dimension, broadcast_if_small
from mailwright.operators.timeline import is_within_date_range
from mailwright.operators.updates import attach
from mailwright.rules import EmailRules, EngagementRules
from mailwright.sources.scratch import checkpoint

ENGAGEMENT_COUNTS = ("clicks", "visits")


def was_clicked() -> Column:
    """Check whether a send was clicked. ``clicked`` is sometimes a count rather than a flag."""
    return F.col("clicked") >= 1


def clicked_sends(activity: DataFrame, issues: DataFrame) -> DataFrame:
    """Return clicked sends that match a known issue."""
    return activity.filter(was_clicked()).join(
        broadcast_dimension(issues), "issue_id", "left_semi"
    )


def member_visits(
    page_views: DataFrame, rules: EngagementRules = EngagementRules()
) -> DataFrame:
    """Return timestamped page views by signed-in members for URLs under ``rules.page_prefix``."""
    return page_views.filter(
        F.col("uid").isNotNull()
        & F.col("event_ts").isNotNull()
        & starts_with_ignore_case("url", rules.page_prefix)
    )


def daily_visits(
    page_views: DataFrame, rules: EngagementRules = EngagementRules()
) -> DataFrame:
    """Return the visit count and last visit timestamp per member and calendar day."""
    return (
        member_visits(page_views, rules)
        .groupBy("uid", F.to_date("event_ts").alias("visit_date"))
        .agg(F.count("*").alias("visits"), F.max("event_ts").alias("last_visit_ts"))
    )


def with_engagement(
    audience: DataFrame,
    activity: DataFrame,
    issues: DataFrame,
    page_views: DataFrame,
    as_of: datetime,
    rules: EngagementRules = EngagementRules(),
) -> DataFrame:
    """Add counts of recent ``clicks`` and ``visits``.

    Clicks are filtered by send time, with a lookback from the as-of timestamp. The visit lookback
    is measured from the start of the as-of date. Neither window has an upper bound.
    """
    clicks = clicked_sends(activity, issues).filter(
        F.col("send_ts") >= timestamp_lit(as_of) - days(rules.click_days)
    )
    visits = member_visits(page_views, rules).filter(
        F.col("event_ts") >= F.date_sub(date_lit(as_of), rules.visit_days)
    )
    return _with_engagement_counts(audience, clicks, visits, ["uid"])


def engagement_backfill(
    audiences: DataFrame,
    campaigns: DataFrame,
    activity: DataFrame,
    issues: DataFrame,
    page_views: DataFrame,
    rules: EngagementRules = EngagementRules(),
) -> DataFrame:
    """Backfill clicks and visits for each audience row as of its campaign's list build start date.

    Each campaign is exploded to one row per lookback day, so events are matched to campaigns by an
    equi-join on the day. The logs are scanned once for all campaigns, and only for those days.
    """
    build_start = F.col("list_build_start_date")
    dated_campaigns = campaigns.filter(build_start.isNotNull())
    campaign_ids = audiences.select("sales_campaign_id").distinct()
    build_dates = checkpoint(
        dated_campaigns.join(campaign_ids, "sales_campaign_id").select(
            "sales_campaign_id", build_start
        )
    )

    def join_lookback_window(
        events: DataFrame, ts_col: str, lookback_days: int
    ) -> DataFrame:
        day = explode_date_range(
            F.date_sub(build_start, lookback_days), lookback_days
        ).alias("day")
        in_window = is_within_date_range(
            ts_col,
            build_dates.select(build_start),
            days_before=lookback_days,
            days_after=-1,
        )
        dated_events = events.filter(in_window).withColumn("day", F.to_date(ts_col))
        return dated_events.join(
            broadcast_if_small(build_dates.select("*", day)), "day"
        )

    clicks = join_lookback_window(
        clicked_sends(activity, issues), "send_ts", rules.click_days
    )
    visits = join_lookback_window(
        member_visits(page_views, rules), "event_ts", rules.visit_days
    )
    members = audiences.join(broadcast_dimension(dated_campaigns), "sales_campaign_id")
    clicks_before_build = clicks.filter(F.col("click_date") < build_start)
    enriched = _with_engagement_counts(
        members, clicks_before_build, visits, ["sales_campaign_id", "uid"]
    )
    return enriched.select("campaign", "uid", *ENGAGEMENT_COUNTS)


def with_series_sends(
    audience: DataFrame,
    activity: DataFrame,
    issues: DataFrame,
    series: str,
    rules: EmailRules = EmailRules(),
) -> DataFrame:
    """Add ``series_sends``, the number of series emails sent to a member. Resends count once."""
    series_issues = issues.filter(is_series_email(series, rules))
    counts = (
        activity.join(broadcast_dimension(series_issues), "issue_id")
        .groupBy("uid")
        .agg(F.count_distinct("issue_name").alias("series_sends"))
    )
    return attach(audience, counts, zero=["series_sends"])


def find_never_emailed_members(
    audience: DataFrame,
    activity: DataFrame,
    issues: DataFrame,
    series: str | None = None,
    rules: EmailRules = EmailRules(),
) -> DataFrame:
    """Return mailable members with no sends, considering only ``series`` if it is given."""
    if series is not None:
        series_issues = issues.filter(is_series_email(series, rules))
        activity = activity.join(
            broadcast_dimension(series_issues), "issue_id", "left_semi"
        )
    send_counts = activity.groupBy("uid").agg(F.count("*").alias("sends"))
    members = attach(
        audience.filter(is_mailable()).select("uid"), send_counts, zero=["sends"]
    )
    return members.filter(F.col("sends") == 0)


def _with_engagement_counts(
    members: DataFrame, clicks: DataFrame, visits: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add click and visit counts in one aggregation, so they share a single shuffle and join."""
    events = clicks.select(*join_keys, F.lit(True).alias("is_click")).unionByName(
        visits.select(*join_keys, F.lit(False).alias("is_click"))
    )
    counts = events.groupBy(*join_keys).agg(
        F.count_if("is_click").alias("clicks"),
        F.count_if(~F.col("is_click")).alias("visits"),
    )
    return attach(members, counts, zero=ENGAGEMENT_COUNTS, on=join_keys)
