"""Captures: each member's first content-link click in a campaign's list-build emails.

The send log records that an email was clicked, but not which link. A click counts only when the
click log confirms a click on a content link (not the footer) for the same issue, member and day.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions.emails import is_list_build_email
from mailwright.functions.numbers import CASH_TYPE
from mailwright.functions.text import starts_with_ignore_case
from mailwright.operators.joins import broadcast_dimension, lookup_join_stored
from mailwright.reports.sends import get_campaign_issues, campaign_sends
from mailwright.rules import EmailRules
from mailwright.session import side_by_side
from mailwright.sources.scratch import stage

CAPTURE_KEY = ("campaign", "uid")
CAPTURE_SCHEMA = """
    campaign string, campaign_name string, issue_id bigint, issue_name string, uid bigint,
    days_since_lb_start bigint, click_date date
"""
_CLICK_KEY = ["issue_id", "uid", "click_date"]


def first_click_captures(
    campaigns: DataFrame,
    issues: DataFrame,
    activity: DataFrame,
    clicks: DataFrame,
    rules: EmailRules = EmailRules(),
) -> DataFrame:
    """Return the earliest confirmed click per campaign and member; the lowest issue id wins ties."""
    with side_by_side(clicks.sparkSession) as submit:
        confirmed_future = submit(content_clicks, campaigns, issues, clicks, rules)
        sends = _get_clicked_sends(campaigns, issues, activity, rules)
    return _get_first_confirmed_clicks(
        sends, confirmed_future.result(), campaigns, issues
    )


def get_list_build_emails(
    campaigns: DataFrame, issues: DataFrame, rules: EmailRules
) -> DataFrame:
    """Return the ``issue_id`` of each list-build email in the campaigns, for a broadcast join."""
    emails = get_campaign_issues(issues.filter(is_list_build_email(rules)), campaigns)
    return broadcast_dimension(emails).select("issue_id")


def has_content_alias(rules: EmailRules) -> Column:
    """Match clicks with a content alias. One match classifies the link as content for all members."""
    return starts_with_ignore_case("link_alias", rules.content_alias_prefix)


def content_clicks(
    campaigns: DataFrame,
    issues: DataFrame,
    clicks: DataFrame,
    rules: EmailRules = EmailRules(),
) -> DataFrame:
    """Return each distinct list-build issue, member and day with a content-link click.

    A single scan of the click log finds both the clicks on these emails and the content links.
    """
    emails = get_list_build_emails(campaigns, issues, rules).withColumn(
        "is_wanted", F.lit(True)
    )
    in_scope = F.col("is_wanted")
    is_content = has_content_alias(rules)
    summary = stage(
        clicks.withColumnRenamed("user_id", "uid")
        .join(emails, "issue_id", "left")
        .filter(in_scope | is_content)
        .groupBy(
            "link_id",
            *(F.when(in_scope, F.col(name)).alias(name) for name in _CLICK_KEY),
        )
        .agg(F.max(is_content).alias("is_content"))
    )
    return get_clicks_on_links(
        summary, summary.filter("is_content").select("link_id").distinct()
    )


def get_clicks_on_links(clicks: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct issue, member and day with a click on one of ``links``."""
    valid_clicks = clicks.dropna(subset=_CLICK_KEY)
    return (
        lookup_join_stored(valid_clicks, links, ["link_id"], "left_semi")
        .select(*_CLICK_KEY)
        .distinct()
    )


def build_captures_from_activity(
    campaigns: DataFrame,
    issues: DataFrame,
    activity: DataFrame,
    confirmed_clicks: DataFrame,
    rules: EmailRules = EmailRules(),
) -> DataFrame:
    """Build captures from activity rows and the precomputed output of ``content_clicks``."""
    sends = _get_clicked_sends(campaigns, issues, activity, rules)
    return _get_first_confirmed_clicks(sends, confirmed_clicks, campaigns, issues)


def earliest(captures: DataFrame) -> DataFrame:
    """Keep the earliest row per campaign and member. Unlike a rank, ``min`` aggregates map-side."""
    order_cols = ["click_date", "issue_id"]
    other_cols = [
        name for name in captures.columns if name not in (*CAPTURE_KEY, *order_cols)
    ]
    first_rows = captures.groupBy(*CAPTURE_KEY).agg(
        F.min(F.struct(*order_cols, *other_cols)).alias("first")
    )
    return first_rows.select(*CAPTURE_KEY, "first.*")


def with_merge_action(merged: DataFrame, base: DataFrame) -> DataFrame:
    """Label each capture as 'inserted', 'updated' or 'unchanged' relative to ``base``."""
    click = F.struct("issue_id", "click_date")
    base_click = F.col("before")
    action = (
        F.when(base_click.isNull(), "inserted")
        .when(base_click == click, "unchanged")
        .otherwise("updated")
    )
    joined = merged.join(
        base.select(*CAPTURE_KEY, click.alias("before")), list(CAPTURE_KEY), "left"
    )
    return joined.select(*merged.columns, action.alias("merge_action"))


def capture_summary(captures: DataFrame, members: DataFrame) -> DataFrame:
    """Inner join captures to the output of ``get_campaign_members``, adding treatment and offer."""
    return captures.join(members, list(CAPTURE_KEY)).select(
        *captures.columns, "treatment", "offer"
    )


def control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts and sums per report and campaign for reconciling a dashboard load."""

    def normalize_report(name: str, df: DataFrame) -> DataFrame:
        def first_existing_column(*columns: str) -> Column:
            return next(
                (F.col(column) for column in columns if column in df.columns),
                F.lit(None),
            )

        return df.select(
            F.lit(name).alias("report"),
            first_existing_column("reference_campaign", "campaign").alias("campaign"),
            first_existing_column("audience_uid", "uid").alias("member"),
            first_existing_column("capture_uid", "uid").alias("captured"),
            first_existing_column("days_since_lb_start").cast("bigint").alias("days"),
            first_existing_column("cash").cast(CASH_TYPE).alias("cash"),
        )

    # The captured uid is null or equals the member uid, so one grouping gives both distinct counts.
    return (
        reduce(DataFrame.unionByName, starmap(normalize_report, reports.items()))
        .groupBy("report", "campaign", "member")
        .agg(F.count("*"), F.max("captured"), F.sum("days"), F.sum("cash"))
        .toDF("report", "campaign", "member", "rows", "captured", "days", "cash")
        .groupBy("report", "campaign")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("member").alias("members"),
            F.count("captured").alias("captured"),
            F.sum("days").alias("capture_days"),
            F.sum("cash").cast(CASH_TYPE).alias("cash"),
        )
    )


def has_reported_click() -> Column:
    """Match sends that the send log reports as clicked, which are the candidates for a capture."""
    return F.col("clicked") == 1


def _get_clicked_sends(
    campaigns: DataFrame, issues: DataFrame, activity: DataFrame, rules: EmailRules
) -> DataFrame:
    emails = issues.filter(is_list_build_email(rules))
    sends = campaign_sends(
        campaigns, emails, activity.filter(has_reported_click()), rules
    )
    return sends.select("campaign", *_CLICK_KEY).distinct()


def _get_first_confirmed_clicks(
    sends: DataFrame,
    confirmed_clicks: DataFrame,
    campaigns: DataFrame,
    issues: DataFrame,
) -> DataFrame:
    """Select the first confirmed clicks, joining the name columns last to avoid shuffling them."""
    day_number = F.datediff("click_date", "list_build_start_date").cast("bigint") + 1
    return (
        earliest(sends.join(confirmed_clicks, _CLICK_KEY, "left_semi"))
        .join(broadcast_dimension(campaigns), "campaign")
        .join(broadcast_dimension(issues), "issue_id")
        .select(
            "campaign",
            "campaign_name",
            "issue_id",
            "issue_name",
            "uid",
            day_number.alias("days_since_lb_start"),
            "click_date",
        )
    )
