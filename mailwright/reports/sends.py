"""Campaign email sends and engagement funnel reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailwright.functions.emails import campaign_tag, is_campaign_email
from mailwright.functions.logic import flag
from mailwright.operators import bitmaps
from mailwright.operators.joins import broadcast_dimension
from mailwright.rules import EmailRules

FUNNEL_KEY = ("issue_id", "send_date")
FUNNEL_STAGES = ("recipients", "openers", "clickers")


def get_campaign_issues(issues: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return issues tagged with one of the given campaigns, adding the lowercase ``tag``."""
    tags = campaigns.select(F.lower("email_name").alias("tag"))
    return issues.withColumn("tag", F.lower(campaign_tag())).join(
        tags, "tag", "left_semi"
    )


def campaign_sends(
    campaigns: DataFrame,
    issues: DataFrame,
    activity: DataFrame,
    rules: EmailRules = EmailRules(),
) -> DataFrame:
    """Return each ``campaign``'s email activity rows, from its list-build start to its end date.

    Campaigns that share a tag and overlap in time also share sends. The overall date range is
    pushed down as a literal filter, which skips most files when the log is stored in time order.
    """
    min_date, max_date = campaigns.agg(
        F.min("list_build_start_date"), F.max("end_date")
    ).first()
    emails = get_campaign_issues(issues.filter(is_campaign_email(rules)), campaigns)
    send_date = F.col("send_date")
    return (
        activity.filter(send_date.between(F.lit(min_date), F.lit(max_date)))
        .join(broadcast_dimension(emails), "issue_id")
        .join(
            broadcast_dimension(campaigns).withColumn("tag", F.lower("email_name")),
            "tag",
        )
        .filter(send_date.between(F.col("list_build_start_date"), F.col("end_date")))
        .select("campaign", *activity.columns)
    )


def flag_funnel_stages(sends: DataFrame, *keys: str) -> DataFrame:
    """Flag each of the ``FUNNEL_STAGES`` per key and member; all flags are 0 for a null ``uid``."""
    has_uid = F.col("uid").isNotNull()
    return sends.groupBy(*keys, "uid").agg(
        flag(has_uid).alias("recipients"),
        F.max(flag(has_uid & (F.col("opened") == 1))).alias("openers"),
        F.max(flag(has_uid & (F.col("clicked") == 1))).alias("clickers"),
    )


def build_funnel_bitmaps(sends: DataFrame, *keys: str) -> DataFrame:
    """Build per-key bitmaps of the members who reached each of the ``FUNNEL_STAGES``."""
    filters = (F.lit(True), F.col("opened") == 1, F.col("clicked") == 1)
    return bitmaps.build_member_bitmaps(
        sends, keys, dict(zip(FUNNEL_STAGES, filters, strict=True))
    )


def issue_funnel(sends: DataFrame, issues: DataFrame) -> DataFrame:
    """Return exact distinct counts of recipients, openers and clickers per issue and send date."""
    totals = bitmaps.sizes(build_funnel_bitmaps(sends, *FUNNEL_KEY), FUNNEL_KEY)
    return totals.join(issues, "issue_id").select(
        *FUNNEL_KEY, "issue_name", "subject", *FUNNEL_STAGES
    )


def reach_curve(sends: DataFrame) -> DataFrame:
    """Return exact daily and cumulative member counts at each stage, per campaign and send date.

    The log is scanned once. Daily increments are derived from a running union of the bitmaps.
    """
    bucket_window = Window.partitionBy("campaign", "bucket").orderBy("send_date")
    campaign_window = Window.partitionBy("campaign").orderBy("send_date")
    cumulative = {f"{stage}_so_far": stage for stage in FUNNEL_STAGES}
    running_counts = {
        n: F.bitmap_count(F.bitmap_or_agg(s).over(bucket_window))
        for n, s in cumulative.items()
    }
    return (
        build_funnel_bitmaps(sends, "campaign", "send_date")
        .withColumns(
            {stage: F.bitmap_count(stage) for stage in FUNNEL_STAGES} | running_counts
        )
        .withColumns(
            {n: F.col(n) - F.lag(n, 1, 0).over(bucket_window) for n in cumulative}
        )
        .groupBy("campaign", "send_date")
        .agg(*(F.sum(n).alias(n) for n in (*FUNNEL_STAGES, *cumulative)))
        .withColumns({n: F.sum(n).over(campaign_window) for n in cumulative})
    )


def suppressed_but_mailed(members: DataFrame, sends: DataFrame) -> DataFrame:
    """Return suppressed members from ``get_campaign_members`` whom the campaign still emailed."""
    keys = ["campaign", "uid"]
    send_stats = sends.groupBy(*keys).agg(
        F.count_distinct("issue_id").alias("issues"),
        F.min("send_date").alias("first_send_date"),
        F.max("send_date").alias("last_send_date"),
    )
    return (
        members.filter(F.col("can_mail") == 0)
        .select(*keys, "treatment")
        .join(send_stats, keys)
    )
