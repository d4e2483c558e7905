"""Send fatigue: opt-out and negative feedback rates by weekly send frequency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailwright.functions.dates import days, truncate_to_week
from mailwright.functions.logic import flag
from mailwright.functions.numbers import safe_divide
from mailwright.operators.joins import skew_join

_SEND_KEY = ["uid", "send_ts", "issue_id"]
_OBJECTION_TYPES = ("opt_out", "negative")


def send_fatigue(
    activity: DataFrame, opt_outs: DataFrame, feedback: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count member-weeks with an objection, grouped by the number of sends in the week.

    An opt-out or ``feedback`` click is attributed to the week of the member's latest send in the
    168 hours up to it. That is either the same week or the previous one, so the first and last
    timestamps per event type and week are sufficient, and events need not be joined to sends.
    """
    sends = activity.select(*_SEND_KEY).dropna().distinct()
    customer_feedback = _aggregate_weekly_spans(
        feedback, "customer_id", "click_ts", "negative"
    )
    weekly_feedback = skew_join(
        accounts.select("uid", "customer_id"), customer_feedback, ["customer_id"]
    )
    weekly_opt_outs = _aggregate_weekly_spans(opt_outs, "uid", "opt_out_ts", "opt_out")
    weekly_events = (
        _aggregate_weekly_spans(sends, "uid", "send_ts", "sent")
        .unionByName(weekly_opt_outs, allowMissingColumns=True)
        .unionByName(weekly_feedback, allowMissingColumns=True)
        .groupBy("uid", "week")
        .agg(
            *(
                F.max(event_type).alias(event_type)
                for event_type in ("sent", *_OBJECTION_TYPES)
            )
        )
    )

    def flag_objection(event_type: str) -> Column:
        before_any_send = F.col("sent").isNull() | (
            F.col(f"{event_type}.first") < F.col("sent.first")
        )
        unattributed_ts = F.when(before_any_send, F.col(f"{event_type}.first"))
        next_week_ts = F.lead(unattributed_ts).over(
            Window.partitionBy("uid").orderBy("week")
        )
        in_same_week = F.col(f"{event_type}.last") >= F.col("sent.first")
        return flag(
            in_same_week | (next_week_ts <= F.col("sent.last") + days(7))
        ).alias(event_type)

    counts = {
        "member_weeks": F.count("*"),
        "opt_out_weeks": F.sum("opt_out"),
        "negative_weeks": F.sum("negative"),
        "objection_weeks": F.sum(F.greatest(*_OBJECTION_TYPES)),
    }
    totals = (
        weekly_events.select("uid", "sent", *map(flag_objection, _OBJECTION_TYPES))
        .filter(F.isnotnull("sent"))
        .groupBy(F.col("sent.rows").alias("weekly_sends"), "uid")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("weekly_sends")
        .agg(
            F.count("*").alias("members"), *(F.sum(name).alias(name) for name in counts)
        )
    )
    # This unpartitioned window stays small: n distinct weekly counts require n * n / 2 sends.
    window = Window.orderBy(F.desc("weekly_sends"))
    cap = F.col("weekly_sends")
    member_weeks = F.col("member_weeks")
    running_sends, running_weeks = (
        F.sum(col).over(window) for col in (cap * member_weeks, member_weeks)
    )
    return totals.select(
        cap,
        member_weeks,
        "members",
        "opt_out_weeks",
        "negative_weeks",
        "objection_weeks",
        safe_divide("opt_out_weeks", "member_weeks").alias("opt_out_rate"),
        safe_divide("negative_weeks", "member_weeks").alias("negative_rate"),
        (running_sends - cap * running_weeks).alias("sends_over_cap"),
    )


def _aggregate_weekly_spans(
    df: DataFrame, key: str, ts_col: str, name: str
) -> DataFrame:
    """Build a struct per key and week of the ``first`` and ``last`` timestamps and ``rows`` count."""
    aggs = (
        F.min(ts_col).alias("first"),
        F.max(ts_col).alias("last"),
        F.count("*").alias("rows"),
    )
    grouped = df.dropna(subset=[key, ts_col]).groupBy(
        key, truncate_to_week(ts_col).alias("week")
    )
    return grouped.agg(F.struct(*aggs).alias(name))
