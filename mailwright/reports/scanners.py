"""Distinguish automated link-scanner click bursts from human clicks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailwright.functions.dates import to_epoch_micros
from mailwright.functions.numbers import total
from mailwright.operators.joins import lookup_join
from mailwright.rules import EmailRules

_CLICK_TIME_KEY = ["user_id", "issue_id", "click_ts"]
_SPANS_PER_BLOCK = 4


def detect_click_bursts(
    clicks: DataFrame, burst_clicks: int, burst_seconds: int
) -> DataFrame:
    """Return each distinct user, issue and timestamp that falls within a click burst.

    A burst is at least ``burst_clicks`` clicks within ``burst_seconds``, counting each link once
    per timestamp. Clicks are partitioned into time blocks that overlap by the burst duration, so
    a task needs only a few minutes of a user's clicks, however active the user is.
    """
    if burst_clicks < 1 or burst_seconds < 0:
        raise ValueError(
            "a burst needs at least one click, and cannot take less than no time"
        )
    span_micros = burst_seconds * 1_000_000
    time = F.col("time")
    block_width = F.lit(max(_SPANS_PER_BLOCK * span_micros, 1))
    block_starts = F.array(
        *(ts - F.pmod(ts, block_width) for ts in (time, time - span_micros))
    )

    # Running totals take constant time per row regardless of frame size; sliding frames do not.
    block_window = Window.partitionBy("user_id", "issue_id", "block").orderBy("time")
    running_window, lookahead_window = (
        block_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, span_micros)
    )
    span_clicks = (
        F.sum("links").over(lookahead_window)
        - F.sum("links").over(running_window)
        + F.col("links")
    )
    return (
        clicks.dropna(subset=_CLICK_TIME_KEY)
        .groupBy(*_CLICK_TIME_KEY)
        .agg(F.count_distinct(F.struct("link_id")).alias("links"))
        .withColumn("time", to_epoch_micros("click_ts"))
        .withColumn("block", F.explode(F.array_distinct(block_starts)))
        .withColumn(
            "burst_ends", F.when(span_clicks >= burst_clicks, time + span_micros)
        )
        .withColumn("in_burst", time <= F.max("burst_ends").over(running_window))
        .filter("in_burst")
        .select(*_CLICK_TIME_KEY)
        .distinct()
    )


def with_scanner_flag(
    clicks: DataFrame, burst_clicks: int, burst_seconds: int
) -> DataFrame:
    """Add ``is_scanner``, which is always false for rows with a null user, issue or timestamp."""
    bursts = detect_click_bursts(clicks, burst_clicks, burst_seconds).withColumn(
        "burst", F.lit(True)
    )
    flagged = lookup_join(clicks, bursts, _CLICK_TIME_KEY, "left")
    return flagged.select(*clicks.columns, F.isnotnull("burst").alias("is_scanner"))


def summarize_scanner_impact(
    flagged_clicks: DataFrame,
    captures: DataFrame,
    filtered_captures: DataFrame,
    rules: EmailRules,
) -> DataFrame:
    """Count rows, clickers, objectors and captures per issue, with and without scanner rows."""

    def count_distinct_users(df: DataFrame, id_column: str, name: str) -> DataFrame:
        by_user = df.dropna(subset=id_column).groupBy("issue_id", id_column)
        by_issue = by_user.agg(F.max(~F.col("is_scanner")).alias("is_real")).groupBy(
            "issue_id"
        )
        return by_issue.agg(
            F.count("*").alias(name), F.count_if("is_real").alias(f"kept_{name}")
        )

    negative_feedback = flagged_clicks.filter(
        F.col("url").contains(rules.negative_feedback_marker)
    )
    metric_dfs = [
        flagged_clicks.groupBy("issue_id").agg(
            F.count("*").alias("click_rows"),
            F.count_if("is_scanner").alias("scanner_rows"),
        ),
        count_distinct_users(flagged_clicks, "user_id", "clickers"),
        count_distinct_users(negative_feedback, "customer_id", "objectors"),
        captures.groupBy("issue_id").agg(F.count("*").alias("captures")),
        filtered_captures.groupBy("issue_id").agg(F.count("*").alias("kept_captures")),
    ]
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
    )
    return unioned.groupBy("issue_id").agg(
        *(total(n).alias(n) for n in unioned.columns[1:])
    )
