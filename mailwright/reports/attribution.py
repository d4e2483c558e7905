"""Attribute sales to emails by link source code or by the buyer's click history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.functions.dates import days
from mailwright.functions.numbers import CASH_TYPE
from mailwright.operators.joins import HotKeys, broadcast_dimension, skew_join
from mailwright.operators.timeline import (
    compute_event_spans,
    filter_lookback_events,
    find_nearest_events,
)
from mailwright.reports.sales import is_payment, is_promoted
from mailwright.rules import PromotionFilter
from mailwright.sources.scratch import checkpoint, stage

LOOKBACK_DAYS = 7
MATCH_KEY = ("order_item_id", "uid", "issue_id")


def issue_sources(clicks: DataFrame, link_tag: str) -> DataFrame:
    """Return the distinct source codes per issue from clicked links with a campaign's tag."""
    tagged_clicks = clicks.filter(F.col("utm_campaign") == link_tag)
    return tagged_clicks.select("issue_id", "source_code").dropna().distinct()


def email_order_attribution(
    sends: DataFrame, issues: DataFrame, source_codes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the recipient's order totals for each send and each source code of its issue.

    Attribution requires no click and ignores order timing. A code shared by two issues credits
    both, and duplicate sends multiply the totals, so ``cash`` is not additive across rows. Sends
    and orders are pre-aggregated and then multiplied, which gives the same totals as a
    many-to-many join without the row explosion.
    """
    send_cols = ["uid", "opened", "clicked"]
    order_totals = orders.groupBy("uid", "source_code").agg(
        F.sum("orders").alias("orders"), F.sum("cash").alias("cash")
    )
    return (
        sends.groupBy("send_date", "issue_id", *send_cols)
        .agg(F.count("*").alias("copies"))
        .join(broadcast_dimension(stage(source_codes)), "issue_id", "left")
        .join(order_totals, ["uid", "source_code"], "left")
        .join(broadcast_dimension(issues), "issue_id")
        .select(
            "send_date",
            "issue_id",
            "issue_name",
            "subject",
            *send_cols,
            "source_code",
            (F.col("orders") * F.col("copies")).alias("orders"),
            (F.col("cash") * F.col("copies")).cast(CASH_TYPE).alias("cash"),
        )
    )


def last_click_attribution(
    ledger: DataFrame,
    clicks: DataFrame,
    promotions: PromotionFilter = PromotionFilter(),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each promoted payment once, with the buyer's last click in the lookback window."""
    payments = checkpoint(
        ledger.filter(is_payment() & is_promoted(promotions))
        .groupBy(
            "order_item_id",
            F.col("deliver_to_uid").alias("uid"),
            F.col("order_date").alias("ts"),
        )
        .agg(F.sum("amount_before_taxes").cast(CASH_TYPE).alias("cash"))
    )
    orders = payments.select("uid", "ts").dropna()
    recent_clicks = filter_lookback_events(
        orders, get_email_clicks(clicks), ["uid"], lookback_days
    )
    last_clicks = (
        find_nearest_events(orders, recent_clicks, ["uid"])
        .filter(F.col("before.ts") >= F.col("ts") - days(lookback_days))
        .select("uid", "ts", "before.issue_id", F.col("before.ts").alias("click_ts"))
    )
    return skew_join(payments, last_clicks, ["uid", "ts"], "left").select(
        "order_item_id",
        "uid",
        F.col("ts").alias("order_date"),
        "cash",
        "issue_id",
        "click_ts",
    )


def get_email_clicks(clicks: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``uid``, ``ts``, ``issue_id`` and ``extra_cols``, dropping clicks with any null."""
    renamed = clicks.withColumnsRenamed({"user_id": "uid", "click_ts": "ts"})
    return renamed.select("uid", "ts", "issue_id", *extra_cols).dropna()


def get_payments_with_source_code(ledger: DataFrame) -> DataFrame:
    """Return payments with non-null ``uid``, ``ts``, ``order_item_id`` and ``source_code``."""
    payments = ledger.filter(is_payment()).withColumnsRenamed(
        {"deliver_to_uid": "uid", "order_date": "ts"}
    )
    return payments.select("uid", "ts", "order_item_id", "source_code").dropna()


def find_clicks_before_payments(
    payments: DataFrame, clicks: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the buyer's first and last click in the lookback window per order item and issue.

    Clicks must match the order's source code. Expects the output of
    ``get_payments_with_source_code`` and ``get_email_clicks``, both including ``source_code``.
    """
    join_keys = ["uid", "source_code"]
    payments = checkpoint(payments.distinct())
    spans = compute_event_spans(
        payments.select(*join_keys, "ts"), clicks, join_keys, "issue_id", lookback_days
    )
    renamed = spans.withColumnsRenamed(
        {"first_ts": "first_click_ts", "last_ts": "last_click_ts"}
    )
    matched = HotKeys.of(payments, [*join_keys, "ts"]).join(
        payments, renamed, spread_by="order_item_id"
    )
    return merge_click_spans(matched, *MATCH_KEY)


def merge_click_spans(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Aggregate to one row per key, with the earliest first click and the latest last click."""
    return spans.groupBy(*key_cols).agg(
        F.min("first_click_ts").alias("first_click_ts"),
        F.max("last_click_ts").alias("last_click_ts"),
    )
