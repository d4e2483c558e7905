"""Prorated credit for unused subscription time, which members can apply to an upgrade."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.audience.holdings import filter_active_subscriptions
from mailwright.functions.dates import date_lit
from mailwright.functions.numbers import CASH_TYPE, CREDIT_TYPE
from mailwright.operators.graph import transitive_closure
from mailwright.operators.joins import broadcast_dimension
from mailwright.sources.schemas import CREDIT_APPLIED, PAYMENT, REFUND, REVERSAL
from mailwright.sources.scratch import stage

_PERIOD_COLUMNS = ("subscription_id", "period_id", "period_start", "period_end")


def period_credit(
    ledger: DataFrame,
    subscriptions: DataFrame,
    products: DataFrame,
    as_of: datetime,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Compute unused credit for each current or prepaid period of subscriptions to ``products``.

    The net amount paid for a period is prorated by calendar days and rounded once, at the end. A
    period that starts and ends on the same day has no daily rate, so its credit is null. Periods
    and subscriptions must end after the ``cutoff`` date, which defaults to the as-of date. With an
    earlier cutoff, expired periods have negative ``days_left``.
    """
    as_of_date = date_lit(as_of)
    cutoff_date = date_lit(cutoff or as_of)
    txn_type = F.col("txn_type")
    amount = F.col("amount")
    signed_amount = F.when(txn_type.isin(PAYMENT, CREDIT_APPLIED), amount).when(
        txn_type.isin(REFUND, REVERSAL), -amount
    )
    ledger_entries = ledger.filter(
        (F.col("item_active") == 1)
        & F.col("period_id").isNotNull()
        & (F.col("period_start") != F.col("period_end"))
        & (F.col("period_end") > cutoff_date)
    )
    active_subscriptions = (
        filter_active_subscriptions(subscriptions)
        .filter(F.col("end_date") > cutoff_date)
        .join(broadcast_dimension(products), "product_id", "left_semi")
    )
    # Join before aggregating so a selective product filter can prune the ledger via a broadcast
    # join or Bloom filter, and so AQE can split partitions skewed by a high-volume subscription.
    periods = (
        ledger_entries.join(active_subscriptions, "subscription_id")
        .groupBy(*_PERIOD_COLUMNS, "uid", active_subscriptions["product_id"])
        .agg(F.sum(signed_amount).cast(CASH_TYPE).alias("net_amount"))
    )
    start_date = F.to_date("period_start")
    end_date = F.to_date("period_end")
    total_days = F.datediff(end_date, start_date)
    days_left = F.datediff(end_date, F.greatest(start_date, as_of_date))
    return periods.select(
        *_PERIOD_COLUMNS,
        "uid",
        "product_id",
        "net_amount",
        total_days.alias("total_days"),
        days_left.alias("days_left"),
        F.try_divide(F.col("net_amount") * days_left, total_days)
        .cast(CREDIT_TYPE)
        .alias("credit"),
    )


def bundle_credit(
    ledger: DataFrame,
    subscriptions: DataFrame,
    products: DataFrame,
    as_of: datetime,
    target_code: str,
) -> DataFrame:
    """Aggregate ``periods`` and ``credit`` per member over a bundle's direct components."""
    is_target = F.col("product_code") == target_code
    target_bundle = products.filter(is_target & (F.col("is_active") == 1))
    component_codes = target_bundle.select(
        F.explode("component_codes").alias("product_code")
    )
    components = products.filter(~is_target).join(
        component_codes, "product_code", "left_semi"
    )
    return _totals(period_credit(ledger, subscriptions, components, as_of), "uid")


def nested_bundle_credit(
    ledger: DataFrame, subscriptions: DataFrame, products: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate credit per member and active bundle, including components at any depth."""
    periods = period_credit(ledger, subscriptions, products, as_of)
    bundle_periods = periods.join(
        broadcast_dimension(stage(flatten_bundles(products))), "product_id"
    )
    return _totals(bundle_periods, "uid", "bundle_code")


def flatten_bundles(products: DataFrame) -> DataFrame:
    """Map each active ``bundle_code`` to the ``product_id`` of every direct or nested component."""
    components = products.select(
        F.col("product_id").alias("node"),
        F.explode("component_codes").alias("product_code"),
    )
    product_ids = products.select("product_code", F.col("product_id").alias("peer"))
    bundles = products.filter(F.col("is_active") == 1).select(
        F.col("product_id").alias("node"), F.col("product_code").alias("bundle_code")
    )
    descendants = transitive_closure(components.join(product_ids, "product_code")).join(
        bundles, "node"
    )
    return descendants.select("bundle_code", F.col("peer").alias("product_id"))


def _totals(periods: DataFrame, *group_cols: str) -> DataFrame:
    return (
        periods.filter(F.col("uid").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("periods"),
            F.sum("credit").cast(CREDIT_TYPE).alias("credit"),
        )
    )
