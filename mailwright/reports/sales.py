"""Sales reports built from the upstream order report and directly from the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions.logic import flag
from mailwright.functions.members import is_mailable
from mailwright.functions.numbers import CASH_TYPE, total_cash
from mailwright.functions.text import contains_ignore_case
from mailwright.operators.joins import broadcast_dimension, skew_join
from mailwright.operators.updates import attach
from mailwright.rules import PromotionFilter
from mailwright.sources.schemas import PAYMENT, REFUND

# Description markers that identify sales-window orders. The summaries match any mention;
# the comparison dashboards require the tag written at checkout.
WINDOW_MENTION = "window"
WINDOW_TAG = "window&"

DAILY_SALES_KEY = ("order_day", "product_id", "treatment")


def filter_sales_window_orders(
    orders: DataFrame, marker: str = WINDOW_TAG
) -> DataFrame:
    """Return orders whose description contains the sales-window marker, ignoring case."""
    return orders.filter(contains_ignore_case("description", marker))


def aggregate_member_purchases(orders: DataFrame) -> DataFrame:
    """Sum ``net_orders`` and ``cash`` per campaign and uid; flag ``bought`` if net orders > 0."""
    return orders.groupBy("campaign", "uid").agg(
        F.sum("orders").alias("net_orders"),
        total_cash("cash").alias("cash"),
        flag(F.sum("orders") > 0).alias("bought"),
    )


def with_purchases(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``bought`` and ``cash`` to ``get_campaign_members`` rows, both 0 if without orders."""
    purchases = aggregate_member_purchases(orders).drop("net_orders")
    return attach(members, purchases, zero=["bought", "cash"], on=["campaign", "uid"])


def buyers(orders: DataFrame, campaign: str) -> DataFrame:
    """Return ``uid`` and ``net_orders`` for a campaign's buyers with more sales than refunds."""
    purchases = aggregate_member_purchases(orders.filter(F.col("campaign") == campaign))
    return purchases.filter(F.col("bought") == 1).select("uid", "net_orders")


def buyer_accounts(orders: DataFrame, accounts: DataFrame, campaign: str) -> DataFrame:
    """Return one row per campaign buyer and email address, keeping buyers with no address."""
    with_emails = attach(buyers(orders, campaign), accounts)
    return with_emails.select(
        "uid", "net_orders", F.explode_outer("emails.account_id").alias("account_id")
    )


def order_summary(
    orders: DataFrame, members: DataFrame, marker: str = WINDOW_MENTION
) -> DataFrame:
    """Join sales-window orders to the buyer's treatment and offer from ``get_campaign_members``."""
    labels = members.select("campaign", "uid", "treatment", "offer")
    labelled = skew_join(
        filter_sales_window_orders(orders, marker), labels, ["campaign", "uid"]
    )
    return labelled.select(*orders.columns, "treatment", "offer")


def cohort_sales(
    audience: DataFrame, accounts: DataFrame, orders: DataFrame, cohort: str, offer: str
) -> DataFrame:
    """Sum orders and cash by product and description for cohort members mailed the given offer.

    Orders count once for each time their buyer is listed in the cohort.
    """
    listing_count = F.array_size(F.filter("cohorts", lambda name: name == cohort))
    members = (
        accounts.select("uid", listing_count.alias("listings"))
        .filter(F.col("listings") > 0)
        .join(
            audience.filter(is_mailable() & (F.col("offer") == offer)),
            "uid",
            "left_semi",
        )
    )
    return (
        orders.groupBy("uid", "product_name", "description")
        .agg(F.sum("orders").alias("orders"), F.sum("cash").alias("cash"))
        .join(members, "uid")
        .groupBy("product_name", "description")
        .agg(
            F.sum(F.col("orders") * F.col("listings")).alias("orders"),
            F.sum(F.col("cash") * F.col("listings")).cast(CASH_TYPE).alias("cash"),
        )
    )


def is_payment() -> Column:
    return F.col("transaction_name") == "Payment"


def is_promoted(promotions: PromotionFilter) -> Column:
    name = F.col("promotion_name")
    return contains_ignore_case(name, promotions.include) & ~name.contains(
        promotions.exclude
    )


def get_campaign_payments(
    ledger: DataFrame,
    products: DataFrame,
    start_date: date | None,
    promotions: PromotionFilter,
) -> DataFrame:
    """Return booked payments for catalog products under a campaign's promotions.

    The ``uid`` column identifies the buyer.
    """
    is_booked = F.col("transaction_id").isNotNull() & (
        F.col("order_date") >= F.lit(start_date)
    )
    return (
        ledger.filter(is_payment() & is_promoted(promotions) & is_booked)
        .join(broadcast_dimension(products), "product_id", "left_semi")
        .withColumnRenamed("deliver_to_uid", "uid")
    )


def live_sales(
    payments: DataFrame,
    products: DataFrame,
    subscriptions: DataFrame,
    audience: DataFrame,
    start_date: date | None,
) -> DataFrame:
    """Sum pre-tax cash from ``get_campaign_payments`` per invoice item and candidate subscription.

    The cash repeats for each of the buyer's subscriptions to the product since the start date.
    Ledger lines are aggregated before the join, so split and repeated payments add no fan-out.
    """
    sale_columns = [
        "order_date",
        "invoice_item_id",
        "promotion_offer_id",
        "promotion_name",
        "unit_price",
        "transaction_name",
    ]
    join_keys = ["uid", "product_id"]
    sales = payments.groupBy(
        *join_keys, "placed_by_uid", *sale_columns, "source_description"
    ).agg(F.sum("amount_before_taxes").cast(CASH_TYPE).alias("cash"))
    new_subscriptions = subscriptions.filter(F.col("start_date") >= F.lit(start_date))
    return (
        skew_join(
            new_subscriptions.select(*join_keys, "subscription_id"),
            sales,
            join_keys,
            "right",
        )
        .join(audience.select("uid", "treatment"), "uid", "left")
        .join(broadcast_dimension(products), "product_id")
        .select(
            "uid",
            "placed_by_uid",
            "treatment",
            "product_id",
            "product_name",
            *sale_columns,
            "subscription_id",
            "source_description",
            "cash",
        )
    )


def daily_sales(payments: DataFrame, audience: DataFrame) -> DataFrame:
    """Count and sum ``get_campaign_payments`` rows per day, product and buyer treatment."""
    order_day = F.to_date("order_date").alias("order_day")
    buyer_totals = payments.groupBy("uid", order_day, "product_id").agg(
        F.count("*").alias("payments"), F.sum("amount_before_taxes").alias("cash")
    )
    return add_up_daily_sales(attach(buyer_totals, audience.select("uid", "treatment")))


def add_up_daily_sales(totals: DataFrame) -> DataFrame:
    """Roll up per-buyer or per-batch partial totals by day, product and treatment."""
    return totals.groupBy(*DAILY_SALES_KEY).agg(
        F.sum("payments").alias("payments"), F.sum("cash").cast(CASH_TYPE).alias("cash")
    )


def ledger_order_reconciliation(
    orders: DataFrame, ledger: DataFrame, promotion: str = WINDOW_MENTION
) -> DataFrame:
    """Reconcile reported cash with payments net of refunds, per reported or promoted order item."""
    report_totals = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id").alias("order_item_id"))
        .agg(total_cash("cash").alias("reported_cash"))
    )
    txn_type = F.col("txn_type")
    amount = F.col("amount_before_taxes")
    signed_amount = F.when(txn_type == PAYMENT, amount).when(
        txn_type == REFUND, -amount
    )
    ledger_totals = (
        ledger.filter(F.col("order_item_id").isNotNull())
        .groupBy("order_item_id")
        .agg(
            total_cash(signed_amount).alias("ledger_cash"),
            F.bool_or(contains_ignore_case("promotion_name", promotion)).alias(
                "promoted"
            ),
        )
    )
    reported_cash = F.col("reported_cash")
    ledger_cash = F.col("ledger_cash")
    difference = F.coalesce(reported_cash, F.lit(0)) - F.coalesce(ledger_cash, F.lit(0))
    outcome = (
        F.when(ledger_cash.isNull(), "report_only")
        .when(reported_cash.isNull(), "ledger_only")
        .when(reported_cash == ledger_cash, "matched")
        .otherwise("different")
    )
    return (
        report_totals.join(ledger_totals, "order_item_id", "full")
        .filter(reported_cash.isNotNull() | F.col("promoted"))
        .select(
            "order_item_id",
            reported_cash,
            ledger_cash,
            difference.cast(CASH_TYPE).alias("difference"),
            outcome.alias("outcome"),
        )
    )
