"""Reports that measure a campaign against its two comparison campaigns.

The three campaigns are rows of a small role table, so each large table is joined once instead of
running the same query three times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailwright.functions.members import attribute
from mailwright.functions.numbers import CASH_TYPE, total, total_cash
from mailwright.operators.joins import HotKeys, lookup_join_stored
from mailwright.operators.updates import attach, update_where
from mailwright.reports.campaigns import with_comparison_campaigns
from mailwright.reports.sales import filter_sales_window_orders
from mailwright.rules import Relabel
from mailwright.session import side_by_side
from mailwright.sources.scratch import literal_frame, stage

MAIN_ROLE = "Main"
_MEMBER_KEY = ["campaign", "uid"]
_ORDER_COLUMNS = (
    "sales_day_num",
    "orders",
    "cash",
    "product_name",
    "description",
    "channel",
    "vehicle",
    "source_code",
    "source_description",
    "promo_guid",
)
_PROMOTION_COLUMNS = ("promotion_offer_id", "offer_name", "tags_json", "unit_price")


@dataclass(frozen=True)
class Comparison:
    """The campaigns in the roles 'Main', 'Comp1' and 'Comp2'. Roles may be empty or share a campaign."""

    roles: DataFrame
    codes: list[str]
    ids: list[int]

    @classmethod
    def of(cls, campaigns: DataFrame, code: str, required: bool = False) -> Comparison:
        """Look up a campaign's roles. With ``required``, they are empty if it has no comparison."""
        main_campaign = campaigns.filter(F.col("campaign") == code)
        if required:
            main_campaign = main_campaign.filter(F.col("has_comparison") == 1)
        by_role = with_comparison_campaigns(main_campaign, campaigns).select(
            F.col("campaign").alias("main_campaign"),
            F.col("campaign").alias(MAIN_ROLE),
            F.col("comparison_1").alias("Comp1"),
            F.col("comparison_2").alias("Comp2"),
        )
        roles = (
            by_role.unpivot("main_campaign", None, "campaign_type", "campaign")
            .join(campaigns, "campaign")
            .select(
                "main_campaign",
                "campaign_type",
                "campaign",
                "sales_campaign_id",
                F.datediff("start_date", "list_build_start_date").alias(
                    "list_build_days"
                ),
            )
        )
        rows = roles.collect()
        return cls(
            literal_frame(campaigns.sparkSession, rows, roles.schema),
            [row.campaign for row in rows],
            [row.sales_campaign_id for row in rows],
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose ``campaign`` code is in this comparison."""
        return df.filter(F.col("campaign").isin(self.codes))

    def members(self, audiences: DataFrame) -> DataFrame:
        """Return the profiled audience members for each role."""
        in_scope = (
            F.col("sales_campaign_id").isin(self.ids) & F.col("profile").isNotNull()
        )
        return audiences.filter(in_scope).join(
            F.broadcast(self.roles), "sales_campaign_id"
        )


@dataclass(frozen=True)
class PromotedOrders:
    """A comparison's sales-window orders with their promotions, and the hot keys among ``buyers``."""

    rows: DataFrame
    buyers: HotKeys

    @classmethod
    def of(
        cls, comparison: Comparison, orders: DataFrame, ledger: DataFrame
    ) -> PromotedOrders:
        sales = stage(filter_sales_window_orders(comparison.rows_of(orders)))
        with side_by_side(orders.sparkSession) as submit:
            hot_orders, hot_buyers = (
                submit(HotKeys.of, sales, key) for key in (["order_id"], _MEMBER_KEY)
            )
            # Filter the ledger to these orders before its large tags column is shuffled.
            line_items = ledger.select(
                F.col("order_item_id").alias("order_id"), *_PROMOTION_COLUMNS
            )
            promotions = lookup_join_stored(
                line_items, sales.select("order_id"), ["order_id"], "left_semi"
            )
        joined = hot_orders.result().join(sales, promotions.distinct(), "left")
        return cls(joined.withColumn("order_uid", F.col("uid")), hot_buyers.result())


def capture_comparison(
    comparison: Comparison, audiences: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return one row per role and profiled member, with the capture day (null if not captured)."""
    members = _with_captures(comparison.members(audiences), captures)
    return members.select(*_member_columns(), "capture_uid", "days_since_lb_start")


def order_comparison(
    comparison: Comparison,
    audiences: DataFrame,
    captures: DataFrame,
    orders: PromotedOrders,
    relabel: Relabel = Relabel(),
) -> DataFrame:
    """Join each role's profiled members to sales-window orders and promotions, keeping non-buyers."""
    members = _with_captures(comparison.members(audiences), captures)
    is_mislabelled = (
        (F.col("campaign_type") == MAIN_ROLE)
        & F.col("treatment").contains(relabel.containing)
        & (F.col("level") == relabel.level)
    )
    members = members.withColumn("level", attribute("level"))
    members = update_where(members, is_mislabelled, {"treatment": relabel.treatment})
    return orders.buyers.join(orders.rows, members, "right").select(
        *_member_columns(),
        "level",
        "capture_uid",
        "order_uid",
        *_ORDER_COLUMNS,
        *_PROMOTION_COLUMNS,
    )


def campaign_pacing(
    comparison: Comparison, audiences: DataFrame, captures: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute daily and cumulative captures, orders and cash per role. Day 1 is list-build start."""
    member_captures = captures.select(
        *_MEMBER_KEY, "days_since_lb_start", F.lit(1).alias("captures")
    )
    member_sales = (
        filter_sales_window_orders(comparison.rows_of(orders))
        .groupBy(*_MEMBER_KEY, "sales_day_num")
        .agg(F.sum("orders").alias("orders"), F.sum("cash").alias("cash"))
    )
    day_number = F.coalesce(
        "days_since_lb_start", F.col("sales_day_num") + F.col("list_build_days")
    )
    daily_totals = (
        member_captures.unionByName(member_sales, allowMissingColumns=True)
        .join(comparison.members(audiences), _MEMBER_KEY)
        .filter(day_number.isNotNull())
        .groupBy("campaign_type", day_number.alias("day_num"))
        .agg(
            total("captures").alias("captures"),
            total("orders").alias("orders"),
            total_cash("cash").alias("cash"),
        )
    )
    window = Window.partitionBy("campaign_type").orderBy("day_num")
    return daily_totals.withColumns(
        {
            "running_captures": F.sum("captures").over(window),
            "running_orders": F.sum("orders").over(window),
            "running_cash": F.sum("cash").over(window).cast(CASH_TYPE),
        }
    )


def _with_captures(members: DataFrame, captures: DataFrame) -> DataFrame:
    capture_days = captures.select(
        *_MEMBER_KEY, F.col("uid").alias("capture_uid"), "days_since_lb_start"
    )
    return attach(members, capture_days, on=_MEMBER_KEY)


def _member_columns() -> list[Column | str]:
    return [
        "main_campaign",
        F.col("campaign").alias("reference_campaign"),
        "campaign_type",
        F.col("uid").alias("audience_uid"),
        "profile.*",
        "offer",
        "treatment",
    ]
