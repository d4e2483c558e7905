"""Month-over-month state transitions in the subscriber base.

Subscriptions are never exploded into monthly rows. Each yields up to two events, from which a
member's state transitions are derived. Members whose state is unchanged are counted from running
totals of those transitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailwright.functions.logic import first_matching_case, flag
from mailwright.operators.joins import broadcast_dimension
from mailwright.reports.upgrades import TIER_ORDER
from mailwright.sources.schemas import ACTIVE_STATUS

OTHER, FORMER, NONE = "other", "former", "none"


def subscriber_movement(
    subscriptions: DataFrame,
    products: DataFrame,
    end_date: date,
    tiers: Sequence[str] = TIER_ORDER,
) -> DataFrame:
    """Count members by opening and closing state for each month through that of ``end_date``.

    The state is the highest of ``tiers`` with an active subscription. Otherwise it is 'other' for
    any other active subscription, 'former' after the last one, and 'none' before the first.
    """
    month = F.col("month")
    members = F.col("members")
    last_month = 12 * end_date.year + end_date.month - 1
    transitions = (
        find_state_changes(subscriptions, products, tiers)
        .filter(month <= last_month)
        .groupBy("month", "from_state", "to_state")
        .agg(F.count("*").alias("members"))
    )
    # Outflows reduce a state's retained count in the same month; inflows add to it from the next.
    flows = transitions.select("from_state", month, -members).union(
        transitions.select("to_state", month + 1, members)
    )
    window = Window.partitionBy("state").orderBy("month")
    interval_end = F.lead(month, 1, last_month + 1).over(window) - 1
    retained = (
        flows.toDF("state", "month", "change")
        .filter((F.col("state") != NONE) & (month <= last_month))
        .groupBy("state", "month")
        .agg(F.sum("change").alias("change"))
        .withColumns({"members": F.sum("change").over(window), "until": interval_end})
        .filter(members > 0)
        .select(F.explode(F.sequence(month, "until")), "state", "state", members)
    )
    month_start = F.make_date(
        F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)) + 1, F.lit(1)
    )
    return transitions.union(retained).withColumn("month", month_start)


def find_state_changes(
    subscriptions: DataFrame, products: DataFrame, tiers: Sequence[str] = TIER_ORDER
) -> DataFrame:
    """Return each ``uid`` and ``month`` (indexed from year 0) whose start and end states differ."""
    states = [*reversed(tiers), OTHER]
    code = F.col("product_code")
    start = F.col("start_date")
    end = F.col("ended")
    is_active = F.col("status").eqNullSafe(ACTIVE_STATUS)
    was_active = ~is_active & (end > start)
    # A never-active subscription still emits a start event with step 0, making its member 'former'.
    start_event = F.struct(
        _to_month_index(start).alias("month"),
        flag(is_active | was_active).alias("step"),
    )
    end_event = F.struct(_to_month_index(end).alias("month"), F.lit(-1).alias("step"))
    events = (
        subscriptions.dropna(subset=["uid", "start_date"])
        .join(
            broadcast_dimension(products.select("product_id", code)),
            "product_id",
            "left",
        )
        .withColumn("ended", F.least("end_date", "date_modified"))
        .select(
            "uid",
            F.when(code.isin(list(tiers)), code).otherwise(OTHER).alias("state"),
            F.inline(
                F.when(was_active, F.array(start_event, end_event)).otherwise(
                    F.array(start_event)
                )
            ),
        )
    )
    delta_cols = {f"steps_{i}": state for i, state in enumerate(states)}
    monthly_deltas = events.groupBy("uid", "month").agg(
        *(
            F.sum(F.when(F.col("state") == s, F.col("step"))).alias(col)
            for col, s in delta_cols.items()
        )
    )
    window = Window.partitionBy("uid").orderBy("month")
    active_state = first_matching_case(
        (s, F.sum(col).over(window) > 0) for col, s in delta_cols.items()
    )
    return (
        monthly_deltas.select(
            "uid", "month", F.coalesce(active_state, F.lit(FORMER)).alias("to_state")
        )
        .withColumn("from_state", F.lag("to_state", 1, NONE).over(window))
        .filter(F.col("from_state") != F.col("to_state"))
    )


def _to_month_index(ts: Column) -> Column:
    """Convert a timestamp to a month index. The exact start of a month maps to the previous one."""
    is_month_start = ts == F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")
    return 12 * F.year(ts) + F.month(ts) - 1 - flag(is_month_start)
