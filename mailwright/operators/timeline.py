"""As-of lookups that find the nearest events around a timestamp without an all-pairs join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mailwright.functions.dates import days, explode_date_range
from mailwright.operators.joins import HotKeys, lookup_join
from mailwright.operators.ranking import range_partition
from mailwright.sources.scratch import checkpoint, stage


def is_within_date_range(
    time_column: str, timestamps: DataFrame, days_before: int = 0, days_after: int = 0
) -> Column:
    """Check whether ``time_column`` is in the padded date range of single-column ``timestamps``.

    The bounds are literals, so scans can skip event log files outside the range.
    """
    day = F.to_date(timestamps.columns[0])
    min_date, max_date = timestamps.agg(F.min(day), F.max(day)).first()
    start = F.date_sub(F.lit(min_date), days_before)
    end = F.date_add(F.lit(max_date), days_after + 1)
    return (F.col(time_column) >= start) & (F.col(time_column) < end)


def filter_lookback_events(
    lookups: DataFrame, events: DataFrame, by: Sequence[str], lookback_days: int
) -> DataFrame:
    """Keep events on calendar days covered by the lookback window of any lookup for their key."""
    lookback_dates = (
        _with_lookback_days(lookups, lookback_days).select(*by, "day").distinct()
    )
    dated_events = events.withColumn("day", F.to_date("ts"))
    return lookup_join(dated_events, lookback_dates, [*by, "day"], "left_semi").drop(
        "day"
    )


def find_nearest_events(
    lookups: DataFrame, events: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Find the nearest same-key events for each distinct key and ``ts`` in ``lookups``.

    Both inputs must have non-null ``by`` and ``ts`` columns. The result adds ``before``, the latest
    event at or before the timestamp, and ``after``, the earliest at or after it. Each is a struct
    of the event's non-key columns, or null. Timestamp ties go to the event with the lowest values.

    Lookups and events are unioned into one sorted, range-partitioned timeline. One window searches
    within each partition, and a second propagates each partition's first and last events across
    partition boundaries. The work stays linear even when a single key dominates both inputs.
    """
    payload_columns = [name for name in events.columns if name not in (*by, "ts")]
    combined = (
        events.select(*by, "ts", F.struct("ts", *payload_columns).alias("event"))
        .unionByName(
            lookups.select(*by, "ts", F.lit(1).alias("asked")), allowMissingColumns=True
        )
        .groupBy(*by, "ts")
        .agg(F.min("event").alias("event"), F.max("asked").alias("asked"))
    )
    timeline = range_partition(combined, [*by, "ts"])
    partition_keys = [*by, "_slice"]

    within_partition = timeline.withColumns(
        {
            "before": F.max("event").over(
                _cumulative_window(partition_keys, F.asc("ts"))
            ),
            "after": F.min("event").over(
                _cumulative_window(partition_keys, F.desc("ts"))
            ),
        }
    ).filter(F.col("asked") == 1)
    across_partitions = (
        timeline.groupBy(*partition_keys)
        .agg(F.min("event").alias("first"), F.max("event").alias("last"))
        .select(
            *partition_keys,
            F.max("last")
            .over(_cumulative_window(by, F.asc("_slice"), until=-1))
            .alias("earlier"),
            F.min("first")
            .over(_cumulative_window(by, F.desc("_slice"), until=-1))
            .alias("later"),
        )
    )
    return within_partition.join(across_partitions, partition_keys).select(
        *by,
        "ts",
        F.coalesce("before", "earlier").alias("before"),
        F.coalesce("after", "later").alias("after"),
    )


def compute_event_spans(
    lookups: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    group_column: str,
    lookback_days: int,
) -> DataFrame:
    """Return ``first_ts`` and ``last_ts`` of recent events per lookup and ``group_column`` value.

    The window runs from ``lookback_days`` before the lookup timestamp through that timestamp.
    Lookups join to daily aggregates rather than raw events, so the work scales with the output size
    instead of the number of matching pairs. An as-of lookup is needed only when a window boundary
    falls between two events on the same day.
    """
    keys = [*by, group_column]
    lookback = days(lookback_days)
    start, end = F.col("ts") - lookback, F.col("ts")
    first_ts = F.col("first_ts")
    last_ts = F.col("last_ts")
    daily_spans = events.groupBy(*keys, F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    # The join fans out after its shuffle, where adaptive query execution cannot detect the skew.
    lookup_days = _with_lookback_days(checkpoint(lookups.distinct()), lookback_days)
    spans = stage(
        HotKeys.of(lookup_days, [*by, "day"])
        .join(lookup_days, daily_spans, spread_by="ts")
        .filter((last_ts >= start) & (first_ts <= end))
        .groupBy(*keys, "ts")
        .agg(F.min(first_ts).alias("first_ts"), F.max(last_ts).alias("last_ts"))
    )
    is_within_window = (first_ts >= start) & (last_ts <= end)
    boundary_lookups = spans.filter(~is_within_window).select(*keys, "ts")
    if boundary_lookups.isEmpty():
        return spans
    return spans.filter(is_within_window).unionByName(
        _compute_exact_spans(boundary_lookups, events, keys, lookback)
    )


def _compute_exact_spans(
    lookups: DataFrame, events: DataFrame, keys: list[str], lookback: Column
) -> DataFrame:
    """Run a forward as-of lookup from each window's start and a backward one from its end."""
    window_bounds = lookups.withColumn(
        "ts", F.explode(F.array("ts", F.col("ts") - lookback))
    )
    matching_events = lookup_join(
        events.select(*keys, "ts"), lookups.select(*keys).distinct(), keys, "semi"
    )
    nearest = checkpoint(find_nearest_events(window_bounds, matching_events, keys))
    first_events = nearest.select(*keys, F.col("ts") + lookback, "after.ts").toDF(
        *keys, "ts", "first_ts"
    )
    last_events = nearest.select(*keys, "ts", F.col("before.ts").alias("last_ts"))
    spans = lookups.join(first_events, lookups.columns).join(
        last_events, lookups.columns
    )
    return spans.filter(F.col("first_ts") <= F.col("last_ts"))


def _with_lookback_days(lookups: DataFrame, lookback_days: int) -> DataFrame:
    first_day = F.date_sub(F.to_date("ts"), lookback_days)
    return lookups.withColumn("day", explode_date_range(first_day, lookback_days + 1))


def _cumulative_window(
    by: Sequence[str], order: Column, until: int = Window.currentRow
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, until)
    )
