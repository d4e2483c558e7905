"""Simulate a rolling per-member contact cap to find the sends it would have blocked.

Each decision depends on the previous ones, which a SQL window cannot express, so sends are replayed
in Arrow batches. The replay visits only allowed sends: from each one it seeks to the next send the
cap permits, and carries at most ``cap`` sends as state between batches.

Sends are range-partitioned and sorted by member and time, which spreads a skewed member across
tasks. A task can resolve every member but its first, whose sends may start in the previous
partition. Those sends are deferred as sorted blocks and streamed through a second pass of the same
replay without being sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.audience.engagement import was_clicked
from mailwright.executors import ship_package_to_executors
from mailwright.functions.logic import flag
from mailwright.sources.scratch import stage

_SEND_KEY = ["uid", "send_ts", "issue_id"]
_MICROS_PER_DAY = 86_400_000_000
_MAX_DAYS = 3_660


def contact_cap_replay(activity: DataFrame, cap: int, cap_days: int) -> DataFrame:
    """Count the sends and clicks each issue would lose to a limit of ``cap`` sends per ``cap_days``."""
    any_clicked = F.max(flag(was_clicked())).alias("clicked")
    sends = stage(
        activity.dropna(subset=_SEND_KEY).groupBy(*_SEND_KEY).agg(any_clicked)
    )
    allowed = filter_allowed_sends(sends, cap, cap_days)

    # Compute blocked sends as all sends (+1) minus allowed sends (-1) to avoid a join.
    signed = sends.withColumn("sign", F.lit(1)).unionByName(
        allowed.withColumn("sign", F.lit(-1))
    )
    sign, clicked = F.col("sign"), F.col("clicked")
    per_member = signed.groupBy("issue_id", "uid").agg(
        F.count_if(sign > 0).alias("sends"),
        F.sum(sign).alias("blocked"),
        F.count_if(sign * clicked > 0).alias("clicked"),
        F.sum(sign * clicked).alias("blocked_clicks"),
    )
    return per_member.groupBy("issue_id").agg(
        F.sum("sends").alias("sends"),
        F.sum("blocked").alias("blocked_sends"),
        F.count_if(F.col("blocked") > 0).alias("blocked_members"),
        F.sum("clicked").alias("clicked_sends"),
        F.sum("blocked_clicks").alias("blocked_clicks"),
    )


def filter_allowed_sends(sends: DataFrame, cap: int, cap_days: int) -> DataFrame:
    """Filter distinct sends to those a rolling cap allows. Blocked sends do not count toward it."""
    if cap < 1 or not 1 <= cap_days <= _MAX_DAYS:
        raise ValueError(
            "a contact cap allows at least one send, in one day to ten years"
        )
    ship_package_to_executors(sends.sparkSession)
    span = cap_days * _MICROS_PER_DAY
    first_send = F.col("sends")[0]
    sorted_sends = sends.repartitionByRange(*_SEND_KEY).sortWithinPartitions(*_SEND_KEY)
    block_schema = f"is_final boolean, sends array<{sends.schema.simpleString()}>"
    blocks = stage(
        sorted_sends.mapInArrow(
            partial(_apply_cap_to_range_partition, cap, span), block_schema
        )
    )
    deferred = (
        blocks.filter(~F.col("is_final"))
        .repartition(first_send["uid"])
        .sortWithinPartitions(*(first_send[name] for name in _SEND_KEY))
        .select(F.inline("sends"))
    )
    resolved = blocks.filter("is_final").select(F.inline("sends"))
    return resolved.union(
        deferred.mapInArrow(partial(_apply_cap_to_batches, cap, span), sends.schema)
    )


class _ContactCapFilter:
    """Stateful filter that applies the cap to batches of sends sorted by member and time."""

    def __init__(self, cap: int, span: int) -> None:
        self._cap, self._span = cap, span
        self._recent: list[pa.RecordBatch] = []

    def allowed(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        # Prepend the latest allowed sends. There are at most `cap`, so all are allowed again.
        sends = pa.concat_batches([*self._recent, batch])
        uids = sends["uid"].to_numpy()
        times = sends["send_ts"].cast(pa.int64()).to_numpy()
        # A gap of a full span resets the cap, so all members can share one monotonic timeline.
        gaps = np.where(
            uids[1:] == uids[:-1], np.diff(times).clip(max=self._span), self._span
        )
        timeline = np.append(0, gaps.cumsum())
        expiry_indices = np.searchsorted(timeline, timeline + self._span)
        allowed_indices, i = [], 0
        while i < len(timeline):
            allowed_indices.append(i)
            i = max(
                i + 1,
                (
                    expiry_indices[allowed_indices[-self._cap]]
                    if len(allowed_indices) >= self._cap
                    else 0
                ),
            )
        allowed = sends.take(np.array(allowed_indices))
        self._recent = [allowed[-self._cap :]]
        return allowed[len(sends) - len(batch) :]


def _apply_cap_to_batches(
    cap: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_ContactCapFilter(cap, span).allowed, batches)


def _apply_cap_to_range_partition(
    cap: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the cap to one partition, deferring members that may cross a partition boundary.

    All sends of the first member and the allowed sends of the last are emitted as non-final blocks.
    """
    cap_filter = _ContactCapFilter(cap, span)
    first_uid = None
    last_member_sends = []
    for batch in batches:
        uids = batch["uid"].to_numpy()
        first_uid = uids[0] if first_uid is None else first_uid
        first_member_end = np.searchsorted(uids, first_uid, "right")
        yield from _pack_sends(batch[:first_member_end], is_final=False)
        if first_member_end < len(batch):
            allowed = pa.concat_batches(
                [*last_member_sends, cap_filter.allowed(batch[first_member_end:])]
            )
            last_member_start = np.searchsorted(allowed["uid"].to_numpy(), uids[-1])
            yield from _pack_sends(allowed[:last_member_start], is_final=True)
            last_member_sends = [allowed[last_member_start:]]
    for sends in last_member_sends:
        yield from _pack_sends(sends, is_final=False)


def _pack_sends(sends: pa.RecordBatch, is_final: bool) -> Iterator[pa.RecordBatch]:
    if len(sends):
        packed = pa.ListArray.from_arrays([0, len(sends)], sends.to_struct_array())
        yield pa.record_batch({"is_final": [is_final], "sends": packed})
