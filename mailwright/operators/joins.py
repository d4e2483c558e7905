"""Join strategies for skewed keys and inputs of unknown size.

Spark splits a skewed join automatically only when both inputs come directly from a shuffle, and
never on the nullable side of an outer join. It auto-broadcasts only inputs it can size from files.
These functions cover the remaining cases and return exactly what a plain join returns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType

from mailwright.sources.scans import estimate_size_bytes
from mailwright.sources.scratch import checkpoint, literal_frame

ROWS_PER_TASK = 50_000
MAX_CATALOG_BYTES = 8 * 1024**2
_SAMPLES_PER_TASK = 50
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 4_096


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for a single task, and the number of salts for each."""

    on: list[str]
    salts: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> HotKeys:
        """Detect hot keys from a sample. Sampling affects only work distribution, not results.

        At most 1,000 keys are salted, so the hot key table is always small. Any other key holds
        less than 0.1% of the rows and is joined without salting.
        """
        fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
        num_tasks = F.ceil(F.count("*") / (fraction * ROWS_PER_TASK))
        salt_counts = (
            rows.select(*on)
            .sample(fraction, seed=0)
            .groupBy(*(F.col(name).alias(f"_hot_{name}") for name in on))
            .agg(F.least(num_tasks, F.lit(_MAX_SALTS)).cast("int").alias("_salts"))
            .filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"))
        )
        hot_keys = salt_counts.take(_MAX_HOT_KEYS)
        return cls(
            list(on),
            (
                literal_frame(rows.sparkSession, hot_keys, salt_counts.schema)
                if hot_keys
                else None
            ),
        )

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join ``rows``, the side with these hot keys, to ``other`` (inner/left/right/semi/anti).

        Rows with a hot key are salted by input partition id. This also distributes exact
        duplicates, and a task retried after an executor loss assigns the same salts. If a column
        distinguishes a key's rows, pass it as ``spread_by`` to salt on it instead, which works even
        with few input partitions. Only hot key rows in ``other`` are replicated, once per salt.
        """
        if self.salts is None:
            return rows.join(other, self.on, how)
        # Null keys are salted too, but never match, so they are not replicated in ``other``.
        salt = F.pmod(
            F.hash(spread_by) if spread_by else F.spark_partition_id(), F.col("_salts")
        )
        salted = self._with_salts(rows, nulls=True).withColumn("_salt", salt)
        exploded_salt = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        replicated = self._with_salts(other, nulls=False).withColumn(
            "_salt", exploded_salt
        )
        left_df = salted.withColumnRenamed("_salts", "_found")
        joined = left_df.join(replicated, [*self.on, "_salt"], how)
        if how == "right":
            # A hot key always has a match, so drop replicas that are unmatched only on their salt.
            joined = joined.filter(F.col("_found").isNotNull() | (F.col("_salts") == 1))
        return joined.drop("_salt", "_salts", "_found")

    def _with_salts(self, df: DataFrame, nulls: bool) -> DataFrame:
        key_pairs = [(F.col(name), F.col(f"_hot_{name}")) for name in self.on]
        join_condition = [
            key.eqNullSafe(hot_key) if nulls else key == hot_key
            for key, hot_key in key_pairs
        ]
        joined = df.join(F.broadcast(self.salts), join_condition, "left")
        return joined.select(
            *df.columns, F.coalesce("_salts", F.lit(1)).alias("_salts")
        )


def skew_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with salting to distribute the hot keys in ``rows``. Reads its key columns twice."""
    return HotKeys.of(rows, on).join(rows, other, how)


def broadcast_dimension(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored campaign, issue or product dimension table if it is small.

    A few campaigns, issues and products account for most rows, so a shuffle on their keys is worth
    avoiding even when auto-broadcast is disabled. Larger tables are left to the planner.
    """
    return F.broadcast(df) if estimate_size_bytes(df) <= MAX_CATALOG_BYTES else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it fits the session's broadcast threshold."""
    checkpointed = checkpoint(df)
    return F.broadcast(checkpointed) if _fits_broadcast(checkpointed) else checkpointed


def lookup_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a derived table, broadcasting it if small and using a salted shuffle otherwise."""
    return lookup_join_stored(rows, checkpoint(other), on, how)


def lookup_join_stored(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, for a materialized table that can be sized without recomputation."""
    if _fits_broadcast(other):
        return rows.join(F.broadcast(other), list(on), how)
    return skew_join(rows, other, on, how)


def _fits_broadcast(df: DataFrame) -> bool:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    threshold_bytes = int(amount) * 1024 ** " kmgtp".index(unit or " ")
    if threshold_bytes <= 0:
        return False
    text_bytes = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, DateType, TimestampNTZType))
    )
    row_bytes = sum(text_bytes, F.lit(8 + 8 * len(df.columns)).cast("bigint"))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold_bytes
