"""Table scan helpers for filtering, partition pruning, size estimation and rebalancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scan_campaign(df: DataFrame, campaign_id: int | None) -> DataFrame:
    """Filter a multi-campaign table to a single campaign."""
    return df.filter(F.col("sales_campaign_id") == F.lit(campaign_id))


def prune_partitions(
    df: DataFrame, keys_df: DataFrame, partition_expr: Column
) -> DataFrame:
    """Filter ``df`` to the partitions referenced by ``keys_df``.

    ``partition_expr`` computes a row's partition value and must have the partition column's name.
    """
    partitions_df = keys_df.select(partition_expr).distinct()
    column = F.col(partitions_df.columns[0])
    values = [value for (value,) in partitions_df.collect()]
    predicate = column.isin([value for value in values if value is not None])
    return df.filter(predicate | column.isNull() if None in values else predicate)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return a stored table's total file size, or the planner's estimate for a derived DataFrame."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def spread(df: DataFrame, column: str) -> DataFrame:
    """Rebalance a scan with few partitions to increase parallelism for expensive per-row work.

    A scan that already uses at least half the cores is unchanged, so large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.hint("rebalance", column)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
