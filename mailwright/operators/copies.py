"""Row numbering for exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.operators import joins


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``copy``, a 1-based row number within each group of identical rows.

    A window would send all duplicates of a row to one task. Instead, rows are counted with map-side
    aggregation and regenerated from the counts. Very large counts are first split into chunks and
    repartitioned.
    """
    chunk_size = joins.ROWS_PER_TASK
    count = F.col("_count")
    chunk_start = F.col("_first")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_count"))
    small_groups = counts_df.filter(count <= chunk_size).withColumn("_first", F.lit(1))
    large_group_chunks = (
        counts_df.filter(count > chunk_size)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), count, F.lit(chunk_size))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *df.columns
        )
    )
    copy_number = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, count))
    )
    return small_groups.unionByName(large_group_chunks).select(
        *df.columns, copy_number.alias("copy")
    )
