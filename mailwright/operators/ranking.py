"""Exact ranks and ntiles at any scale, without a single-partition window.

Rows are range-partitioned by their full sort key, numbered within each partition, and offset by the
row count of the preceding partitions. The sort key must be unique; using an id as the final
tiebreaker also lets a large group of ties span multiple partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions.logic import all_matching_cases, any_of, flag
from mailwright.operators.joins import lookup_join
from mailwright.sources.scratch import checkpoint, literal_frame

SortOrder = Sequence[Column | str]


def range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort rows, adding a partition id ``_slice`` and a row id ``_serial``.

    Row ids are consecutive within each partition. The result is checkpointed because range
    boundaries are sampled and all downstream steps must see the same ones.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(id_columns))


def with_rank(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add each row's 1-based ``rank`` and the total row count, ``ranked``."""
    partitioned_df = range_partition(df, order)
    # Collects one row per shuffle partition, so the size depends on session config, not the data.
    partition_stats = (
        partitioned_df.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, total_rows = [], 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, total_rows + 1 - first_row_id))
        total_rows += row_count
    offsets_df = literal_frame(df.sparkSession, offsets, "_slice int, _shift bigint")
    return partitioned_df.join(F.broadcast(offsets_df), "_slice").select(
        *df.columns,
        (F.col("_serial") + F.col("_shift")).alias("rank"),
        F.lit(total_rows).cast("bigint").alias("ranked"),
    )


def with_rank_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Like ``with_rank``, but ranks within each group. Grouping keys must not be null."""
    ranked_df = with_rank(df, [*by, *order]).drop("ranked")
    group_stats = ranked_df.groupBy(*by).agg(
        F.min("rank").alias("_first"), F.count("*").alias("ranked")
    )
    rank = F.col("rank") - F.col("_first") + 1
    return lookup_join(ranked_df, group_stats, by).select(
        *df.columns, rank.alias("rank"), "ranked"
    )


def ntile_from_rank(rank: Column, row_count: Column, num_tiles: int) -> Column:
    """Compute SQL ``ntile`` from a rank: sizes differ by at most one row, larger tiles first."""

    def int_divide(dividend: Column, divisor: Column) -> Column:
        return F.call_function("div", dividend, F.greatest(divisor, F.lit(1)))

    tile_size = int_divide(row_count, F.lit(num_tiles))
    num_larger_tiles = row_count % num_tiles
    rows_in_larger_tiles = num_larger_tiles * (tile_size + 1)
    tile_index = F.when(
        rank <= rows_in_larger_tiles, int_divide(rank - 1, tile_size + 1)
    ).otherwise(
        num_larger_tiles + int_divide(rank - 1 - rows_in_larger_tiles, tile_size)
    )
    return (tile_index + 1).cast("int")


def build_ntile_expressions(
    pool: DataFrame,
    sort_columns: Sequence[Column],
    num_tiles: int,
    skip_counts: Sequence[int] = (0,),
) -> list[Column]:
    """Build expressions that compute each ``pool`` row's exact ntile from its ascending sort key.

    Returns one expression per value in ``skip_counts``, computing ntiles over the rows that remain
    after excluding that many leading tiles. Only the sort keys are ranked, and only once. The lower
    bounds of tiles 2 and up are inlined as literals, so applying the expressions to wide rows needs
    neither a shuffle nor a join.
    """

    def is_tile_boundary(skip_count: int) -> Column:
        total_rows = F.col("ranked")
        skipped_rows = skip_count * F.call_function(
            "div", total_rows, F.lit(num_tiles)
        ) + F.least(total_rows % num_tiles, F.lit(skip_count))
        rank = F.col("rank") - skipped_rows
        row_count = total_rows - skipped_rows
        return (rank > 1) & (
            ntile_from_rank(rank, row_count, num_tiles)
            > ntile_from_rank(rank - 1, row_count, num_tiles)
        )

    def build_ntile(skip_count: int) -> Column:
        lower_bounds = (
            key for *key, matching_skips in boundaries if skip_count in matching_skips
        )
        literals = (
            F.struct(*map(F.lit, key)).cast(keys.schema) for key in lower_bounds
        )
        return sum(
            (flag(F.struct(*key_columns) >= bound) for bound in literals), F.lit(1)
        )

    key_columns = [
        column.alias(f"part{index}") for index, column in enumerate(sort_columns)
    ]
    keys = pool.select(*key_columns)
    matching_skips = all_matching_cases(
        (F.lit(skip_count), is_tile_boundary(skip_count)) for skip_count in skip_counts
    )
    boundary_df = with_rank(keys, keys.columns).filter(
        any_of(map(is_tile_boundary, skip_counts))
    )
    boundaries = boundary_df.select(*keys.columns, matching_skips).collect()
    return list(map(build_ntile, skip_counts))
