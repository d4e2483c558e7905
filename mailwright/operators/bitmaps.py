"""Exact member sets as bitmaps, which can be stored, merged and counted without the source rows.

Each row holds one 4 KB bitmap per set for a key and a ``bucket`` of 32,768 consecutive uids. This
distributes a set of any size across tasks, and duplicate uids collapse to a single bit before the
shuffle. Sequentially assigned uids are the most compact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


def build_member_bitmaps(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Build bitmaps of the uids matching each named condition, per key. Null uids are ignored."""
    position = F.bitmap_bit_position("uid")
    return df.groupBy(*keys, F.bitmap_bucket_number("uid").alias("bucket")).agg(
        *(
            F.bitmap_construct_agg(F.when(condition, position)).alias(name)
            for name, condition in conditions.items()
        )
    )


def union_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union bitmaps grouped by ``keys``, which may be coarser than the input's grain."""
    unions = (
        F.bitmap_or_agg(name).alias(name) for name in _get_bitmap_columns(bitmaps)
    )
    return bitmaps.groupBy(*keys, "bucket").agg(*unions)


def sizes(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the members in each set. Requires one row per key and bucket."""
    return bitmaps.groupBy(*keys).agg(
        *(F.sum(F.bitmap_count(n)).alias(n) for n in _get_bitmap_columns(bitmaps))
    )


def _get_bitmap_columns(bitmaps: DataFrame) -> list[str]:
    return [
        field.name for field in bitmaps.schema if isinstance(field.dataType, BinaryType)
    ]
