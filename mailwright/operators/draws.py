"""Reproducible random sampling with exact sample sizes.

Each member's sort key is the 64-bit hash of the seed and their uid. For a given seed, the hash is a
bijection on 64-bit ids, so there are no ties. The resulting order is independent of uid order, row
order and samples taken with other seeds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.operators.ranking import with_rank

_BITS_PER_PASS = 16


@dataclass(frozen=True)
class RandomSample:
    """A sampling result. The ``chosen`` predicate matches exactly ``size`` rows of the pool."""

    pool_size: int
    size: int
    chosen: Column


def random_sort_key(seed: str) -> Column:
    """Return a member's deterministic pseudorandom sort key for ``seed``."""
    return F.xxhash64(F.lit(seed), F.col("uid").cast("bigint"))


def draw(pool: DataFrame, one_in: int, seed: str) -> RandomSample:
    """Sample the ``n // one_in`` members with the lowest hashes. Uids in ``pool`` must be unique.

    This avoids a global sort. A histogram of the leading hash bits locates the threshold in one of
    65,536 buckets, and the next pass examines only that bucket. About two counting passes find the
    threshold for a billion members, after which sample membership is a row-level predicate.
    """
    if one_in < 1:
        raise ValueError(f"cannot draw one in {one_in}")
    hashes = pool.select(random_sort_key(seed).alias("ticket"))
    shift = 64 - _BITS_PER_PASS
    max_hashes, cumulative_counts = _histogram(hashes, shift)
    pool_size = int(cumulative_counts[-1])
    sample_size = remaining = pool_size // one_in
    if sample_size == 0:
        return RandomSample(pool_size, 0, F.lit(False))
    while True:
        index = cumulative_counts.searchsorted(remaining)
        threshold = int(max_hashes[index - 1])
        if cumulative_counts[index] == remaining:
            return RandomSample(
                pool_size, sample_size, random_sort_key(seed) <= threshold
            )
        if shift == 0:
            raise ValueError("the pool lists a uid more than once")
        remaining -= cumulative_counts[index - 1]
        hashes = hashes.filter(F.shiftright("ticket", shift) == threshold >> shift)
        shift -= _BITS_PER_PASS
        max_hashes, cumulative_counts = _histogram(hashes, shift)


def balanced_split(pool: DataFrame, groups: int, seed: str) -> DataFrame:
    """Assign ``split_group`` round-robin (1, 2, ..., 0) in hash order, balancing group sizes."""
    ranked = with_rank(pool, [random_sort_key(seed)])
    return ranked.select(
        *pool.columns, (F.col("rank") % groups).cast("int").alias("split_group")
    )


def _histogram(hashes: DataFrame, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-empty bucket's maximum hash, sorted, and cumulative counts starting at 0."""
    buckets = hashes.groupBy(F.shiftright("ticket", shift))
    counts = buckets.agg(
        F.max("ticket").alias("highest"), F.count("*").alias("members")
    )
    ordered = counts.toArrow().sort_by("highest")
    return ordered["highest"].to_numpy(), np.append(
        0, ordered["members"].to_numpy().cumsum()
    )
