"""K-means segmentation of members on a small set of count features.

Counts repeat heavily, so members are first aggregated into distinct weighted points. A single
random initialization can miss a small outlying cluster, so twenty k-means++ initializations run
together, sharing one aggregation over all points per iteration. The run with the lowest cost is
then iterated to convergence. Sampling hashes the points, so partitioning does not affect results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.sources.scratch import checkpoint

_NUM_INITIALIZATIONS = 20
# The best run is selected once no run reduces its cost by more than this fraction in an iteration.
_MIN_IMPROVEMENT = 0.01
# Decimal sums are deterministic regardless of summation order.
_EXACT_DECIMAL_TYPE = "decimal(22,10)"

Centroids = list[list[float]]


def with_segments(
    members: DataFrame, count_columns: Sequence[str], num_segments: int
) -> DataFrame:
    """Add a ``segment`` column, numbered from least to most active. Reads ``members`` twice.

    Each feature is ln(1 + count), scaled to unit standard deviation. At convergence, every
    member's nearest centroid is the mean of their own segment.
    """
    weighted_df = checkpoint(
        members.groupBy(*count_columns).agg(F.count("*").alias("weight"))
    )
    point = _build_scaled_features(weighted_df, count_columns)
    num_segments = min(num_segments, weighted_df.count())
    if num_segments == 0:
        return members.withColumn("segment", F.lit(0))

    search = _KMeansSearch(
        weighted_df.select(point.alias("point"), "weight"),
        len(count_columns),
        num_segments,
    )
    runs, costs = [[] for _ in range(_NUM_INITIALIZATIONS)], [
        math.inf
    ] * _NUM_INITIALIZATIONS
    while True:
        previous_costs, (runs, costs) = costs, search.improved(runs)
        if all(
            cost >= previous * (1 - _MIN_IMPROVEMENT)
            for cost, previous in zip(costs, previous_costs, strict=True)
        ):
            break
    # Every iteration that changes the assignments lowers the cost, so a repeat means convergence.
    history = [runs[costs.index(min(costs))]]
    while history[-1] not in history[:-1]:
        history += search.improved(history[-1:])[0]
    centroids = _centroids_literal(
        [sorted(history[-1], key=lambda centroid: (sum(centroid), centroid))]
    )[0]
    return members.withColumn("segment", _nearest(point, centroids)["segment"])


class _KMeansSearch:
    """Runs k-means iterations over weighted points for several sets of centroids at once."""

    def __init__(self, points: DataFrame, num_features: int, num_segments: int) -> None:
        self._points = points
        self._segments = num_segments
        self._draws = count()
        self._nearest = _nearest(F.col("point"), F.col("centres"))
        mean = F.array(
            *(_weighted_mean(F.col("point")[index]) for index in range(num_features))
        )
        self._summary = (mean, _weighted_sum(F.col("distance")))

    def improved(self, runs: list[Centroids]) -> tuple[list[Centroids], list[float]]:
        """Run one Lloyd iteration and return each run's new centroids and its pre-update cost.

        Cost is the weighted sum of squared distances. A run that is missing centroids, because it
        is new or a cluster became empty, samples them first.
        """
        while any(len(centroids) < self._segments for centroids in runs):
            sampled = zip(runs, self._draw(runs), strict=True)
            runs = [
                [*centroids, candidate][: self._segments]
                for centroids, candidate in sampled
            ]
        cluster_stats = (
            self._placed(runs).groupBy("start", "segment").agg(*self._summary)
        )
        updated_runs = [[] for _ in runs]
        costs = [0.0] * len(runs)
        for run_index, _, mean, cost in sorted(cluster_stats.collect()):
            updated_runs[run_index].append(mean)
            costs[run_index] += cost
        return updated_runs, costs

    def _draw(self, runs: list[Centroids]) -> Centroids:
        """Sample one point per run, with probability proportional to weight * squared distance."""
        point_hash = F.xxhash64("point", "start", F.lit(next(self._draws)))
        exponential_variate = -F.log(
            (F.shiftrightunsigned(point_hash, 12) + 0.5) / 2.0**52
        )
        priority = (
            F.col("weight") * F.coalesce("distance", F.lit(1.0)) / exponential_variate
        )
        sampled = self._placed(runs).groupBy("start").agg(F.max_by("point", priority))
        return [point for _, point in sorted(sampled.collect())]

    def _placed(self, runs: list[Centroids]) -> DataFrame:
        exploded = self._points.select(
            "*", F.posexplode(_centroids_literal(runs)).alias("start", "centres")
        )
        assigned = exploded.withColumn("nearest", self._nearest)
        return assigned.select("start", "point", "weight", "nearest.*")


def _centroids_literal(runs: list[Centroids]) -> Column:
    return F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")


def _nearest(point: Column, centroids: Column) -> Column:
    """Return the squared ``distance`` and index (``segment``) of the nearest centroid, if any."""

    def compute_indexed_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), index.alias("segment"))

    return F.array_min(F.transform(centroids, compute_indexed_distance))


def _weighted_sum(value: Column) -> Column:
    return F.sum(
        value.cast(_EXACT_DECIMAL_TYPE) * F.col("weight").cast("decimal(15,0)")
    ).cast("double")


def _weighted_mean(value: Column) -> Column:
    return _weighted_sum(value) / F.sum("weight")


def _build_scaled_features(
    weighted_df: DataFrame, count_columns: Sequence[str]
) -> Column:
    def compute_stddev(name: str) -> Column:
        value = F.log1p(name)
        variance = _weighted_mean(value * value) - _weighted_mean(value) ** 2
        return F.when((F.min(name) < F.max(name)) & (variance > 0), F.sqrt(variance))

    stddevs = zip(
        count_columns,
        weighted_df.agg(*map(compute_stddev, count_columns)).first(),
        strict=True,
    )
    return F.array(
        *(F.log1p(name) * (1 / stddev if stddev else 0.0) for name, stddev in stddevs)
    )
