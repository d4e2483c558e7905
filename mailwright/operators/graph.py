"""Graph algorithms that traverse to any depth in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.operators.joins import HotKeys, skew_join
from mailwright.sources.scratch import checkpoint, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Return an opaque ``component`` label per ``node``, given undirected ``(node, peer)`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration relabels the nodes
    with a new bijective hash and merges every node into the minimum label among itself and its
    neighbours. This removes a constant fraction of the nodes regardless of topology, so iterations
    get progressively cheaper. Minima use partial aggregation and joins are salted, so high-degree
    nodes do not cause straggler tasks.
    """
    edges = stage(_deduplicate_edges(links.unionByName(_reverse_edges(links))))
    mappings = []
    while not edges.isEmpty():
        seed = F.lit(len(mappings))
        min_label = F.min(F.least(F.xxhash64(seed, "node"), F.xxhash64(seed, "peer")))
        mapping = checkpoint(edges.groupBy("node").agg(min_label.alias("merged")))
        mappings.append(mapping)
        # Edges are stored in both directions, so both endpoints have the same hot keys.
        hot_keys = HotKeys.of(edges, ["node"])
        for _ in ("node", "peer"):
            relabelled = hot_keys.join(edges, mapping)
            edges = relabelled.select(
                F.col("peer").alias("node"), F.col("merged").alias("peer")
            )
        edges = stage(_deduplicate_edges(edges))
    return _resolve_component_labels(mappings or [edges.toDF("node", "merged")])


def _resolve_component_labels(mappings: list[DataFrame]) -> DataFrame:
    """Compose the contraction mappings into component labels, from last (smallest) to first."""
    components = None
    for iteration, mapping in reversed(list(enumerate(mappings))):
        # Two iterations may use the same hash for different nodes, so labels include the iteration.
        label = F.struct(F.lit(iteration).alias("pass"), F.col("merged").alias("name"))
        if components is not None:
            mapping = skew_join(
                mapping, components.toDF("merged", "component"), ["merged"], "left"
            )
            label = F.coalesce("component", label)
        components = mapping.select("node", label.alias("component"))
    return components


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all ``(node, peer)`` pairs with a directed path from ``node`` to ``peer``.

    Each iteration self-joins the known paths, doubling the path length covered. The loop stops when
    no new pairs appear, so it terminates on cyclic graphs. Self-loops are excluded.
    """
    paths = checkpoint(_deduplicate_edges(edges))
    path_count, previous_count = paths.count(), 0
    while path_count > previous_count:
        extended_paths = (
            paths.toDF("node", "via").join(paths.toDF("via", "peer"), "via").drop("via")
        )
        paths = stage(_deduplicate_edges(paths.unionByName(extended_paths)))
        path_count, previous_count = paths.count(), path_count
    return paths


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("peer").alias("node"), F.col("node").alias("peer"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("node") != F.col("peer")).select("node", "peer").distinct()
    )
