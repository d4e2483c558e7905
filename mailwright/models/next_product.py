"""Next-product recommendations learned from members' purchase sequences.

For each product, the model stores how its owners' later purchases were distributed among the
candidates. A member's score for a candidate is the sum of those shares over the products in their
history. Members with identical histories are grouped for both training and scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailwright.functions.logic import flag
from mailwright.operators.joins import (
    broadcast_dimension,
    lookup_join,
    lookup_join_stored,
)
from mailwright.sources.scratch import stage

# Rows with a null ``held`` are the prior, which ranks candidates when a history gives no signal.
MODEL_SCHEMA = "held bigint, product_id bigint, weight bigint"

# Integer weights make sums order-independent, so tie-breaking is deterministic across runs.
_WEIGHT_SCALE = 10**12
_PRIOR_STRENGTH = 0.01


def get_first_subscriptions(subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the earliest start date, as ``since``, for each member and catalog product."""
    return (
        subscriptions.dropna(subset=["uid", "start_date"])
        .join(broadcast_dimension(products), "product_id", "left_semi")
        .groupBy("uid", "product_id")
        .agg(F.min("start_date").alias("since"))
    )


def train(
    history: DataFrame, candidates: DataFrame, shrinkage: float = 20.0
) -> DataFrame:
    """Compute the model's weights. ``shrinkage`` is a pseudocount that downweights rare products."""
    purchase_rank = (
        F.dense_rank().over(Window.partitionBy("uid").orderBy("since")).alias("place")
    )
    sequence = F.sort_array(F.collect_list(F.struct("place", "product_id"))).alias(
        "steps"
    )
    later_products = F.filter(
        "steps", lambda step: step["place"] > F.col("earlier.place")
    )["product_id"]
    # History length is bounded by the catalog size, and there are few distinct histories.
    transitions = stage(
        history.select("uid", "product_id", purchase_rank)
        .groupBy("uid")
        .agg(sequence)
        .groupBy("steps")
        .count()
        .withColumn("earlier", F.explode("steps"))
        .select(
            F.col("earlier.product_id").alias("held"),
            F.explode(later_products),
            "count",
        )
        .toDF("held", "product_id", "count")
        .join(broadcast_dimension(candidates), "product_id", "left_semi")
        .groupBy("held", "product_id")
        .agg(F.sum("count").alias("members"))
    )
    member_count = F.col("members")
    share = member_count / (
        F.sum(member_count).over(Window.partitionBy("held")) + shrinkage
    )
    overall_share = (
        F.sum(member_count) / transitions.select(F.sum(member_count)).scalar()
    )
    prior = (
        candidates.join(transitions, "product_id", "left")
        .groupBy("product_id")
        .agg(F.coalesce(_PRIOR_STRENGTH * overall_share, F.lit(0.0)).alias("share"))
    )
    shares = transitions.withColumn("share", share).unionByName(
        prior, allowMissingColumns=True
    )
    weight = F.round(F.col("share") * _WEIGHT_SCALE).cast("bigint")
    return shares.select("held", "product_id", weight.alias("weight"))


def recommend(
    history: DataFrame, candidates: DataFrame, model: DataFrame, top_k: int
) -> DataFrame:
    """Return each member's ``top_k`` candidates not in their history, with 1-based ``position``."""
    owned = F.sort_array(F.collect_list("product_id")).alias("owned")
    members = stage(history.groupBy("uid").agg(owned))
    # Candidates added since training get zero weight, so they are still included but rank last.
    default_weights = candidates.select("product_id", F.lit(0).alias("weight"))
    weights = (
        model.join(broadcast_dimension(candidates), "product_id", "left_semi")
        .unionByName(default_weights, allowMissingColumns=True)
        .withColumn("held", F.struct("held"))
    )
    exploded_histories = (
        members.select("owned")
        .distinct()
        .withColumn(
            "held", F.explode(F.array_append("owned", F.lit(None).cast("bigint")))
        )
        .withColumn("held", F.struct("held"))
    )
    rank_window = Window.partitionBy("owned").orderBy(F.desc("score"), "product_id")
    offers = (
        lookup_join_stored(exploded_histories, weights, ["held"])
        .filter(~F.array_contains("owned", F.col("product_id")))
        .groupBy("owned", "product_id")
        .agg(F.sum("weight").alias("score"))
        .select(
            "owned", F.row_number().over(rank_window).alias("position"), "product_id"
        )
        .filter(F.col("position") <= top_k)
    )
    return lookup_join(members, offers, ["owned"]).select(
        "uid", "position", "product_id"
    )


def with_outcome(offers: DataFrame, later_purchases: DataFrame) -> DataFrame:
    """Add a ``taken`` flag for whether the member later acquired the product."""
    joined = offers.join(later_purchases, ["uid", "product_id"], "left")
    return joined.select(*offers.columns, flag(F.isnotnull("since")).alias("taken"))


def evaluate_recommendations(
    offers: DataFrame, later_purchases: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute the mean reciprocal rank (MRR) over members who later acquired any candidate."""
    buyers = later_purchases.join(
        broadcast_dimension(candidates), "product_id", "left_semi"
    )
    return (
        offers.join(buyers, "uid", "left_semi")
        .groupBy("uid")
        .agg(F.max(F.col("taken") / F.col("position")).alias("best"))
        .agg(F.count("*").alias("members"), F.avg("best").alias("mean_reciprocal_rank"))
    )
