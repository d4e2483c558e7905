"""Multi-touch attribution: each email's contribution to the probability that a click path converts.

Members' paths through a campaign's emails are pooled into a first-order Markov chain. With ``N``
the fundamental matrix (expected visits from one email to another), email ``i`` is reached with
probability ``N[start, i] / N[i, i]``. Removing it loses exactly the paths that reach it and go on
to convert, so solving the chain once gives the removal effect of every email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailwright.operators.updates import mark
from mailwright.reports.attribution import get_email_clicks
from mailwright.sources.scratch import checkpoint, stage

# The diagonal of N is at least 1, so adding a term this small has no effect in double precision.
_CONVERGENCE_TOLERANCE = 2.0**-53


def count_path_transitions(clicks: DataFrame, buyers: DataFrame) -> DataFrame:
    """Count ``paths``, ``starts`` and ``sales`` per email and next email clicked (null if none).

    Each email appears once per path, so window partitions are bounded by the campaign's email count.
    """
    window = Window.partitionBy("uid").orderBy("first_ts", "issue_id")
    return (
        get_email_clicks(clicks)
        .groupBy("uid", "issue_id")
        .agg(F.min("ts").alias("first_ts"))
        .withColumns(
            {
                "next": F.lead("issue_id").over(window),
                "place": F.row_number().over(window),
            }
        )
        .transform(mark, buyers, "bought")
        .groupBy("issue_id", "next")
        .agg(
            F.count("*").alias("paths"),
            F.count_if(F.col("place") == 1).alias("starts"),
            F.count_if(F.col("next").isNull() & (F.col("bought") == 1)).alias("sales"),
        )
    )


def multi_touch_attribution(clicks: DataFrame, buyers: DataFrame) -> DataFrame:
    """Compute ``members``, ``removal_effect`` and ``share`` per email; effects are null if no sales."""
    path_counts = checkpoint(count_path_transitions(clicks, buyers))
    emails = path_counts.groupBy("issue_id").agg(
        F.sum("paths").alias("members"),
        F.sum("starts").alias("starts"),
        (F.sum("sales") / F.sum("paths")).alias("sells_next"),
    )
    transitions = path_counts.filter(F.col("next").isNotNull()).select(
        "issue_id", "next", "paths"
    )
    lost_sales = _compute_removal_effects(emails, transitions)
    # The chain is fitted to the observed paths, so expected sales equal observed sales.
    total_sales = path_counts.select(F.sum("sales")).scalar()
    total_lost_sales = lost_sales.select(F.sum("lost")).scalar()
    return lost_sales.select(
        "issue_id",
        "members",
        F.try_divide("lost", total_sales).alias("removal_effect"),
        F.try_divide("lost", total_lost_sales).alias("share"),
    )


def _compute_removal_effects(emails: DataFrame, transitions: DataFrame) -> DataFrame:
    probability = F.col("paths") / F.col("members")
    transition_probs = transitions.join(emails, "issue_id").select(
        "issue_id", "next", probability
    )
    visits = _compute_expected_visits(emails.select("issue_id"), transition_probs)

    def sum_weighted_visits(
        join_key: str, group_key: str, weight_col: str, name: str
    ) -> DataFrame:
        joined = visits.join(emails, F.col(join_key) == F.col("issue_id"))
        weighted_sum = F.sum(F.col("value") * F.col(weight_col)).alias(name)
        return joined.groupBy(F.col(group_key).alias("issue_id")).agg(weighted_sum)

    diagonal = visits.filter(F.col("source") == F.col("target")).select(
        "source", "value"
    )
    lost_sales = F.col("arrivals") / F.col("stays") * F.col("sells_ever")
    return checkpoint(
        emails.join(
            sum_weighted_visits("source", "target", "starts", "arrivals"), "issue_id"
        )
        .join(
            sum_weighted_visits("target", "source", "sells_next", "sells_ever"),
            "issue_id",
        )
        .join(diagonal.toDF("issue_id", "stays"), "issue_id")
        .select("issue_id", "members", lost_sales.alias("lost"))
    )


def _compute_expected_visits(
    states: DataFrame, transition_probs: DataFrame
) -> DataFrame:
    """Sum the powers of a sparse transition matrix by repeated squaring.

    One table holds the partial sum as ``value`` and the next matrix power as ``power``. Each
    iteration multiplies both by that power in a single join, doubling the number of terms summed.
    """
    columns = ("source", "target", "value", "power")

    def sum_terms(terms: DataFrame) -> DataFrame:
        sums = terms.toDF(*columns).groupBy("source", "target").sum("value", "power")
        return stage(sums.toDF(*columns))

    transitions = transition_probs.toDF("source", "target", "power").withColumn(
        "value", F.lit(0.0)
    )
    matrix = sum_terms(
        states.select("*", "*", F.lit(1.0), F.lit(0.0)).union(
            transitions.select(*columns)
        )
    )
    while not matrix.filter(F.col("power") > _CONVERGENCE_TOLERANCE).isEmpty():
        power = (
            matrix.filter(F.col("power") > 0)
            .drop("value")
            .toDF("start", "source", "step")
        )
        step_prob = F.col("step")
        products = power.join(matrix, "source").select(
            "start", "target", step_prob * F.col("value"), step_prob * F.col("power")
        )
        matrix = sum_terms(matrix.withColumn("power", F.lit(0.0)).union(products))
    return matrix.drop("power")
