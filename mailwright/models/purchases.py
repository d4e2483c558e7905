"""Purchase propensity and email uplift models for audience members.

Both models take the output of ``get_campaign_members`` with ``with_purchases`` applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions.logic import flag
from mailwright.functions.members import is_mailable
from mailwright.models import logistic
from mailwright.operators.ranking import ntile_from_rank, with_rank
from mailwright.operators.updates import attach
from mailwright.reports.outcomes import get_holdout_members

_NUMERIC_PROFILE_FEATURES = (
    "high_product_rank",
    "be_count",
    "fe_count",
    "total_services",
    "nl_visits",
)
_CATEGORICAL_PROFILE_FEATURES = (
    "relationship_type",
    "subscription_marketing",
    "percentile_group",
    "recency_target_group",
)
# Holdouts have few buyers, so limit treatment interactions to these and regularize heavily.
_INTERACTION_FEATURES = ("experiment", "percentile_group", "recency_target_group")
_UPLIFT_SHRINKAGE = 10.0
_MAILED, _HELD = "mailed", "held"


def build_purchase_examples(members: DataFrame) -> DataFrame:
    """Select each member's ``label`` and the features known before any campaign sales."""
    return members.select(
        "uid",
        *_profile_features(),
        "treatment",
        "offer",
        flag(is_mailable()).alias("mailable"),
        _label_column(),
    )


def train_purchase_model(examples: DataFrame) -> logistic.LogisticModel:
    """Train on the output of ``build_purchase_examples`` for completed campaigns."""
    categorical = [*_CATEGORICAL_PROFILE_FEATURES, "treatment", "offer"]
    return logistic.fit(examples, [*_NUMERIC_PROFILE_FEATURES, "mailable"], categorical)


def build_uplift_examples(members: DataFrame) -> DataFrame:
    """Build examples from randomized holdout experiments, where ``mailed`` is unconfounded."""
    return get_holdout_members(members).select(
        "campaign", "uid", "experiment", "mailed", *_profile_features(), _label_column()
    )


def build_trial_examples(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Build uplift examples from mail-or-hold trials, excluding members without a valid arm.

    A member counts as a buyer if their order count in the trial, net of refunds, is positive.
    """
    join_keys = ["trial_id", "uid"]
    arm = F.lower(F.trim("arm"))
    buyers = orders.groupBy(*join_keys).agg(flag(F.sum("orders") > 0).alias("bought"))
    participants = attach(
        members.filter(arm.isin(_MAILED, _HELD)), buyers, zero=["bought"], on=join_keys
    )
    mailed = (arm == _MAILED).alias("mailed")
    return participants.select(
        *join_keys,
        "start_date",
        "experiment",
        mailed,
        *_profile_features(),
        _label_column(),
    )


def train_uplift_model(examples: DataFrame) -> logistic.LogisticModel:
    """Train one model for both arms (S-learner), with a treatment flag and interaction terms."""
    numeric = [*_NUMERIC_PROFILE_FEATURES, "mailing"]
    main_effects = [
        name
        for name in _CATEGORICAL_PROFILE_FEATURES
        if name not in _INTERACTION_FEATURES
    ]
    categorical = [
        *main_effects,
        *(f"side_and_{name}" for name in _INTERACTION_FEATURES),
    ]
    observed = _with_treatment_features(examples, F.col("mailed"))
    return logistic.fit(observed, numeric, categorical, _UPLIFT_SHRINKAGE)


def with_uplift(examples: DataFrame, model: logistic.LogisticModel) -> DataFrame:
    """Add the purchase probabilities if mailed and if held out, and their difference, ``uplift``."""
    scored = examples
    for name, mailed in (("chance_if_mailed", True), ("chance_if_held", False)):
        scored = model.with_chance(
            _with_treatment_features(scored, F.lit(mailed)), name
        )
    return scored.withColumn(
        "uplift", F.col("chance_if_mailed") - F.col("chance_if_held")
    )


def evaluate_uplift(
    scored: DataFrame, tiles: int = 4, source: str = "campaign"
) -> DataFrame:
    """Compare predicted and observed uplift by quantile, ranking the highest predictions first."""
    members = scored.select(source, "uid", "mailed", "label", "uplift")
    ranked = with_rank(members, [F.desc("uplift"), source, "uid"])
    mailed, label = F.col("mailed"), F.col("label")
    return ranked.groupBy(
        ntile_from_rank(F.col("rank"), F.col("ranked"), tiles).alias("tile")
    ).agg(
        F.count_if(mailed).alias("mailed_members"),
        F.count_if(~mailed).alias("held_members"),
        F.avg("uplift").alias("predicted_uplift"),
        (F.avg(F.when(mailed, label)) - F.avg(F.when(~mailed, label))).alias(
            "observed_uplift"
        ),
    )


def _with_treatment_features(examples: DataFrame, mailed: Column) -> DataFrame:
    arm = F.when(mailed, _MAILED).otherwise(_HELD)
    interactions = {
        f"side_and_{name}": F.concat_ws(":", arm, name)
        for name in _INTERACTION_FEATURES
    }
    return examples.withColumns({"mailing": flag(mailed), **interactions})


def _profile_features() -> list[Column]:
    profile = F.col("profile")
    log_counts = (
        F.log1p(F.greatest(profile[name], F.lit(0))).alias(name)
        for name in _NUMERIC_PROFILE_FEATURES
    )
    return [
        *log_counts,
        *(profile[name].alias(name) for name in _CATEGORICAL_PROFILE_FEATURES),
    ]


def _label_column() -> Column:
    return F.col("bought").alias("label")
