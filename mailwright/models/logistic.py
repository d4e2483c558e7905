"""Logistic regression models trained with Spark ML, stored as tables and scored with joins.

Categorical columns are target-encoded as the smoothed log odds of each level. The encodings are a
table with one row per level, so no level is dropped or collected, whatever the cardinality.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.functions.numbers import safe_divide, total
from mailwright.operators.joins import broadcast_dimension
from mailwright.operators.ranking import with_rank
from mailwright.sources.scratch import checkpoint, literal_frame, stage
from mailwright.sources.store import SnapshotTable, Version

logger = logging.getLogger(__name__)

# Floating-point sums over partitions vary slightly between runs. To keep models reproducible,
# training converges to the unique optimum and weights are then rounded well above that noise.
_DECIMALS = 5
_MAX_STEPS = 200
_NUM_FOLDS = 5
_LEVELS_SCHEMA = "column string, level string, log_odds double"


@dataclass(frozen=True)
class LogisticModel:
    """A model with one weight per feature. Null numerics and unseen levels add 0 to the log odds.

    In ``levels``, null is treated as a level of its own.
    """

    intercept: float
    numeric: Mapping[str, float]
    categorical: Mapping[str, float]
    levels: DataFrame

    @cached_property
    def model_id(self) -> int:
        """A deterministic content hash of the weights and levels."""
        levels_hash = self.levels.agg(F.bit_xor(F.xxhash64("*"))).first()[0]
        content = repr((self.intercept, self.numeric, self.categorical, levels_hash))
        return int(hashlib.sha256(content.encode()).hexdigest()[:12], 16)

    def with_chance(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of label 1 as ``output_col``."""
        weights = [*self.numeric.values(), *self.categorical.values()]
        terms = zip(
            _build_features(self.numeric, self.categorical), weights, strict=True
        )
        log_odds = sum(
            (feature * weight for feature, weight in terms), F.lit(self.intercept)
        )
        encoded = _with_level_log_odds(df, self.levels, self.categorical)
        return encoded.select(
            *df.columns, (1 / (1 + F.exp(-log_odds))).alias(output_col)
        )


def fit(
    examples: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    shrinkage: float = 1.0,
) -> LogisticModel:
    """Fit a model of P(``label`` = 1), grouping examples with equal features into weighted rows.

    ``shrinkage`` is the precision of a zero-mean normal prior on each weight and level: it
    regularizes small samples and matters less as they grow. Members are assigned to folds by
    ``uid``, and the weights are fitted on out-of-fold encodings to prevent target leakage from
    rare levels. With empty or single-class input, only a base rate is learned.
    """
    fold = F.pmod(F.xxhash64("uid"), F.lit(_NUM_FOLDS)) if categorical else F.lit(0)
    grouped = checkpoint(
        examples.groupBy(fold.cast("int").alias("fold"), *numeric, *categorical).agg(
            F.count("label").alias("rows"),
            F.count_if(F.col("label") == 1).alias("positives"),
        )
    )
    counts = grouped.agg(_out_of_fold_counts()).first()[0]
    num_rows, positives = counts[_NUM_FOLDS]
    levels = literal_frame(examples.sparkSession, [], _LEVELS_SCHEMA)
    if positives in (0, num_rows):
        return LogisticModel(
            math.log((positives + 1) / (num_rows - positives + 1)), {}, {}, levels
        )

    if categorical:
        fold_encodings = stage(
            _compute_level_log_odds(grouped, categorical, counts, shrinkage)
        )
        levels = fold_encodings.filter(F.col("fold") == _NUM_FOLDS).drop("fold")
        grouped = _with_level_log_odds(grouped, fold_encodings, categorical, "fold")
    features = array_to_vector(F.array(*_build_features(numeric, categorical))).alias(
        "features"
    )
    penalty = shrinkage / (positives * (1 - positives / num_rows))
    fitted = GeneralizedLinearRegression(
        family="binomial",
        weightCol="rows",
        regParam=penalty,
        tol=1e-7,
        maxIter=_MAX_STEPS,
    ).fit(
        checkpoint(
            grouped.select(
                features, safe_divide("positives", "rows").alias("label"), "rows"
            )
        )
    )
    if fitted.summary.numIterations >= _MAX_STEPS:
        raise ArithmeticError(
            f"the logistic regression has not converged in {_MAX_STEPS} steps"
        )

    coefficients = (fitted.intercept, *fitted.coefficients)
    intercept, *weights = (
        round(float(weight), _DECIMALS) + 0.0 for weight in coefficients
    )
    return LogisticModel(
        intercept,
        dict(zip(numeric, weights[: len(numeric)], strict=True)),
        dict(zip(categorical, weights[len(numeric) :], strict=True)),
        levels,
    )


def load_or_train_model(
    spark: SparkSession, root: str, train: Callable[[], LogisticModel], retrain: bool
) -> LogisticModel:
    """Load the model at ``root``, first training and saving one if missing or ``retrain`` is set.

    Each version stores the levels as rows and the weights as metadata in its notes.
    """

    def train_and_write(version: Version) -> dict:
        model = train()
        model.levels.write.parquet(version.path)
        return {
            name: getattr(model, name)
            for name in ("intercept", "numeric", "categorical")
        }

    table = SnapshotTable(spark, root, _LEVELS_SCHEMA)
    version = (
        table.commit(train_and_write)
        if retrain or not table.latest()
        else table.latest()
    )
    return LogisticModel(**table.notes(version), levels=table.rows_of(version))


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Return one row of ranking and calibration metrics for ``score`` over the labelled uids.

    ``auc``, the area under the ROC curve, is exact: it is computed from the rank sum of the
    positives, with tied scores sharing their mean rank.
    """
    labelled = scored.select("uid", "score", "label").dropna(subset="label")
    twice_mean_rank = (F.min("rank") + F.max("rank")).cast("decimal(19,0)")
    positive_count = F.count_if(F.col("label") == 1)
    ranked = with_rank(labelled, ["score", "uid"])
    score_groups = ranked.groupBy("score").agg(
        F.count("*").alias("rows"),
        positive_count.alias("hits"),
        (positive_count * twice_mean_rank).alias("ranks"),
    )
    sums = map(total, ("rows", "hits", "ranks", F.col("rows") * F.col("score")))
    num_members, positives, twice_rank_sum, score_sum = score_groups.agg(*sums).first()
    pairs = positives * (num_members - positives)
    auc = (
        (int(twice_rank_sum) - positives * (positives + 1)) / (2 * pairs)
        if pairs
        else None
    )
    means = (
        (score_sum / num_members, positives / num_members)
        if num_members
        else (None, None)
    )
    logger.info(
        "%s members: mean score %s, mean label %s, AUC %s", num_members, *means, auc
    )
    schema = "members bigint, mean_score double, mean_label double, auc double"
    return literal_frame(scored.sparkSession, [(num_members, *means, auc)], schema)


def _out_of_fold_counts() -> Column:
    """Aggregate out-of-fold row and positive counts per fold, followed by the overall totals."""

    def count_excluding(fold: int) -> Column:
        names = ("rows", "positives")
        is_other_fold = F.col("fold") != fold
        return F.struct(
            *(total(F.when(is_other_fold, F.col(name))).alias(name) for name in names)
        )

    return F.array(*map(count_excluding, range(_NUM_FOLDS + 1))).alias("counts")


def _compute_level_log_odds(
    grouped: DataFrame,
    columns: Sequence[str],
    counts: Sequence[tuple[int, int]],
    shrinkage: float,
) -> DataFrame:
    """Compute each level's out-of-fold ``log_odds`` relative to the base rate, per ``fold``."""
    base_rate = F.lit([positives / max(num_rows, 1) for num_rows, positives in counts])[
        F.col("fold")
    ]
    positive_count = F.col("seen.positives")
    negative_count = F.col("seen.rows") - F.col("seen.positives")
    odds_ratio = (positive_count * (1 - base_rate) + shrinkage) / (
        negative_count * base_rate + shrinkage
    )
    return (
        grouped.unpivot(["fold", "rows", "positives"], list(columns), "column", "level")
        .groupBy("column", "level")
        .agg(_out_of_fold_counts())
        .select("column", "level", F.posexplode("counts").alias("fold", "seen"))
        .select(
            "column",
            "level",
            "fold",
            F.round(F.log(odds_ratio), _DECIMALS).alias("log_odds"),
        )
    )


def _with_level_log_odds(
    df: DataFrame, levels: DataFrame, columns: Sequence[str], *extra_keys: str
) -> DataFrame:
    for name in columns:
        join_key = F.struct("level", *extra_keys).alias("_level")
        encodings = broadcast_dimension(levels).filter(F.col("column") == name)
        encodings = encodings.select(join_key, F.col("log_odds").alias(f"_odds_{name}"))
        join_condition = F.struct(F.col(name).alias("level"), *extra_keys) == F.col(
            "_level"
        )
        df = df.join(encodings, join_condition, "left").drop("_level")
    return df


def _build_features(numeric: Sequence[str], categorical: Sequence[str]) -> list[Column]:
    names = [*numeric, *(f"_odds_{name}" for name in categorical)]
    return [F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in names]
