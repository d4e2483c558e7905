"""Click-model scores, stored on accounts as one array element per member and model run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions.logic import flag
from mailwright.functions.numbers import nan_to_null
from mailwright.operators.attributes import upsert_attrs
from mailwright.operators.updates import attach


def score_entries(accounts: DataFrame) -> DataFrame:
    """Explode scores to ``uid``, ``run_ts``, ``score``, dropping null runs and null/NaN scores."""
    entries = accounts.select("uid", F.inline("scores"))
    scores = entries.select("uid", "run_ts", nan_to_null(F.col("value")).alias("score"))
    return scores.filter(F.col("run_ts").isNotNull() & F.col("score").isNotNull())


def latest_entries(accounts: DataFrame) -> DataFrame:
    """Return members scored in the latest run overall, with their ``entries`` from that run."""
    return (
        _with_latest_run_entries(accounts)
        .filter(F.array_size("entries") > 0)
        .select("uid", "entries")
    )


def latest_scores(accounts: DataFrame) -> DataFrame:
    """Return the highest ``score`` and its ``model_id`` for each member in the latest run."""
    top_entries = latest_entries(accounts).select(
        "uid", F.array_max("entries").alias("best")
    )
    return top_entries.select("uid", "best.score", "best.model_id")


def with_scores(audience: DataFrame, accounts: DataFrame, *also: Column) -> DataFrame:
    """Add ``scored``, ``score`` and ``model_id``. A scored member's score can still be null.

    Pass extra account columns in ``also`` to select them in the same scan and join.
    """
    top_entry = F.array_max("entries").alias("best")
    is_scored = flag(F.array_size("entries") > 0)
    members = _with_latest_run_entries(accounts).select(
        "uid", top_entry, is_scored.alias("scored"), *also
    )
    return attach(audience, members.select("*", "best.*").drop("best"), zero=["scored"])


def record_scores(audience: DataFrame) -> DataFrame:
    """Upsert non-null scores and model ids from ``with_scores`` into ``attrs``, mailable or not."""
    return upsert_attrs(
        audience, {"model_score": F.col("score"), "model_id": F.col("model_id")}
    )


def score_sort_key() -> list[Column]:
    """Return an ascending sort key: highest score first, nulls last, ties broken by uid."""
    score = F.col("score")
    return [score.isNull(), -F.coalesce(score, F.lit(0.0)), F.col("uid")]


def _with_latest_run_entries(accounts: DataFrame) -> DataFrame:
    # Use a scalar subquery and a per-row array filter to avoid shuffling the accounts.
    latest_run_ts = accounts.select(F.max(F.array_max("scores.run_ts"))).scalar()
    entries = F.transform(
        F.filter("scores", lambda entry: entry["run_ts"] == F.col("newest_run")),
        lambda entry: F.struct(
            nan_to_null(entry["value"]).alias("score"),
            entry["model_id"].alias("model_id"),
        ),
    )
    return accounts.withColumn("newest_run", latest_run_ts).withColumn(
        "entries", entries
    )
