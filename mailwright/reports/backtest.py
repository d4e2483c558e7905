"""Backtest historical click-model runs against observed clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.audience.engagement import was_clicked
from mailwright.audience.scores import score_entries
from mailwright.functions.dates import days, explode_date_range
from mailwright.functions.logic import flag
from mailwright.functions.numbers import safe_divide, total
from mailwright.operators.joins import lookup_join
from mailwright.operators.ranking import ntile_from_rank, with_rank_per_group
from mailwright.operators.timeline import is_within_date_range
from mailwright.operators.updates import attach
from mailwright.sources.scratch import checkpoint


def score_decile_lift(
    accounts: DataFrame, activity: DataFrame, num_tiles: int, horizon_days: int
) -> DataFrame:
    """Compute mailed members' post-run click rate per model run and exact score quantile."""
    key_cols = ["run_ts", "uid"]
    scores = (
        score_entries(accounts).groupBy(*key_cols).agg(F.max("score").alias("score"))
    )
    ranked = with_rank_per_group(scores, ["run_ts"], [F.desc("score"), "uid"])
    score_tiles = ranked.select(
        *key_cols,
        ntile_from_rank(F.col("rank"), F.col("ranked"), num_tiles).alias("tile"),
    )

    run_ts = F.col("run_ts")
    send_ts = F.col("send_ts")
    runs = checkpoint(ranked.select(run_ts).distinct())
    run_days = runs.select(
        run_ts, explode_date_range(F.to_date(run_ts), horizon_days + 1).alias("day")
    )
    in_horizon = is_within_date_range("send_ts", runs, days_after=horizon_days)
    responses = (
        lookup_join(
            activity.filter(in_horizon).withColumn("day", F.to_date(send_ts)),
            run_days,
            ["day"],
        )
        .filter((send_ts >= run_ts) & (send_ts < run_ts + days(horizon_days)))
        .groupBy(*key_cols)
        .agg(F.max(flag(was_clicked())).alias("clicked"))
    )
    return (
        attach(score_tiles, responses, on=key_cols)
        .groupBy("run_ts", "tile")
        .agg(
            F.count("*").alias("members"),
            F.count("clicked").alias("mailed"),
            total("clicked").alias("clickers"),
        )
        .withColumn("click_rate", safe_divide("clickers", "mailed"))
    )
