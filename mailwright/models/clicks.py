"""Predict the probability that a member clicks their next email."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.audience.engagement import member_visits, was_clicked
from mailwright.functions.dates import days, timestamp_lit
from mailwright.functions.emails import is_campaign_email
from mailwright.functions.logic import flag
from mailwright.models import logistic
from mailwright.operators.joins import broadcast_dimension
from mailwright.operators.updates import attach
from mailwright.rules import EmailRules
from mailwright.sources.scratch import checkpoint

# Training features are computed as of this long before the cutoff; labels come from the next send.
_TRAINING_CUTOFF_OFFSET = timedelta(days=28)
_RECENT_SEND_DAYS = 90
_RECENT_VISIT_DAYS = 21
_COUNT_COLUMNS = (
    "sends",
    "clicks",
    "opens",
    "campaign_sends",
    "recent_sends",
    "recent_clicks",
    "visits",
)


class ClickHistory:
    """Per-member engagement as of a scoring cutoff and an earlier training cutoff.

    Both are computed in one pass over each log. Events at or after the scoring cutoff never leak
    into the model; they only provide the ``label`` used to evaluate the scores.
    """

    def __init__(
        self,
        accounts: DataFrame,
        activity: DataFrame,
        issues: DataFrame,
        page_views: DataFrame,
        cutoff: datetime,
    ) -> None:
        train_cutoff = timestamp_lit(cutoff - _TRAINING_CUTOFF_OFFSET)
        score_cutoff = timestamp_lit(cutoff)
        campaign_flags = issues.select(
            "issue_id", is_campaign_email(EmailRules()).alias("of_campaign")
        )
        sends = (
            activity.join(broadcast_dimension(campaign_flags), "issue_id", "left")
            .groupBy("uid")
            .agg(
                _aggregate_sends_before(
                    train_cutoff, F.col("send_ts") < score_cutoff
                ).alias("then_sends"),
                _aggregate_sends_before(score_cutoff, F.lit(True)).alias("now_sends"),
            )
        )
        visits = (
            member_visits(page_views)
            .groupBy("uid")
            .agg(
                _count_visits_before(train_cutoff).alias("then_visits"),
                _count_visits_before(score_cutoff).alias("now_visits"),
            )
        )
        self._members = checkpoint(
            attach(attach(accounts.select("uid"), sends), visits)
        )

    def train(self) -> logistic.LogisticModel:
        return logistic.fit(
            self._as_of("then").dropna(subset="label"), list(_build_features())
        )

    def score(self, model: logistic.LogisticModel) -> DataFrame:
        """Return each member's ``score``, prior send and click counts, and observed ``label``."""
        return model.with_chance(self._as_of("now"), "score").select(
            "uid",
            F.col("sends").alias("prior_sends"),
            F.col("clicks").alias("prior_clicks"),
            "score",
            "label",
        )

    def _as_of(self, prefix: str) -> DataFrame:
        counts = self._members.select(
            "uid", f"{prefix}_sends.*", F.col(f"{prefix}_visits").alias("visits")
        )
        return counts.fillna(0, list(_COUNT_COLUMNS)).withColumns(_build_features())


def _aggregate_sends_before(cutoff: Column, in_label_window: Column) -> Column:
    send_ts = F.col("send_ts")
    before_cutoff = send_ts < cutoff
    is_recent = send_ts >= cutoff - days(_RECENT_SEND_DAYS)
    next_send = F.min(F.when(~before_cutoff & in_label_window, send_ts))
    next_clicked_send = F.min(
        F.when(~before_cutoff & in_label_window & was_clicked(), send_ts)
    )
    return F.struct(
        F.count_if(before_cutoff).alias("sends"),
        F.count_if(before_cutoff & was_clicked()).alias("clicks"),
        F.count_if(before_cutoff & (F.col("opened") >= 1)).alias("opens"),
        F.count_if(before_cutoff & F.col("of_campaign")).alias("campaign_sends"),
        F.count_if(before_cutoff & is_recent).alias("recent_sends"),
        F.count_if(before_cutoff & is_recent & was_clicked()).alias("recent_clicks"),
        F.when(next_send.isNotNull(), flag(next_send == next_clicked_send)).alias(
            "label"
        ),
    )


def _count_visits_before(cutoff: Column) -> Column:
    event_ts = F.col("event_ts")
    return F.count_if(
        (event_ts < cutoff) & (event_ts >= cutoff - days(_RECENT_VISIT_DAYS))
    )


def _build_features() -> dict[str, Column]:
    def log_odds(
        successes: str, trials: str, prior_successes: float, prior_failures: float
    ) -> Column:
        """Return a rate as log odds, smoothed towards the prior when there are few trials."""
        return F.log(
            (F.col(successes) + prior_successes)
            / (F.col(trials) - F.col(successes) + prior_failures)
        )

    return {
        "click_odds": log_odds("clicks", "sends", 0.5, 3),
        "recent_click_odds": log_odds("recent_clicks", "recent_sends", 0.5, 3),
        "open_odds": log_odds("opens", "sends", 2, 2),
        "campaign_odds": log_odds("campaign_sends", "sends", 2, 2),
        "log_visits": F.log1p("visits"),
    }
