"""Jobs that train, apply and backtest models.

Each model is stored under the output folder along with a table of evaluation metrics. With
``retrain=False``, a job scores with the stored model.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.audience.engagement import ENGAGEMENT_COUNTS, with_engagement
from mailwright.audience.holdings import sellable_products, with_product_count
from mailwright.defaults import (
    AS_OF,
    CLICK_MODEL_CUTOFF,
    FIRST_HELD_BACK_TRIAL,
    LAST_NURTURE,
    LAST_UPSELL,
    NEXT_UPSELL,
    OLDER_UPSELL,
    PREVIOUS_UPSELL,
    PRODUCT_MODEL_CUTOFF,
)
from mailwright.functions.dates import timestamp_lit
from mailwright.models import logistic, next_product, purchases
from mailwright.models.clicks import ClickHistory
from mailwright.models.segments import with_segments
from mailwright.operators.joins import lookup_join
from mailwright.reports import backtest
from mailwright.reports.campaigns import get_campaign_members
from mailwright.reports.sales import with_purchases
from mailwright.rules import ProductRules
from mailwright.sources.changes import score_runs_table
from mailwright.sources.scratch import checkpoint, resolve_output_folder, stage
from mailwright.sources.store import SnapshotTable, save
from mailwright.sources.tables import DataDir, Tables


def click_propensity_model(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    cutoff: datetime = CLICK_MODEL_CUTOFF,
    retrain: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each member's probability of clicking their next email from pre-cutoff activity.

    The scores are appended to ``click_scores`` as a run, once per cutoff and model.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    history = ClickHistory(
        tables.accounts, tables.activity, tables.issues, tables.page_views, cutoff
    )
    model = logistic.load_or_train_model(
        spark, f"{folder}/click_model", history.train, retrain
    )
    scored_df = history.score(model)
    score_run_df = scored_df.select(
        "uid",
        timestamp_lit(cutoff).alias("run_ts"),
        F.col("score").alias("value"),
        F.lit(model.model_id).alias("model_id"),
    )
    score_runs_table(spark, folder).append(
        score_run_df, once=f"run of model {model.model_id} at {cutoff}"
    )
    save(logistic.evaluate_predictions(scored_df), f"{folder}/click_model_quality")
    return scored_df


def purchase_propensity_model(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    learn_from: tuple[str, ...] = (OLDER_UPSELL, PREVIOUS_UPSELL),
    retrain: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each audience member's purchase probability, training on earlier campaigns."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)

    def build_examples(*campaign_codes: str) -> DataFrame:
        orders_df = tables.orders.filter(F.col("campaign").isin(list(campaign_codes)))
        return purchases.build_purchase_examples(
            with_purchases(tables.audiences_coded(*campaign_codes), orders_df)
        )

    def train_model() -> logistic.LogisticModel:
        return purchases.train_purchase_model(build_examples(*learn_from))

    model = logistic.load_or_train_model(
        spark, f"{folder}/purchase_model", train_model, retrain
    )
    scored_df = model.with_chance(build_examples(campaign), "score")
    scored_df = checkpoint(scored_df.select("uid", "score", "label"))
    save(logistic.evaluate_predictions(scored_df), f"{folder}/purchase_model_quality")
    return scored_df


def mailing_uplift_model(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    hold_back: tuple[str, ...] = (LAST_UPSELL, LAST_NURTURE),
    retrain: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the purchase uplift from mailing for each member of a randomized holdout test.

    Campaigns in ``hold_back`` are excluded from training and used as the test set.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    members_df = with_purchases(
        get_campaign_members(tables.audiences, tables.campaigns), tables.orders
    )
    in_test_set = F.col("campaign").isin(list(hold_back))
    examples_df = purchases.build_uplift_examples(members_df)
    return _score_uplift(
        examples_df, "campaign", in_test_set, f"{folder}/uplift_model", retrain
    )


def trial_uplift_model(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    hold_back_from: date = FIRST_HELD_BACK_TRIAL,
    retrain: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate each member's purchase uplift from mailing, using the large holdout trials.

    Trials starting on or after ``hold_back_from`` are excluded from training and used as the test
    set. A trial's start date is the earliest ``start_date`` among its rows.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    members_df = tables.trial_members
    trial_starts_df = members_df.groupBy("trial_id").agg(
        F.min("start_date").alias("start_date")
    )
    members_with_start_df = lookup_join(
        members_df.drop("start_date"), trial_starts_df, ["trial_id"]
    )
    examples_df = purchases.build_trial_examples(
        members_with_start_df, tables.trial_orders
    )
    in_test_set = (F.col("start_date") >= hold_back_from).eqNullSafe(True)
    return _score_uplift(
        examples_df, "trial_id", in_test_set, f"{folder}/trial_uplift_model", retrain
    )


def next_product_model(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    cutoff: datetime = PRODUCT_MODEL_CUTOFF,
    offers: int = 3,
    as_of: datetime = AS_OF,
    rules: ProductRules = ProductRules(),
    retrain: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend each member's next products from the sequence of holdings before a cutoff.

    Holdings starting at or after the cutoff form the test set, which determines whether each offer
    was ``taken``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    holdings_df = stage(
        next_product.get_first_subscriptions(tables.subscriptions, tables.products)
    )
    is_before_cutoff = F.col("since") < timestamp_lit(cutoff)
    train_df = holdings_df.filter(is_before_cutoff)
    test_df = holdings_df.filter(~is_before_cutoff)
    candidates_df = sellable_products(tables.products, as_of, rules).select(
        "product_id"
    )
    model_table = SnapshotTable(
        spark, f"{folder}/next_product_model", next_product.MODEL_SCHEMA
    )
    if retrain or not model_table.latest():
        model_table.replace(next_product.train(train_df, candidates_df))
    recommendations_df = next_product.recommend(
        train_df, candidates_df, model_table.read(), offers
    )
    labeled_df = stage(next_product.with_outcome(recommendations_df, test_df))
    save(
        next_product.evaluate_recommendations(labeled_df, test_df, candidates_df),
        f"{model_table.root}_quality",
    )
    return labeled_df


def member_behavior_segments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = NEXT_UPSELL,
    as_of: datetime = AS_OF,
    segments: int = 5,
) -> DataFrame:
    """Cluster an audience into segments by clicks, visits and product count."""
    tables = Tables(spark, data_dir)
    features_df = checkpoint(
        tables.audience(campaign)
        .select("uid")
        .transform(
            with_engagement, tables.activity, tables.issues, tables.page_views, as_of
        )
        .transform(with_product_count, tables.subscriptions)
    )
    return with_segments(features_df, [*ENGAGEMENT_COUNTS, "products"], segments)


def score_decile_lift(
    spark: SparkSession, data_dir: DataDir, *, tiles: int = 10, horizon_days: int = 28
) -> DataFrame:
    """Backtest every click-model run by measuring the subsequent click rate per score decile."""
    tables = Tables(spark, data_dir)
    return backtest.score_decile_lift(
        tables.accounts, tables.activity, tiles, horizon_days
    )


def _score_uplift(
    examples_df: DataFrame,
    source: str,
    in_test_set: Column,
    model_path: str,
    retrain: bool,
) -> DataFrame:
    examples_df = checkpoint(examples_df.withColumn("held_back", in_test_set))

    def train_model() -> logistic.LogisticModel:
        return purchases.train_uplift_model(examples_df.filter(~F.col("held_back")))

    model = logistic.load_or_train_model(
        examples_df.sparkSession, model_path, train_model, retrain
    )
    passthrough_cols = [source, "uid", "experiment", "mailed", "label", "held_back"]
    prediction_cols = ["chance_if_mailed", "chance_if_held", "uplift"]
    scored_df = checkpoint(
        purchases.with_uplift(examples_df, model).select(
            *passthrough_cols, *prediction_cols
        )
    )
    save(
        purchases.evaluate_uplift(scored_df.filter("held_back"), source=source),
        f"{model_path}_quality",
    )
    return scored_df
