"""Test models against simple baselines on holdout data, and for leakage and order dependence."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pytest

from mailwright import catalog
from mailwright.defaults import CLICK_MODEL_CUTOFF
from mailwright.models import logistic, purchases
from mailwright.models.segments import with_segments
from mailwright.plans import models
from mailwright.sources.schemas import SCHEMAS
from mailwright.sources.store import Versions
from tests.support import (
    collect_by_uid,
    make_df,
    member,
    read_rows,
    rows_of,
    run_sql,
    table,
    write_tables,
)


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def auc(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def read_committed_versions(spark, store_dir):
    return spark.read.parquet(
        *(version.path for version in Versions(spark, str(store_dir)).committed())
    )


def write_reversed_copy(data_dir, output_dir, **filters):
    """Copy all tables in reverse row order, applying the per-table predicates in ``filters``."""
    rows = {
        name: list(filter(filters.get(name), read_rows(data_dir, name)))[::-1]
        for name in SCHEMAS
    }
    return write_tables(output_dir, **rows)


def test_logistic_fit_recovers_known_coefficients(spark):
    rng = random.Random(5)
    features = [
        (rng.choice([-1.0, 0.0, 1.0]), rng.choice(["a", None])) for _ in range(20_000)
    ]
    rows = [
        (
            uid,
            x,
            kind,
            int(rng.random() < 1 / (1 + math.exp(1 - 2 * x - (kind == "a")))),
        )
        for uid, (x, kind) in enumerate(features)
    ]
    model = logistic.fit(
        make_df("uid int, x double, kind string, label int", rows), ["x"], ["kind"]
    )
    test_df = make_df("x double, kind string", [(0.0, None), (1.0, None), (0.0, "a")])
    base_logit, x_logit, kind_logit = (
        math.log(row.p / (1 - row.p))
        for row in model.with_chance(test_df, "p").collect()
    )
    assert (base_logit, x_logit - base_logit, kind_logit - base_logit) == pytest.approx(
        (-1, 2, 1), abs=0.1
    )


def test_auc_is_exact_for_close_and_tied_scores(like_a_cluster):
    def compute_auc(*rows):
        scored = make_df(
            "uid int, score double, label int", [(n, *r) for n, r in enumerate(rows)]
        )
        return logistic.evaluate_predictions(scored).first().auc

    assert compute_auc((0.00009, 1), (0.00001, 0)) == 1
    assert (
        compute_auc((0.2, 1), (0.2, 0), (0.2, 0), (0.1, 0), (0.9, 1), (0.5, None))
        == 5 / 6
    )
    assert compute_auc((0.2, 1)) is None


class TestClickModel:
    def test_outperforms_click_rate_baseline_and_is_calibrated(
        self, spark, large_dir, tmp_path
    ):
        scored = models.click_propensity_model(
            spark, large_dir, output_dir=str(tmp_path)
        ).toPandas()
        assert scored.score.between(0, 1).all()
        labeled = scored.dropna()
        model_auc = auc(labeled.score, labeled.label)
        assert model_auc > auc(
            (labeled.prior_clicks / labeled.prior_sends).fillna(0), labeled.label
        )
        assert labeled.score.mean() == pytest.approx(labeled.label.mean(), abs=0.03)
        assert read_committed_versions(
            spark, tmp_path / "click_model_quality"
        ).first().auc == pytest.approx(model_auc, abs=1e-12)

    def test_features_and_labels_match_sql_without_temporal_leakage(
        self, spark, odd_dir, tmp_path
    ):
        _, expected = run_sql(
            odd_dir,
            """SELECT uid, count(*) FILTER (early), count(*) FILTER (early AND hit = 1),
                      first(hit ORDER BY send_ts, hit DESC) FILTER (NOT early)
               FROM member_account LEFT JOIN (
                   SELECT *, send_ts < '2025-05-12' AS early, if(clicked >= 1, 1, 0) AS hit
                   FROM email_activity
               ) USING (uid) GROUP BY uid""",
        )
        scored = models.click_propensity_model(spark, odd_dir, output_dir=str(tmp_path))
        assert collect_by_uid(scored, "prior_sends", "prior_clicks", "label") == {
            r[0]: r[1:] for r in expected
        }

        def before_cutoff(column):
            return (
                lambda row: row[column] is not None and row[column] < CLICK_MODEL_CUTOFF
            )

        pre_cutoff_dir = write_reversed_copy(
            odd_dir,
            tmp_path / "past",
            email_activity=before_cutoff("send_ts"),
            web_event=before_cutoff("event_ts"),
        )
        for retrain in (True, False):
            rescored = models.click_propensity_model(
                spark, pre_cutoff_dir, retrain=retrain, output_dir=str(tmp_path)
            )
            assert collect_by_uid(rescored, "score") == collect_by_uid(scored, "score")
        assert len(Versions(spark, f"{tmp_path}/click_model").committed()) == 2
        assert collect_by_uid(
            read_committed_versions(spark, tmp_path / "click_scores"), "value"
        ) == collect_by_uid(scored, "score")


class TestPurchaseModel:
    def test_outperforms_percentile_group_purchase_rate_baseline(
        self, spark, large_dir
    ):
        sql = """
            WITH rows AS (SELECT *, profile.percentile_group AS bracket FROM ${member_outcomes})
            SELECT uid, bought::INTEGER, avg(bought::INTEGER)
                FILTER (campaign IN ('KestrelFeb25', 'LagoonApr25')) OVER (PARTITION BY bracket)
            FROM rows QUALIFY campaign = 'HarborMay25'
        """
        _, expected = run_sql(large_dir, catalog.expand_sql(sql))
        scored = models.purchase_propensity_model(spark, large_dir).toPandas()
        assert dict(zip(scored.uid, scored.label)) == {
            uid: label for uid, label, _ in expected
        }
        baseline = scored.uid.map({uid: rate for uid, _, rate in expected})
        assert auc(scored.score, scored.label) > auc(baseline, scored.label)

    def test_matches_baseline_auc_with_high_cardinality_features(self, spark):
        rng = random.Random(1)
        rates = [rng.betavariate(1, 5) for _ in range(400)]

        def generate_campaign():
            # ``relationship`` is noise with thousands of levels; the model must not overfit to it.
            rows = (
                (uid, f"{uid % 400}", f"{rng.randrange(4000)}", rng.random() < rate)
                for uid, rate in enumerate(rates * 30)
            )
            schema = "uid int, bracket string, relationship string, bought boolean"
            return make_df(schema, rows).selectExpr("*", "int(bought) AS label")

        train_df = generate_campaign()
        test_df = generate_campaign()
        model = logistic.fit(train_df, [], ["bracket", "relationship"])
        scored = model.with_chance(test_df, "score").toPandas()
        baseline = scored.bracket.map(
            train_df.toPandas().groupby("bracket").label.mean()
        )
        assert (
            auc(scored.score, scored.label) > auc(baseline, scored.label) - 0.005 > 0.7
        )

    def test_target_campaign_orders_do_not_leak_into_scores(
        self, spark, odd_dir, tmp_path
    ):
        filtered_dir = write_reversed_copy(
            odd_dir,
            tmp_path,
            campaign_order=lambda row: row["campaign"] != "HarborMay25",
        )
        scores = [
            collect_by_uid(models.purchase_propensity_model(spark, d), "score")
            for d in (odd_dir, filtered_dir)
        ]
        assert scores[0] == scores[1]
        assert all(0 < score < 1 for score in scores[0].values())


class TestUpliftModel:
    def test_identifies_group_with_positive_uplift(self, spark):
        cohorts = list(product(["low_mailed", "low_held"], ["swayed", "loyal"]))
        rows = (
            member(
                4 * n + cohort_index,
                treatment=treatment,
                profile={"percentile_group": group},
            )
            for n in range(2_000)
            for cohort_index, (treatment, group) in enumerate(cohorts)
        )
        buyers_per_100 = (
            "if(treatment = 'low_held' AND profile.percentile_group = 'swayed', 5, 30)"
        )
        members = table("campaign_audience", *rows).selectExpr(
            "*", "'C' AS campaign", f"int(uid div 4 % 100 < {buyers_per_100}) AS bought"
        )
        examples = purchases.build_uplift_examples(members)
        scored = purchases.with_uplift(examples, purchases.train_uplift_model(examples))
        uplift = dict(scored.groupBy("percentile_group").avg("uplift").collect())
        assert uplift == pytest.approx({"swayed": 0.25, "loyal": 0}, abs=0.03)
        top_tile, bottom_tile = sorted(
            purchases.evaluate_uplift(scored, tiles=2).collect()
        )
        assert (top_tile.observed_uplift, bottom_tile.observed_uplift) == pytest.approx(
            (0.25, 0)
        )

    def test_holdout_orders_do_not_leak_into_uplift(self, spark, odd_dir, tmp_path):
        def is_training_order(row):
            return row["campaign"] not in ("HarborMay25", "NurtureMay25")

        filtered_dir = write_reversed_copy(
            odd_dir, tmp_path, campaign_order=is_training_order
        )
        with_holdout, without_holdout = (
            rows_of(
                models.mailing_uplift_model(spark, data_dir),
                "campaign",
                "uid",
                "uplift",
            )
            for data_dir in (odd_dir, filtered_dir)
        )
        assert with_holdout and with_holdout == without_holdout

    def test_holdout_uplift_is_positive_and_calibrated(self, spark, large_dir):
        holdout = (
            models.mailing_uplift_model(spark, large_dir).where("held_back").toPandas()
        )
        observed = (
            holdout.label[holdout.mailed].mean() - holdout.label[~holdout.mailed].mean()
        )
        assert holdout.uplift.mean() > 0
        assert holdout.uplift.mean() == pytest.approx(observed, abs=0.02)

    def test_ranking_generalizes_to_holdout_trials(self, spark, large_dir, tmp_path):
        scored = models.trial_uplift_model(spark, large_dir, output_dir=str(tmp_path))
        assert 0 < scored.where("held_back").count() < scored.count() / 2
        top_tile, *_, bottom_tile = sorted(
            read_committed_versions(
                spark, tmp_path / "trial_uplift_model_quality"
            ).collect()
        )
        assert top_tile.observed_uplift > 2 * max(bottom_tile.observed_uplift, 0.01)
        assert top_tile.predicted_uplift == pytest.approx(
            top_tile.observed_uplift, abs=0.03
        )

    def test_trial_arms_are_normalized_and_refunds_offset_orders(self, spark):
        arms = {1: " Mailed ", 2: "held", 3: None, 4: "mailed"}
        members = ({"trial_id": 1, "uid": uid, "arm": arm} for uid, arm in arms.items())
        order_rows = [(1, 1, 1), (1, 4, 1), (1, 4, -1), (2, 2, 1), (1, 9, 1)]
        orders = (
            dict(zip(("trial_id", "uid", "orders"), row, strict=True))
            for row in order_rows
        )
        examples = purchases.build_trial_examples(
            table("trial_member", *members), table("trial_order", *orders)
        )
        assert collect_by_uid(examples, "mailed", "label") == {
            1: (True, 1),
            2: (False, 0),
            4: (True, 0),
        }


class TestSegments:
    @staticmethod
    def points(counts):
        log_counts = np.log1p(np.asarray(counts, dtype=float))
        return log_counts / np.where(
            np.ptp(log_counts, axis=0) > 0, log_counts.std(axis=0), np.inf
        )

    @staticmethod
    def distances(points, segments):
        centroids = np.array(
            [points[segments == s].mean(axis=0) for s in np.unique(segments)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def test_assigns_nearest_centroid_regardless_of_row_order(
        self, spark, odd_dir, tmp_path
    ):
        result = models.member_behavior_segments(spark, odd_dir).toPandas()
        points = self.points(result[["clicks", "visits", "products"]])
        segments = result.segment.values
        assert set(segments) == set(range(5))
        assert (self.distances(points, segments).argmin(axis=1) == segments).all()
        reversed_result = models.member_behavior_segments(
            spark, write_reversed_copy(odd_dir, tmp_path)
        )
        assert collect_by_uid(reversed_result, "segment") == dict(
            zip(result.uid, segments)
        )

    def test_minimizes_within_cluster_sum_of_squares(self, spark):
        counts = [(0, 0), (0, 1), (1, 0), (3, 9), (4, 7), (9, 0), (20, 1), (5000, 900)]
        df = make_df(
            "uid int, a bigint, b bigint",
            [(uid, *pair) for uid, pair in enumerate(counts)],
        )
        segment_by_uid = collect_by_uid(with_segments(df, ["a", "b"], 3), "segment")
        points = self.points(counts)

        def compute_inertia(segments):
            return self.distances(points, np.array(segments)).min(axis=1).sum()

        min_inertia = min(map(compute_inertia, product(range(3), repeat=len(counts))))
        assert compute_inertia(
            [segment_by_uid[uid] for uid in range(len(counts))]
        ) == pytest.approx(min_inertia)

    def test_fewer_distinct_points_than_segments(self, spark):
        df = make_df(
            "uid int, a bigint, constant bigint", [(1, 0, 7), (2, 0, 7), (3, 4, 7)]
        )
        assert collect_by_uid(with_segments(df, ["a", "constant"], 5), "segment") == {
            1: 0,
            2: 0,
            3: 1,
        }

    def test_converges_with_many_distinct_points(self, spark):
        df = spark.range(12_000).selectExpr("id % 100 AS a", "id div 100 AS b")
        result = with_segments(df, ["a", "b"], 5).toPandas()
        nearest = self.distances(
            self.points(result[["a", "b"]]), result.segment.values
        ).argmin(axis=1)
        assert (nearest == result.segment).all()
