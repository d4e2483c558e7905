"""Tests for member history jobs: click bursts, monthly state transitions and recommendations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from mailwright.audience.holdings import sellable_products
from mailwright.defaults import AS_OF, PRODUCT_MODEL_CUTOFF
from mailwright.plans import loads, models, sales
from mailwright.reports.scanners import with_scanner_flag
from mailwright.sources.store import read_snapshot
from mailwright.sources.tables import Tables
from tests.season import (
    CATALOGS,
    TIER1,
    TIER2,
    TIER3,
    TIER4,
    TOP,
    WARM_UP,
    make_click,
    make_subscription,
    make_send,
    write_season,
)
from tests.support import at, to_multiset, on, read_rows, rows_of, table


class TestScanners:
    @pytest.mark.parametrize(("size", "seconds"), [(4, 10), (2, 0)])
    def test_flags_match_brute_force_sliding_window(
        self, like_a_cluster, foreign_settings, size, seconds
    ):
        rng = random.Random(size)
        start = at("2025-03-09 01:57")
        click_rows = [
            {
                "user_id": rng.choice([1, 1, 1, 2, None]),
                "issue_id": rng.choice([1, 1, 1, None]),
                "link_id": rng.choice([1, 2, None]),
                "click_ts": (
                    start + timedelta(seconds=rng.randrange(900)) if n % 50 else None
                ),
            }
            for n in range(400)
        ]
        distinct_clicks = {
            c
            for c in (tuple(row.values()) for row in click_rows)
            if c[0] and c[1] and c[3]
        }
        burst_clicks = set()
        for *partition_key, _, window_start in distinct_clicks:
            window_end = window_start + timedelta(seconds=seconds)
            window_clicks = {
                c
                for c in distinct_clicks
                if [*c[:2]] == partition_key and window_start <= c[3] <= window_end
            }
            burst_clicks |= window_clicks if len(window_clicks) >= size else set()
        click_rows += click_rows[:40]
        flagged_df = with_scanner_flag(table("link_click", *click_rows), size, seconds)
        expected = [
            (*row.values(), tuple(row.values()) in burst_clicks) for row in click_rows
        ]
        assert rows_of(flagged_df, *click_rows[0], "is_scanner") == to_multiset(
            expected
        )
        assert 0 < len(burst_clicks) < len(distinct_clicks)

    def test_capture_is_reattributed_to_first_human_click(self, spark, tmp_path):
        later_issue = 6
        downvote = {"url": "/rate?vote=down"}
        scanner_clicks = [
            make_click(1, WARM_UP, "2025-05-02 10:00", link_id=n, **downvote)
            for n in range(7)
        ]
        scanner_clicks += [make_click(1, WARM_UP, "2025-05-02 10:05")] * 2
        human_clicks = [
            make_click(1, later_issue, "2025-05-04"),
            make_click(2, WARM_UP, "2025-05-02", **downvote),
            {},
        ]
        data_dir = str(tmp_path / "data")
        output_dir = str(tmp_path / "out")
        write_season(
            tmp_path / "data",
            mail_issue=[
                {**CATALOGS["mail_issue"][0], "issue_id": n}
                for n in (WARM_UP, later_issue)
            ],
            email_activity=[
                make_send(1, WARM_UP, "2025-05-02", clicked=1),
                make_send(1, later_issue, "2025-05-04", clicked=1),
            ],
            link_click=scanner_clicks + human_clicks,
        )
        short_window_df = loads.scanner_click_filter(
            spark, data_dir, burst_seconds=299, output_dir=output_dir
        )
        assert rows_of(short_window_df, "scanner_rows") == {(0,): 3}
        impact_df = loads.scanner_click_filter(
            spark, [data_dir, output_dir], output_dir=output_dir
        )
        expected_per_issue = [
            (WARM_UP, 10, 9, 2, 1, 2, 1, 1, 0),
            (later_issue, 1, 0, 1, 1, 0, 0, 0, 1),
        ]
        assert rows_of(impact_df) == to_multiset(
            [*expected_per_issue, (None, 1, *[0] * 7)]
        )
        assert rows_of(Tables(spark, [data_dir, output_dir]).clicks) == rows_of(
            table("link_click", *human_clicks)
        )
        quarantined_df = read_snapshot(spark, f"{output_dir}/link_click").filter(
            "status = 'quarantined'"
        )
        assert rows_of(quarantined_df.drop("status")) == rows_of(
            table("link_click", *scanner_clicks)
        )


def test_subscriber_movement_tracks_signup_upgrade_churn_and_reactivation(
    spark, tmp_path
):
    def with_end_date(
        subscription: dict, end: str | None, modified: str | None = None
    ) -> dict:
        date_fields = {
            "end_date": end and at(end),
            "date_modified": modified and at(modified),
        }
        return {**subscription, "status": None, **date_fields}

    subscriptions = [
        *[
            with_end_date(
                make_subscription(1, TIER1, "2025-01-15"),
                "2025-09-01",
                modified="2025-04-01",
            )
        ]
        * 2,
        with_end_date(make_subscription(1, TOP, "2025-03-01"), "2025-03-01 00:01"),
        {**make_subscription(1, 999, "2025-05-31"), "end_date": at("2020-01-01")},
        with_end_date(make_subscription(2, TIER2, "2025-04-10"), None),
        make_subscription(3, TIER1, "2025-06-01 00:01"),
        {**make_subscription(4, TIER1), "start_date": None},
    ]
    data_dir = write_season(tmp_path, member_subscription=subscriptions)
    transitions = [(1, "none", "TIER1"), (2, "TIER1", "TOP"), (3, "TOP", "former")]
    transitions += [(4, "former", "former"), (5, "former", "other")]
    transitions += [(4, "none", "former"), (5, "former", "former")]
    expected = [(on(f"2025-0{month}-01"), *states, 1) for month, *states in transitions]
    assert rows_of(sales.subscriber_movement(spark, data_dir)) == to_multiset(expected)


class TestNextProducts:
    @staticmethod
    def offers_of(result_df) -> dict:
        offers = defaultdict(list)
        for row in sorted(result_df.collect()):
            offers[row.uid].append((row.product_id, row.taken))
            assert row.position == len(offers[row.uid])
        return offers

    def test_recommendations_use_history_without_data_leakage(
        self, spark, tmp_path, like_a_cluster
    ):
        purchases = {
            1: [TIER1, TIER4],
            2: [TIER1, TIER4],
            3: [TIER2, TIER3],
            4: [TIER1],
            5: [TIER2],
        }
        purchases |= {6: [TOP, TIER4, TIER3, TIER2], 7: [999]}
        pre_cutoff = [
            make_subscription(u, p, f"202{n}-01-01")
            for u in purchases
            for n, p in enumerate(purchases[u])
        ]
        post_cutoff = [make_subscription(u, TOP, "2025-05-12") for u in (1, 2, 3, 4, 8)]
        post_cutoff.append(make_subscription(5, TIER3, "2026-01-01"))
        options = {"output_dir": str(tmp_path / "out")}
        training_dir = write_season(
            tmp_path / "first", member_subscription=pre_cutoff + post_cutoff
        )
        offers = self.offers_of(
            models.next_product_model(spark, training_dir, **options)
        )
        assert offers[4] == [(TIER4, 0), (TIER2, 0), (TIER3, 0)]
        assert offers[5] == [(TIER3, 1), (TIER4, 0), (TIER1, 0)]
        assert offers[6] == [(TIER1, 0)] and offers.keys() == set(range(1, 7))
        metrics = read_snapshot(
            spark, f"{tmp_path}/out/next_product_model_quality"
        ).first()
        assert metrics == (5, pytest.approx((1 / 3 * 3 + 0 + 1) / 5))

        inference_dir = write_season(
            tmp_path / "second", member_subscription=[make_subscription(9, TIER1)]
        )
        predictions_df = models.next_product_model(
            spark, inference_dir, retrain=False, **options
        )
        assert self.offers_of(predictions_df) == {9: offers[4]}

    def test_model_performs_as_well_as_transition_count_baseline(
        self, spark, data_root
    ):
        data_dir = str(data_root / "sf0.1")
        catalog_ids = {
            row["product_id"] for row in read_rows(data_dir, "product_catalog")
        }
        sellable_rows = sellable_products(
            Tables(spark, data_dir).products, AS_OF
        ).collect()
        candidates = {row.product_id for row in sellable_rows}
        first_purchases = defaultdict(dict)
        for row in read_rows(data_dir, "member_subscription"):
            start_dates, product_id, start = (
                first_purchases[row["uid"]],
                row["product_id"],
                row["start_date"],
            )
            if row["uid"] is not None and start and product_id in catalog_ids:
                start_dates[product_id] = min(start, start_dates.get(product_id, start))
        history = {
            uid: {p: t for p, t in start_dates.items() if t < PRODUCT_MODEL_CUTOFF}
            for uid, start_dates in first_purchases.items()
        }
        transition_counts = Counter(
            (p, c) for h in history.values() for p in h for c in h if h[c] > h[p]
        )
        buyers = [
            u
            for u, h in history.items()
            if h and candidates & first_purchases[u].keys() - h.keys()
        ]

        def mean_reciprocal_rank(rank_fn) -> float:
            hit_ranks = (
                [
                    rank
                    for rank, c in enumerate(rank_fn(u), 1)
                    if c in first_purchases[u]
                ]
                for u in buyers
            )
            return sum(1 / ranks[0] for ranks in hit_ranks if ranks) / len(buyers)

        def rank_by_transition_count(uid: int) -> list[int]:
            unowned = candidates - history[uid].keys()
            return sorted(
                unowned,
                key=lambda c: (-sum(transition_counts[p, c] for p in history[uid]), c),
            )[:3]

        offers = self.offers_of(models.next_product_model(spark, data_dir))
        assert (
            offers.keys()
            == {uid for uid, start_dates in history.items() if start_dates}
            and len(buyers) > 1000
        )
        assert (
            mean_reciprocal_rank(lambda uid: [c for c, _ in offers[uid]])
            >= mean_reciprocal_rank(rank_by_transition_count) - 0.01
        )
