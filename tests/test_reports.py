"""Test reports on small datasets against hand-computed or brute-force expected results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from functools import partial
from itertools import pairwise

import pytest

from mailwright.audience import audits, suppressions
from mailwright.plans import captures, emails, sales
from mailwright.reports import click_paths
from mailwright.sources.tables import Tables
from tests.support import (
    at,
    to_multiset,
    collect_by_uid,
    make_df,
    member,
    on,
    rows_of,
    run_sql,
    table,
    write_tables,
)

CAMPAIGN = {
    "sales_campaign_id": 1,
    "campaign": "HarborMay25",
    "email_name": "Harbor",
    "list_build_start_date": on("2025-05-12"),
    "start_date": on("2025-05-22"),
    "end_date": on("2025-06-13"),
    "has_comparison": 0,
}
ISSUES = [
    {
        "issue_id": n,
        "issue_name": f"BE-{n}-LB-HARBOR",
        "subject": "Hi",
        "mailing_family": "Premium",
    }
    for n in (1, 2)
]


@pytest.fixture
def tables(spark, tmp_path):
    """Return a table writer that defaults to one campaign, two issues and one profiled member."""

    def write(**overrides):
        defaults = {
            "sales_campaign": [CAMPAIGN],
            "mail_issue": ISSUES,
            "campaign_audience": [
                member(1, treatment="former", attrs={"level": "4"}, profile={})
            ],
            "product_catalog": [
                {"product_id": n, "product_name": f"P{n}"} for n in (1, 2)
            ],
        }
        return write_tables(tmp_path / "data", **{**defaults, **overrides})

    return write


def make_order(**changes):
    defaults = {"campaign": "HarborMay25", "uid": 1, "orders": 1, "cash": Decimal(100)}
    return {**defaults, "source_code": "S", **changes}


def make_send(uid, issue, click_date, loaded="2025-05-12"):
    dates = {
        "send_date": on("2025-05-12"),
        "click_date": on(click_date),
        "load_date": on(loaded),
    }
    return {"uid": uid, "issue_id": issue, "clicked": 1, **dates}


def make_click(uid, issue, day, link=1, alias="Link 1", loaded="2025-05-12"):
    dates = {"click_date": on(day), "load_date": on(loaded)}
    return {
        "user_id": uid,
        "issue_id": issue,
        "link_id": link,
        "link_alias": alias,
        **dates,
    }


def make_payment(**changes):
    transaction = {
        "transaction_id": 1,
        "transaction_name": "Payment",
        "promotion_name": "WINDOW sale",
    }
    sale = {"deliver_to_uid": 1, "product_id": 1, "order_date": at("2025-05-22")}
    return {**transaction, **sale, "amount_before_taxes": Decimal(100), **changes}


def test_capture_uses_first_content_click(spark, tables):
    clicks = [
        (1, 2, "2025-05-12"),
        (1, 1, "2025-05-14"),
        (2, 2, "2025-07-01"),
        (2, 1, "2025-07-01"),
    ]
    data_dir = tables(
        email_activity=[
            make_send(*row)
            for row in [*clicks, (3, 1, "2025-05-12"), (4, 1, "2025-05-13")]
        ],
        link_click=[
            *(make_click(*row) for row in clicks),
            make_click(3, 1, "2025-05-12", link=2, alias="footer"),
            make_click(4, 1, "2025-05-13", alias=None),
        ],
    )
    captures.first_click_captures(spark, data_dir, view="published")
    actual = collect_by_uid(
        spark.sql("SELECT * FROM published"), "issue_id", "days_since_lb_start"
    )
    assert actual == {1: (2, 1), 2: (1, 51), 4: (1, 2)}


def test_incremental_merge_handles_late_sends_clicks_and_link_aliases(
    spark, tables, tmp_path
):
    click_date = "2025-05-14"
    earlier_date = "2025-05-13"
    late_load_date = "2025-05-19"
    data_dir = tables(
        email_activity=[
            *(make_send(uid, 1, click_date) for uid in (1, 2, 4, 5)),
            make_send(3, 1, click_date, loaded=late_load_date),
            make_send(5, 2, earlier_date, loaded=late_load_date),
        ],
        link_click=[
            *(make_click(uid, 1, click_date) for uid in (1, 3, 5)),
            make_click(2, 1, click_date, loaded=late_load_date),
            make_click(4, 1, click_date, link=7, alias=None),
            make_click(99, 9, click_date, link=7, loaded=late_load_date),
            make_click(5, 2, earlier_date),
        ],
    )

    def run_merge(**options):
        merged = captures.capture_incremental_merge(
            spark, data_dir, output_dir=str(tmp_path), **options
        )
        return collect_by_uid(merged, "merge_action")

    expected = {
        1: "unchanged",
        2: "inserted",
        3: "inserted",
        4: "inserted",
        5: "updated",
    }
    assert run_merge() == expected
    assert run_merge() == expected
    assert run_merge(since=on("2025-05-20")) == dict.fromkeys(expected, "unchanged")


def test_only_order_report_keeps_main_campaign_without_comparison(spark, tables):
    data_dir = tables(campaign_order=[make_order(description="Late window")])
    assert captures.capture_comparison_report(spark, data_dir).count() == 0
    report = captures.order_comparison_report(spark, data_dir)
    actual = rows_of(report, "campaign_type", "treatment", "order_uid")
    assert actual == to_multiset([("Main", "tier_4_relabeled", None)])
    assert collect_by_uid(sales.order_summary(spark, data_dir), "treatment") == {
        1: "former"
    }


def test_pacing_allows_self_comparison_and_counts_days_from_campaign_start(
    spark, tables
):
    comparison_fields = {
        "has_comparison": 1,
        "comparison_id_1": 404,
        "comparison_id_2": 1,
    }
    in_window = {"description": "a WINDOW& b"}
    data_dir = tables(
        sales_campaign=[{**CAMPAIGN, **comparison_fields}],
        campaign_order=[
            make_order(sales_day_num=-11, **in_window),
            make_order(sales_day_num=1, orders=-1, cash=Decimal(-30), **in_window),
            make_order(sales_day_num=None, **in_window),
        ],
    )
    pacing_df = captures.campaign_pacing(spark, data_dir)
    actual = rows_of(
        pacing_df, "campaign_type", "day_num", "running_orders", "running_cash"
    )
    expected_totals = [(-1, 1, 100), (11, 0, 70)]
    assert actual == to_multiset(
        (role, *totals) for role in ("Main", "Comp2") for totals in expected_totals
    )


def test_z_score_is_pooled_and_requires_both_arms_and_outcomes(spark, tables):
    arms_by_offer = {
        "a": ["test", "control"] * 4,
        "b": ["test"],
        "c": ["test", "control"],
    }
    assignments = [
        (offer, arm) for offer, arms in arms_by_offer.items() for arm in arms
    ]
    data_dir = tables(
        campaign_audience=[
            member(uid, offer=offer, attrs={"arm": arm})
            for uid, (offer, arm) in enumerate(assignments)
        ],
        campaign_order=[make_order(uid=uid) for uid in (0, 1, 2, 4, 8)],
    )
    scores = dict(
        sales.ab_test_readout(spark, data_dir).select("offer", "z_score").collect()
    )
    assert scores == {"a": pytest.approx(2**0.5), "b": None, "c": None}


def test_shared_source_code_credits_both_issues_and_duplicate_send_double_counts(
    spark, tables
):
    tracking_params = {"source_code": "S", "utm_campaign": "harbormay25"}
    data_dir = tables(
        email_activity=[make_send(1, issue, "2025-05-12") for issue in (1, 2, 2)],
        link_click=[{"issue_id": issue, **tracking_params} for issue in (1, 1, 2)],
        campaign_order=[make_order()],
    )
    attribution = emails.email_order_attribution(spark, data_dir)
    assert rows_of(attribution, "issue_id", "orders", "cash") == to_multiset(
        [(1, 1, 100), (2, 2, 200)]
    )


def test_live_sales_repeats_cash_per_subscription_since_campaign_start(spark, tables):
    start_dates = ["2025-05-22", "2025-06-01", "2025-05-21"]
    data_dir = tables(
        ledger_line=[
            make_payment(),
            make_payment(promotion_name="window ADDON"),
            make_payment(transaction_name="Refund"),
        ],
        member_subscription=[
            {
                "subscription_id": n,
                "uid": 1,
                "product_id": 1,
                "start_date": at(start_date),
            }
            for n, start_date in enumerate(start_dates)
        ],
    )
    actual = rows_of(
        sales.live_sales(spark, data_dir), "subscription_id", "treatment", "cash"
    )
    assert actual == to_multiset([(0, "former", 100), (1, "former", 100)])


def test_last_click_attribution_uses_inclusive_seven_day_lookback(spark, tables):
    clicks = [
        (1, 5, "2025-05-15"),
        (1, 6, "2025-05-22 00:00:01"),
        (2, 5, "2025-05-14 23:59:59"),
        *((3, issue, "2025-05-22") for issue in (8, 7, None)),
    ]
    data_dir = tables(
        ledger_line=[make_payment(deliver_to_uid=uid) for uid in (1, 2, 3, 3, None)],
        link_click=[
            {"user_id": uid, "issue_id": n, "click_ts": at(ts)} for uid, n, ts in clicks
        ],
    )
    attribution = collect_by_uid(
        emails.last_click_attribution(spark, data_dir), "issue_id", "cash"
    )
    assert attribution == {1: (5, 100), 2: (None, 100), 3: (7, 200), None: (None, 100)}


def test_refunded_member_is_prior_buyer_but_not_net_buyer(spark, tables):
    source = Tables(spark, tables(campaign_order=[make_order(), make_order(orders=-1)]))
    assert sales.buyer_accounts(spark, source.root).count() == 0
    flagged_df = suppressions.with_prior_purchase(
        source.audiences, source.orders, "HarborMay25"
    )
    assert collect_by_uid(
        suppressions.suppress_prior_buyers(flagged_df, "former"), "can_mail"
    ) == {1: 0}


def test_latest_product_counts_ties_and_skips_members_with_unknown_latest_product(
    spark, tables
):
    changes = [
        (1, 1, "2025-02-01"),
        (1, 2, "2025-02-01"),
        (2, 1, "2025-01-01"),
        (2, 99, "2025-02-01"),
    ]
    subscriptions = (
        {"uid": uid, "product_id": n, "date_modified": at(day)}
        for uid, n, day in changes
    )
    audience = table(
        "campaign_audience", *(member(uid, treatment="former") for uid in (1, 2))
    )
    products = Tables(spark, tables()).products
    counts = audits.count_by_latest_product(
        audience, table("member_subscription", *subscriptions), products, "former"
    )
    assert dict(counts.collect()) == {"P1": 1, "P2": 1}


def test_duplicate_campaign_code_raises(spark, tables):
    data_dir = tables(sales_campaign=[CAMPAIGN, {**CAMPAIGN, "sales_campaign_id": 2}])
    with pytest.raises(ValueError, match="more than one campaign"):
        Tables(spark, data_dir).audience("HarborMay25")


@pytest.mark.usefixtures("spark")
class TestClickPaths:
    @staticmethod
    def chance_of_sale(paths, buyers, removed_issue=None):
        transitions = Counter(
            transition
            for uid, path in paths.items()
            for transition in pairwise(["start", *path, uid in buyers and "sale"])
        )
        outgoing_counts = Counter(source for source, _ in transitions.elements())
        probs = Counter()
        for _ in range(300):
            previous_probs, probs = probs, Counter(sale=1)
            for (source, target), count in transitions.items():
                if source != removed_issue:
                    probs[source] += (
                        count / outgoing_counts[source] * previous_probs[target]
                    )
        return probs["start"]

    @staticmethod
    def attribute(paths, buyers):
        clicks = (
            {
                "user_id": uid,
                "issue_id": issue,
                "click_ts": at("2025-05-01") + timedelta(days),
            }
            for uid, path in paths.items()
            for days, issue in enumerate(path + path[::-1])
        )
        buyers_df = make_df("uid bigint", [(uid,) for uid in buyers])
        result = click_paths.multi_touch_attribution(
            table("link_click", *clicks), buyers_df
        )
        return {row.issue_id: row for row in result.collect()}

    def test_removal_effects_match_brute_force(self):
        rng = random.Random(3)
        paths = {uid: rng.sample(range(1, 7), rng.randint(1, 3)) for uid in range(60)}
        paths |= {97: [1, 50, 51], 98: [51, 50]}
        buyers = set(range(0, 60, 4))
        actual = self.attribute(paths, buyers)
        baseline_prob = self.chance_of_sale(paths, buyers)
        effects = {
            issue: 1 - self.chance_of_sale(paths, buyers, issue) / baseline_prob
            for issue in actual
        }
        assert actual.keys() == {*range(1, 7), 50, 51}
        for issue, row in actual.items():
            assert row.members == sum(issue in path for path in paths.values())
            assert row.removal_effect == pytest.approx(effects[issue], abs=1e-12)
            assert row.share == pytest.approx(
                effects[issue] / sum(effects.values()), abs=1e-12
            )
        assert actual[50].removal_effect == actual[51].share == 0

    def test_full_campaign_attribution_on_edge_case_data(self, spark, odd_dir):
        _, paths = run_sql(
            odd_dir,
            """SELECT user_id, list(issue_id ORDER BY first_ts, issue_id) FROM (
                   SELECT user_id, issue_id, min(click_ts) AS first_ts FROM link_click
                   WHERE utm_campaign = 'harbormay25' GROUP BY ALL
               ) WHERE COLUMNS(*) IS NOT NULL GROUP BY user_id""",
        )
        _, buyer_rows = run_sql(
            odd_dir,
            """SELECT uid FROM campaign_order WHERE campaign = 'HarborMay25'
               GROUP BY uid HAVING sum(orders) > 0""",
        )
        conversion_prob = partial(
            self.chance_of_sale, dict(paths), {uid for (uid,) in buyer_rows}
        )
        expected = {
            issue: 1 - conversion_prob(issue) / conversion_prob()
            for issue in {i for _, p in paths for i in p}
        }
        result = emails.multi_touch_attribution(spark, odd_dir).select(
            "issue_id", "removal_effect"
        )
        assert dict(result.collect()) == pytest.approx(expected, abs=1e-12)

    def test_removal_effects_are_null_without_conversions(self):
        assert tuple(self.attribute({1: [7]}, buyers={2})[7]) == (7, 1, None, None)
