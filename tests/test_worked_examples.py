"""End-to-end job tests on small datasets, with expected results computed by hand from the rules."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from mailwright import catalog
from mailwright.session import with_settings
from tests.season import (
    HARBOR,
    JUNE,
    LAGOON,
    LAGOON_WARM_UP,
    MAY,
    NURTURE_1,
    NURTURE_2,
    SALE,
    SUMMIT,
    TIER1,
    TIER2,
    TIER3,
    TIER4,
    TOP,
    WARM_UP,
    make_sync_change,
    make_click,
    make_subscription,
    of,
    make_order,
    make_scored_account,
    make_send,
    write_season,
)
from tests.support import at, to_multiset, on, read_rows, rows_of


@pytest.fixture
def given(spark, tmp_path):
    """Write input tables and return a helper that checks job output on all or selected columns."""

    def write_tables(**tables):
        data_dir = write_season(tmp_path, **tables)

        def check(
            job_name: str, expected: list[tuple], columns: str = "", **options
        ) -> None:
            result_df = catalog.discover_jobs()[job_name](spark, data_dir, **options)
            assert rows_of(result_df, *columns.split()) == to_multiset(expected)

        return check

    return write_tables


class TestSuppressions:
    def test_negative_feedback_suppresses_all_customer_accounts(self, given):
        customers = {1: 7, 2: 7, 3: 8, 4: 9}
        downvote = {"url": "/rate?vote=down"}
        given(
            campaign_audience=[
                of(SUMMIT, uid, can_mail=int(uid != 2)) for uid in customers
            ],
            member_account=[
                {"uid": uid, "customer_id": cid} for uid, cid in customers.items()
            ],
            link_click=[
                make_click(7, SALE, "2025-05-11", **downvote),
                make_click(8, NURTURE_1, "2025-05-11", **downvote),
                make_click(9, SALE, "2025-05-11", url="/rate?VOTE=down"),
            ],
        )(
            "suppress_negative_feedback",
            [
                (1, 0, "feedback_held", 1),
                (2, 0, None, None),
                *((n, 1, None, None) for n in (3, 4)),
            ],
        )

    def test_opt_outs_match_exactly_and_also_flag_unmailable_members(self, given):
        opt_outs = {
            1: ["IX-NURTURE"] * 2,
            2: ["IX-NURTURE"],
            3: ["ix-nurture"],
            4: ["IX-NURTURE"],
        }
        given(
            campaign_audience=[
                of(JUNE, 1),
                of(JUNE, 2, can_mail=0, suppressions={"other": 1}),
                of(JUNE, 3),
                of(JUNE, 4, suppressions=None),
            ],
            member_account=[
                {"uid": uid, "opt_out_iids": iids} for uid, iids in opt_outs.items()
            ],
        )(
            "suppress_opt_outs",
            [(1, 0, 1, 1), (2, 0, 1, 2), (3, 1, None, 0), (4, 0, None, None)],
        )

    def test_product_access_requires_exact_product_code_set_to_one(self, given):
        access = [{"TIER4": 1}, {"TIER4": 0, "TIER3": 1}, {"tier4": 1}, None]
        given(
            campaign_audience=[
                of(SUMMIT, uid, product_access=a) for uid, a in enumerate(access)
            ]
        )(
            "suppress_product_access",
            [(0, 0, 1, 1), *((uid, 1, None, 0) for uid in (1, 2, 3))],
        )

    def test_single_product_requires_one_non_bundle_entry_product(self, given):
        holdings = [(1, TIER1), (1, TIER1), (2, TIER2), (3, TIER1), (3, TIER3)]
        given(
            campaign_audience=[of(JUNE, uid) for uid in (1, 2, 3, 4)],
            member_subscription=[
                *(make_subscription(*pair) for pair in holdings),
                make_subscription(1, TIER3, status=2),
            ],
        )(
            "suppress_not_single_product",
            [(1, 1, None, 0), *((uid, 0, 1, 1) for uid in (2, 3, 4))],
        )

    def test_opt_out_propagates_transitively_through_shared_emails(self, given):
        # Synthetic email addresses.
        contacts = {
            1: [{"email": "a@example.test"}],
            2: [{"email": " A@example.test"}, {"email": "b@example.test"}],
            3: [
                {"email": "b@example.test"},
                {"email": "c@example.test", "crm_opt_out": "N"},
            ],
            4: [{"email": "d@example.test"}],
        }
        given(
            campaign_audience=[of(JUNE, 1), of(JUNE, 4)],
            member_account=[
                {"uid": uid, "emails": emails} for uid, emails in contacts.items()
            ],
        )("suppress_linked_opt_outs", [(1, 0, 1), (4, 1, None)])

    def test_finalizes_manually_edited_audience(self, given):
        check = given(
            campaign_audience=[
                of(MAY, 1, treatment="low_held"),
                of(MAY, 2, offer=""),
                of(MAY, 3, treatment="top_scored", suppressions=None),
                of(MAY, 4, treatment="top_scored", can_mail=0),
            ]
        )
        check(
            "suppress_unscored",
            [(1, 0, "unscored", 1), (2, 1, None, None), (3, 1, "top_scored", None)]
            + [(4, 0, "top_scored", None)],
        )
        check(
            "close_out_audience",
            [(1, 0, None), (2, 0, None), (3, 1, "IX-NURTURE"), (4, 0, None)],
            "uid can_mail iid",
        )


class TestFeatures:
    def test_product_holdings(self, given):
        check = given(
            campaign_audience=[of(SUMMIT, uid) for uid in (1, 2, 3)],
            member_subscription=[
                make_subscription(1, TIER1, "2024-12-16"),
                make_subscription(2, TIER1, "2024-12-15 23:59"),
                make_subscription(2, TIER2),
                make_subscription(2, TIER2),
                make_subscription(2, 99),
                make_subscription(3, TIER2, "2025-06-01", status=3),
                make_subscription(4, TIER2),
            ],
        )
        check("product_holding_flags", [(1, 1, 0, 1), (2, 0, 1, 0), (3, 0, 0, 0)])
        check("product_owners", [(1, "TIER1"), (2, "TIER1"), (2, "TIER2")])
        check("multi_product_owners", [(2, 3)])

    def test_tagging_inserts_but_never_overwrites(self, given):
        key = "single_product"
        attr_maps = [
            None,
            {key: "1"},
            {key: "0", "note": "x"},
            {key: None},
            {key: "1"},
            None,
        ]
        given(
            campaign_audience=[
                of(JUNE, uid, attrs=attrs) for uid, attrs in enumerate(attr_maps)
            ],
            member_subscription=[make_subscription(uid, TIER1) for uid in range(4)],
        )(
            "single_product_tagging",
            [
                (0, "inserted", "1", 1),
                (1, "present", "1", 1),
                (2, "conflict", "0", 2),
                (3, "conflict", None, 1),
                (4, "not_single", "1", 1),
                (5, "not_single", None, 0),
            ],
        )

    def test_bundle_credit_counts_each_component_once(self, given):
        subscriptions = [
            make_subscription(1, TIER1),
            make_subscription(1, TIER2),
            make_subscription(1, TIER3),
            make_subscription(1, TOP),
            make_subscription(2, TIER1),
        ]
        # 10 days of the 30-day billing period remain on the as-of date.
        period = {
            "period_start": at("2025-05-27"),
            "period_end": at("2025-06-26"),
            "period_id": 1,
        }
        ledger_lines = [
            {
                "subscription_id": row["subscription_id"],
                "item_active": 1,
                **period,
                **txn,
            }
            for row in subscriptions
            for txn in ({"txn_type": 2, "amount": 130}, {"txn_type": 4, "amount": 30})
        ]
        given(
            campaign_audience=[of(SUMMIT, 1), of(SUMMIT, 2, can_mail=0)],
            member_subscription=subscriptions,
            ledger_line=ledger_lines,
        )("bundle_credit", [(1, 2, Decimal("66.666666"))])

    def test_backfill_uses_only_events_before_list_building_start(self, given):
        view_times = [
            "2025-03-01 23:59",
            "2025-03-02",
            "2025-04-30 23:59",
            "2025-05-01",
        ]
        given(
            campaign_audience=[of(HARBOR, 1), of(LAGOON, 1), of(HARBOR, 2)],
            email_activity=[
                make_send(1, SALE, "2025-01-30 23:59", clicked=1),
                make_send(1, SALE, "2025-01-31", clicked=2),
                make_send(
                    1, SALE, "2025-04-30", clicked=1, click_date=on("2025-05-01")
                ),
                make_send(1, 99, "2025-03-15", clicked=1),
            ],
            web_event=[
                {"uid": 1, "url": "/Premium/x", "event_ts": at(ts)} for ts in view_times
            ],
        )(
            "engagement_backfill",
            [
                ("HarborMay25", 1, 1, 2),
                ("LagoonApr25", 1, 2, 2),
                ("HarborMay25", 2, 0, 0),
            ],
        )

    def test_send_history_fills_only_missing_values(self, given):
        issues = (NURTURE_1, NURTURE_1, NURTURE_2, SALE)
        given(
            campaign_audience=[
                of(JUNE, 1),
                of(JUNE, 2, attrs={"send_count": "9"}),
                of(JUNE, 3, can_mail=0),
            ],
            email_activity=[
                make_send(uid, issue, "2025-05-02")
                for uid in (1, 3)
                for issue in issues
            ],
        )(
            "fill_send_history",
            [(1, 1, "2", "2+"), (2, 1, "9", "1st"), (3, 0, None, None)],
        )

    def test_previous_holdout_does_not_inherit_older_assignment(self, given):
        old_assignment = {
            "treatment": "tier_1",
            "offer": "offer_2",
            "attrs": {"arm": "test"},
        }
        given(
            campaign_audience=[
                *(of(LAGOON, uid, **old_assignment) for uid in (1, 2, 3, 4)),
                of(HARBOR, 2, treatment="tier_2", offer="offer_3"),
                of(HARBOR, 3, treatment="feedback_held", can_mail=0),
                *(of(SUMMIT, uid) for uid in (1, 2, 3)),
                of(SUMMIT, 4, treatment="former"),
            ]
        )(
            "carry_over_assignments",
            [
                (1, 1, "tier_1", "offer_2", "test"),
                (2, 1, "tier_2", "offer_3", None),
                (3, 1, None, None, None),
                (4, 1, "former", None, None),
            ],
        )


def test_upsell_build_applies_rules_in_order(given):
    product_by_uid = {
        1: TIER1,
        2: TIER1,
        3: TIER2,
        4: TIER2,
        5: TIER4,
        7: TIER3,
        8: TIER3,
    }
    subscriptions = {
        uid: make_subscription(uid, product) for uid, product in product_by_uid.items()
    }
    prepaid = {
        "period_start": at("2025-07-01"),
        "period_end": at("2026-07-01"),
        "period_id": 1,
    }
    payment = {"item_active": 1, "txn_type": 2, **prepaid}
    given(
        campaign_audience=[
            of(SUMMIT, uid, can_mail=0, bouncer=int(uid == 8)) for uid in range(9)
        ],
        member_subscription=[
            *subscriptions.values(),
            make_subscription(0, TIER1, "2025-06-02"),
        ],
        web_event=[{"uid": 2, "url": "/premium", "event_ts": at("2025-06-01")}],
        ledger_line=[
            {
                "subscription_id": subscriptions[uid]["subscription_id"],
                "amount": amount,
                **payment,
            }
            for uid, amount in {2: 354, 3: 1298, 4: 2993}.items()
        ],
        campaign_order=[make_order(5, 10, campaign="LagoonApr25")],
        link_click=[make_click(7, SALE, "2025-05-11", url="vote=down")],
        member_account=[{"uid": 7, "customer_id": 7}],
    )(
        "tiered_campaign_build",
        [
            (0, None, None, "new_member", None),
            (1, "unengaged_held", None, "unengaged", None),
            (2, "tier_1", "offer_2", "", "IX-SUMMIT"),
            (3, "tier_2", "offer_4", "", "IX-SUMMIT"),
            (4, "tier_2", "offer_3", "high_credit", None),
            (5, "tier_4", "report_only", "prior_buyer", None),
            (6, "former", "offer_2", "", "IX-SUMMIT"),
            (7, "feedback_held", None, "negative_feedback", None),
            (8, None, None, "", None),
        ],
        "uid treatment offer reasons iid",
    )


class TestAudits:
    def test_built_audience_counts(self, given):
        assignment = {"treatment": "tier_2", "offer": "offer_3", "iid": "IX"}
        check = given(
            campaign_audience=[
                of(HARBOR, 1, **assignment, attrs={"arm": "test"}),
                of(
                    HARBOR,
                    2,
                    **assignment,
                    attrs=None,
                    bouncer=1,
                    suppressions={"new_member": 0},
                ),
                of(HARBOR, 3, **assignment, can_mail=0, suppressions={"new_member": 1}),
                of(HARBOR, 4),
                of(LAGOON, 4, can_mail=None, treatment="former"),
                of(LAGOON, 5, treatment="former"),
            ],
            member_account=[{"uid": 1, "account_guid": "A"}, {"uid": 2}],
            member_subscription=[
                make_subscription(1, TIER2),
                make_subscription(1, TIER2, status=2),
                make_subscription(4, 99),
            ],
        )
        check("segment_members", [(1,), (2,)])
        check("audience_preview", [(1, "test")], "uid arm", size=1)
        check("offer_reach", [("offer_3", "IX", 3), (None, None, 1)])
        arm_counts = [("tier_2", "offer_3", arm, 1) for arm in ("test", None)]
        check("arm_balance", [*arm_counts, (None, None, None, 1)])
        check("product_level_counts", [(1, "tier_2", "offer_3", 2, 2)])
        check(
            "suppression_effect",
            [
                (None, 1, "tier_2", 1),
                (0, 1, "tier_2", 1),
                (1, 0, "tier_2", 1),
                (None, 1, None, 1),
            ],
        )
        check(
            "suppression_overlap",
            [(HARBOR, "bouncer", 1, 0), (HARBOR, "reason:new_member", 2, 1)],
        )
        check(
            "treatment_migration",
            [
                ("absent", None, "mailable", "tier_2", 2),
                ("absent", None, "suppressed", "tier_2", 1),
                ("suppressed", "former", "mailable", None, 1),
                ("mailable", "former", "absent", None, 1),
            ],
        )
        rules = [
            "untreated",
            "missing_iid",
            "excluded",
            "suppressed",
            "no_account",
            "stray_iid",
        ]
        violations = {(HARBOR, 4): [1, 0, 1, 1, 2, 1], (LAGOON, 2): [0, 1, 0, 0, 1, 0]}
        check(
            "audience_release_checks",
            [
                (campaign, rule, violation_count, audience_size, violation_count == 0)
                for (campaign, audience_size), counts in violations.items()
                for rule, violation_count in zip(rules, counts, strict=True)
            ],
        )

    def test_segment_counts_distinguish_data_nulls_from_grouping_nulls(self, given):
        given(campaign_audience=[of(MAY, 1, offer="o"), of(MAY, 2, iid="IX")])(
            "segment_counts",
            [
                (MAY, "total", None, None, None, None, 2),
                (MAY, "can_mail", 1, None, None, None, 2),
                (MAY, "treatment", None, None, None, None, 2),
                (MAY, "can_mail,treatment", 1, None, None, None, 2),
                (MAY, "treatment,offer", None, None, "o", None, 1),
                (MAY, "treatment,offer", None, None, None, None, 1),
                (MAY, "can_mail,treatment,offer", 1, None, "o", None, 1),
                (MAY, "can_mail,treatment,offer", 1, None, None, None, 1),
                (MAY, "can_mail,treatment,iid", 1, None, None, "IX", 1),
                (MAY, "can_mail,treatment,iid", 1, None, None, None, 1),
            ],
        )

    def test_campaign_series_audits(self, given):
        check = given(
            campaign_audience=[
                of(MAY, 1, iid="IX"),
                of(MAY, 2),
                of(MAY, 3, iid="IX", can_mail=0, treatment="Was UNSCORED"),
                of(JUNE, 1, treatment="top_scored"),
                of(HARBOR, 1, iid="IX", treatment="unscored"),
            ],
            member_account=[
                make_scored_account(1, 0.5, 0.5, 0.25),
                make_scored_account(2, 0.75, run="2025-05-01"),
            ],
        )
        check("untreated_members", [(1, 0.5), (1, 0.25), (2, None)])
        check("recent_campaign_reach", [(MAY, "Nurture 05", on("2025-05-10"), True, 2)])
        check(
            "audience_trend",
            [(MAY, 1, 0), (JUNE, 0, 1)],
            "sales_campaign_id unscored mailed",
        )
        check(
            "recent_campaigns",
            [
                (5, 1, None),
                (4, 2, None),
                (3, 3, None),
                (2, 4, "LagoonApr25"),
                (1, 5, None),
            ],
            "sales_campaign_id place comparison_1",
        )

    def test_source_freshness_counts_only_timestamped_rows(self, given):
        empty_sources = (
            "crm link_click web_event member_subscription ledger_line sync_log".split()
        )
        given(
            member_account=[make_scored_account(1, 0.1, 0.2)],
            email_activity=[
                make_send(1, SALE, "2025-05-02"),
                make_send(1, SALE, "2025-05-01"),
                {"uid": 1},
            ],
        )(
            "source_freshness",
            [
                ("scores", 2, at("2025-06-01"), at("2025-06-01")),
                ("email_activity", 2, at("2025-05-01"), at("2025-05-02")),
                *((name, 0, None, None) for name in empty_sources),
            ],
        )

    def test_sync_membership_state_and_diff(self, given):
        check = given(
            campaign_audience=[of(MAY, uid, iid="IX-NURTURE") for uid in (1, 2)]
            + [of(MAY, 3)],
            member_account=[
                {"uid": uid, "account_guid": g} for uid, g in enumerate("ABC", 1)
            ],
            sync_log=[
                make_sync_change("a", 1, "2025-05-01"),
                make_sync_change("B", 0, "2025-05-02"),
                make_sync_change("b", 1, "2025-05-01", number=9),
                make_sync_change("C", 1, "2025-05-01"),
            ],
        )
        check("sync_membership_diff", [("b", 1), ("c", 0)])
        expected_membership = [("a", True), ("b", False), ("c", True)]
        check("stream_sync_membership", expected_membership, "account_id is_member")


class TestReports:
    def test_issue_source_codes_require_exact_utm_campaign_match(self, given):
        codes = [("A", "harbormay25")] * 2 + [
            (None, "harbormay25"),
            ("B", "HarborMay25"),
        ]
        links = [{"source_code": code, "utm_campaign": tag} for code, tag in codes]
        clicks = [
            make_click(1, issue, "2025-05-11", **link)
            for issue in (SALE, None)
            for link in links
        ]
        given(link_click=clicks)("issue_sources", [(SALE, "A")])

    def test_campaign_funnel_and_revenue_reports(self, given):
        profile = {"percentile_group": "top"}
        promotion = {"order_item_id": 70, "offer_name": "Deal"}
        check = given(
            campaign_audience=[
                of(HARBOR, 1, treatment="unengaged_kept", offer="o", profile=profile),
                of(HARBOR, 2, treatment="unengaged_held", can_mail=0, profile=profile),
                of(HARBOR, 3, treatment="unengaged_kept"),
                of(LAGOON, 1, offer="offer_2", profile=profile),
            ],
            email_activity=[
                make_send(1, WARM_UP, "2025-05-03", clicked=1),
                make_send(1, WARM_UP, "2025-05-03", opened=1),
                make_send(2, WARM_UP, "2025-05-03", clicked=1),
                make_send(2, SALE, "2025-05-20"),
                make_send(3, SALE, "2025-05-21"),
                make_send(9, LAGOON_WARM_UP, "2025-04-01", clicked=1),
            ],
            link_click=[
                make_click(1, WARM_UP, "2025-05-03"),
                make_click(2, WARM_UP, "2025-05-03", link_id=2, link_alias="footer"),
                make_click(9, LAGOON_WARM_UP, "2025-04-01"),
            ],
            campaign_order=[
                make_order(1, 100, order_id=70),
                make_order(3, 50),
                make_order(3, -40),
                make_order(8, 7),
            ],
            ledger_line=[
                promotion,
                promotion,
                {**promotion, "offer_name": "Better deal"},
            ],
            member_account=[
                {
                    "uid": 1,
                    "cohorts": ["spring_gift"] * 2,
                    "emails": [{"account_id": "x"}, {}],
                },
                {"uid": 3, "cohorts": ["spring_gift"]},
            ],
        )
        check("campaign_sends", [(1, 1), (1, 1), (2, 1), (2, 2)], "uid issue_id")
        funnel_rows = [
            (WARM_UP, on("2025-05-03"), 2, 1, 2),
            (SALE, on("2025-05-20"), 1, 0, 0),
        ]
        check(
            "issue_funnel",
            funnel_rows,
            "issue_id send_date recipients openers clickers",
        )
        stream_only_rows = [
            (SALE, on("2025-05-21"), 1, 0, 0),
            (LAGOON_WARM_UP, on("2025-04-01"), 1, 0, 1),
        ]
        check("stream_issue_funnel", funnel_rows + stream_only_rows)
        check(
            "suppressed_but_mailed",
            [
                (
                    "HarborMay25",
                    2,
                    "unengaged_held",
                    2,
                    on("2025-05-03"),
                    on("2025-05-20"),
                )
            ],
        )
        check(
            "stream_first_click_captures", [(1, 3), (9, 1)], "uid days_since_lb_start"
        )
        check("capture_summary", [(1, 3, "o")], "uid days_since_lb_start offer")
        check(
            "capture_comparison_report",
            [("Main", 1, 1, 3), ("Main", 2, None, None), ("Comp1", 1, None, None)],
            "campaign_type audience_uid capture_uid days_since_lb_start",
        )
        check(
            "order_comparison_report",
            [("Main", 1, 100, "Deal"), ("Main", 1, 100, "Better deal")]
            + [("Main", 2, None, None), ("Comp1", 1, None, None)],
            "campaign_type audience_uid cash offer_name",
        )
        check(
            "dashboard_refresh",
            [
                ("first_click_captures", "HarborMay25", 1, 1, 1, 3, None),
                ("first_click_captures", "LagoonApr25", 1, 1, 1, 1, None),
                ("capture_summary", "HarborMay25", 1, 1, 1, 3, None),
                ("capture_comparison_report", "HarborMay25", 2, 2, 1, 3, None),
                ("capture_comparison_report", "LagoonApr25", 1, 1, 0, None, None),
                ("order_comparison_report", "HarborMay25", 3, 2, 1, None, 200),
                ("order_comparison_report", "LagoonApr25", 1, 1, 0, None, None),
            ],
        )
        check("buyer_accounts", [(1, 1, "x"), (1, 1, None), (8, 1, None)])
        check("cohort_sales", [(None, "Window&1", 2, 200)])
        check(
            "campaign_funnel",
            [
                ("HarborMay25", "unengaged_kept", 2, 2, 1, 1, 1, 1, 1, 110),
                ("HarborMay25", "unengaged_held", 1, 0, 1, 0, 1, 0, 0, 0),
                ("LagoonApr25", None, 1, 1, 0, 0, 0, 0, 0, 0),
            ],
        )
        check(
            "holdout_lift",
            [("HarborMay25", "unengaged", 2, 1, 110, 1, 0, 0, 0.5, 55.0)],
        )
        null_dims = [
            "all",
            "relationship_type",
            "subscription_marketing",
            "recency_target_group",
        ]
        shared_segments = [
            *((name, None) for name in null_dims),
            ("percentile_group", "top"),
        ]
        check(
            "profile_sales_breakdown",
            [
                *(
                    ("HarborMay25", *segment, 2, 1, 100, 0.5)
                    for segment in shared_segments
                ),
                ("HarborMay25", "offer", "o", 1, 1, 100, 1.0),
                ("HarborMay25", "offer", None, 1, 0, 0, 0.0),
                *(
                    ("LagoonApr25", *segment, 1, 0, 0, 0.0)
                    for segment in shared_segments
                ),
                ("LagoonApr25", "offer", "offer_2", 1, 0, 0, 0.0),
            ],
        )

    def test_ledger_order_reconciliation_and_streaming_sales(self, given):
        def make_line(
            item_id: int, uid: int, amount: int, promotion: str = "May WINDOW"
        ) -> dict:
            txn_kind = (2, "Payment") if amount > 0 else (4, "Refund")
            return {
                **dict(zip(("txn_type", "transaction_name"), txn_kind, strict=True)),
                **{
                    "transaction_id": 1,
                    "product_id": TOP,
                    "order_date": at("2025-05-10 08:00"),
                },
                **{
                    "order_item_id": item_id,
                    "deliver_to_uid": uid,
                    "promotion_name": promotion,
                },
                "amount_before_taxes": abs(amount),
            }

        check = given(
            campaign_audience=[of(HARBOR, 1, treatment="t")],
            ledger_line=[
                *(make_line(1, 1, amount) for amount in (30, 30, -10)),
                make_line(2, 2, 20),
                make_line(3, 2, 5, "window ADDON"),
                make_line(4, 2, 5, "renewal"),
            ],
            campaign_order=[
                make_order(1, cash, order_id=n)
                for n, cash in [(1, 50), (2, 25), (5, 9)]
            ],
        )
        check(
            "ledger_order_reconciliation",
            [
                (1, 50, 50, 0, "matched"),
                (2, 25, 20, 5, "different"),
                (3, None, 5, -5, "ledger_only"),
                (5, 9, None, 9, "report_only"),
            ],
        )
        check(
            "stream_live_sales",
            [("t", 2, 60), (None, 1, 20)],
            "treatment payments cash",
        )

    def test_click_streams_attribute_payments_and_negative_feedback(self, given):
        times = ["2025-05-02 23:59", "2025-05-03", "2025-05-10", "2025-05-10 00:01"]
        payment = {
            "deliver_to_uid": 1,
            "source_code": "S",
            "transaction_name": "Payment",
        }
        check = given(
            link_click=[
                *(
                    make_click(1, SALE, ts, source_code="S", url="vote=down")
                    for ts in times
                ),
                make_click(
                    1, NURTURE_1, "2025-05-09", source_code="other", url="vote=down"
                ),
            ],
            ledger_line=[
                {**payment, "order_item_id": 70, "order_date": at("2025-05-10")}
            ]
            * 2,
            member_account=[{"uid": 5, "customer_id": 1}],
        )
        check("stream_click_to_payment", [(70, 1, SALE, at(times[1]), at(times[2]))])
        nurture_feedback = (5, at("2025-05-09"), at("2025-05-09"))
        check(
            "stream_negative_feedback",
            [("HarborMay25", 5, at(times[0]), at(times[3]))]
            + [
                ("NurtureMay25", *nurture_feedback),
                ("NurtureJun25", *nurture_feedback),
            ],
        )

    def test_visits_are_aggregated_by_event_date(self, given):
        times = [
            "2025-06-02",
            "2025-06-01 23:59",
            "2025-06-01 08:00",
            "2025-06-01 08:00",
        ]
        views = [{"uid": 1, "url": "/PREMIUM", "event_ts": at(ts)} for ts in times]
        given(
            web_event=[
                *views,
                {**views[0], "url": " /premium"},
                {**views[0], "uid": None},
            ]
        )(
            "stream_member_visits",
            [
                (1, on("2025-06-01"), 3, at(times[1])),
                (1, on("2025-06-02"), 1, at(times[0])),
            ],
        )

    def test_backtest_uses_four_week_window_after_scoring_run(self, given):
        given(
            member_account=[
                make_scored_account(1, 0.1, 0.9),
                make_scored_account(2, 0.5),
                make_scored_account(3, 0.5),
                make_scored_account(4, None),
            ],
            email_activity=[
                make_send(1, SALE, "2025-06-01", clicked=2),
                make_send(2, SALE, "2025-06-28 23:59"),
                make_send(2, SALE, "2025-05-31 23:59", clicked=1),
                make_send(3, SALE, "2025-06-29", clicked=1),
            ],
        )(
            "score_decile_lift",
            [(at("2025-06-01"), 1, 2, 2, 1, 0.5), (at("2025-06-01"), 2, 1, 0, 0, None)],
            tiles=2,
        )

    def test_upgrade_curves_account_for_right_censoring(self, given):
        given(
            member_subscription=[
                *(
                    make_subscription(uid, TIER1, "2025-06-06 23:00", status=3)
                    for uid in (1, 2, 3, 5)
                ),
                make_subscription(1, TIER1, "2025-06-07"),
                make_subscription(1, TOP, "2025-06-08"),
                make_subscription(2, TIER3, "2025-06-16 23:59"),
                make_subscription(3, TIER2, "2025-06-17"),
                make_subscription(4, TIER1, "2025-06-14"),
                make_subscription(5, TOP, "2025-06-06 23:30"),
            ]
        )(
            "tier_upgrade_curves",
            [
                ("TIER1", 2, 4, 1, 1, 0.25),
                ("TIER1", 10, 2, 1, 1, 0.625),
                ("TIER3", 0, 1, 0, 1, 0),
            ],
        )


class TestFatigue:
    def test_negative_response_is_attributed_to_week_of_latest_send_within_seven_days(
        self, given
    ):
        # May 5 and 12 are Mondays.
        sends = [
            (1, "05-05 09:00"),
            (1, "05-11 23:00"),
            (1, "05-13"),
            (2, "05-05"),
            (3, "05-05"),
        ]
        opt_outs = [(1, "05-12 10:00"), (2, "05-12"), (3, "05-12 00:01"), (3, "05-04")]
        given(
            email_activity=[
                make_send(uid, SALE, f"2025-{ts}") for uid, ts in sends * 2
            ],
            opt_out_event=[
                {"uid": uid, "opt_out_ts": at(f"2025-{ts}")} for uid, ts in opt_outs
            ],
            link_click=[
                make_click(7, SALE, f"2025-05-{day}", url="vote=down")
                for day in ("06", "13")
            ],
            member_account=[{"uid": 1, "customer_id": 7}],
        )(
            "send_fatigue",
            [(1, 3, 3, 1, 1, 2, 1 / 3, 1 / 3, 1), (2, 1, 1, 1, 1, 1, 1.0, 1.0, 0)],
        )

    def test_blocked_sends_do_not_count_toward_contact_cap(self, given):
        times = [
            "05-01",
            "05-02",
            "05-03",
            "05-03",
            "05-07 23:59",
            "05-08",
            "05-08 12:00",
        ]
        sends = [make_send(1, issue, f"2025-{ts}") for issue, ts in enumerate(times)]
        given(
            email_activity=[
                *sends,
                {**sends[3], "clicked": 1},
                make_send(2, 3, "2025-05-03", clicked=1),
            ]
        )(
            "contact_cap_replay",
            [
                *((issue, 1, 0, 0, 0, 0) for issue in (0, 1, 2, 5)),
                (3, 2, 1, 1, 2, 1),
                *((issue, 1, 1, 1, 0, 0) for issue in (4, 6)),
            ],
        )

    @staticmethod
    def plainly_blocked(sends: list[dict], cap: int, days: int) -> list[tuple]:
        send_keys = {(row["uid"], row["send_ts"], row["issue_id"]) for row in sends}
        allowed_by_uid, blocked_counts = {}, {}
        for uid, ts, issue in sorted(key for key in send_keys if None not in key):
            in_window = [
                prev
                for prev in allowed_by_uid.get(uid, [])
                if ts - prev < timedelta(days)
            ]
            allowed_by_uid[uid] = in_window + [ts] * (len(in_window) < cap)
            blocked_counts[issue] = blocked_counts.get(issue, 0) + (
                len(in_window) >= cap
            )
        return list(blocked_counts.items())

    @pytest.mark.parametrize(
        ("ranges", "batch_rows", "cap"), [(12, 7, 3), (2, 2, 5), (5, 999, 1)]
    )
    def test_replay_is_exact_for_skewed_members_spanning_partitions(
        self, spark, given, like_a_cluster, ranges, batch_rows, cap
    ):
        settings = {
            "spark.sql.shuffle.partitions": str(ranges),
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        }
        rng = random.Random(2)
        hours = [*range(250), *range(400, 480)]
        times = (
            at("2025-05-01") + timedelta(hours=rng.choice(hours)) for _ in range(900)
        )
        uids = rng.choices([2, 4, 1, 3], [70, 20, 8, 2], k=900)
        sends = [
            make_send(u, rng.randrange(200), f"{t}")
            for u, t in zip(uids, times, strict=True)
        ]
        expected = self.plainly_blocked(sends, cap=cap, days=4)
        check = given(email_activity=sends)
        with with_settings(spark, settings):
            check(
                "contact_cap_replay",
                expected,
                "issue_id blocked_sends",
                cap=cap,
                days=4,
            )

    def test_pass_count_is_independent_of_history_length(self, given, plans):
        def count_passes(weeks: int) -> int:
            days = (at("2020-01-01") + timedelta(days=n) for n in range(7 * weeks))
            check = given(email_activity=[make_send(1, 1, f"{day}") for day in days])
            plans.clear()
            check("contact_cap_replay", [(7 * weeks, 4 * weeks)], "sends blocked_sends")
            return len(plans)

        assert count_passes(1) == count_passes(200) == 3

    def test_full_replay_matches_reference_implementation(
        self, spark, odd_dir, foreign_settings
    ):
        replay_df = catalog.discover_jobs()["contact_cap_replay"](spark, odd_dir)
        expected = self.plainly_blocked(
            read_rows(odd_dir, "email_activity"), cap=3, days=7
        )
        assert rows_of(replay_df, "issue_id", "blocked_sends") == to_multiset(expected)
