"""Unit tests for audience rules, using small inputs and hand-computed expected results."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from mailwright.audience import (
    audits,
    credit,
    eligibility,
    engagement,
    holdings,
    linked,
    scores,
    suppressions,
    treatments,
)
from mailwright.defaults import AS_OF
from mailwright.operators.updates import attach
from mailwright.rules import CreditRules, ProductRules, TileRules
from tests.support import (
    at,
    to_multiset,
    collect_by_uid,
    make_df,
    member,
    on,
    rows_of,
    table,
)

pytestmark = pytest.mark.usefixtures("spark")


def audience(*rows):
    return table("campaign_audience", *rows)


def members(count):
    return audience(*map(member, range(1, count + 1)))


def make_product(product_id, code, **overrides):
    defaults = {"product_type": "Subscription", "brand": "HOME", "is_subscription": 1}
    flags = {"is_backend": 0, "is_active": 1}
    return {
        "product_id": product_id,
        "product_code": code,
        **defaults,
        **flags,
        **overrides,
    }


def make_subscription(uid, product_id, **overrides):
    return {"uid": uid, "product_id": product_id, "status": 1, **overrides}


class TestEligibility:
    def test_boundary_and_null_values(self):
        audience_df = audience(
            member(1, can_mail=0, last_engaged_ts=at("2024-06-16")),
            member(2, can_mail=0, last_engaged_ts=at("2024-06-15 23:59:59")),
            member(3, can_mail=None, snoozed=None),
            member(4, can_mail=0, email_valid=0),
            member(5, can_mail=1, suppressions={"lifted": 0}),
            member(6, can_mail=0, suppressions=None),
        )
        actual = collect_by_uid(
            eligibility.flag_mailable(audience_df, AS_OF), "eligible", "can_mail"
        )
        assert actual == {
            1: (1, 1),
            2: (0, 0),
            3: (0, None),
            4: (1, 1),
            5: (0, 1),
            6: (0, 0),
        }
        audit_df = audits.mailability_by_status(audience_df, AS_OF)
        assert rows_of(audit_df, "mailable", "members") == to_multiset(
            [("Y", 1), ("N", 5)]
        )

    def test_eligible_row_from_prior_campaign_leaks_opted_out_member(self):
        current_rows = [member(1, can_mail=0, privacy_opt_out=1), member(2)]
        prior_rows = [
            member(1, sales_campaign_id=0),
            member(2, sales_campaign_id=0, attrs={"single_product": "0"}),
        ]
        flagged_df = eligibility.flag_mailable_across_campaigns(
            audience(*current_rows), audience(*current_rows, *prior_rows), AS_OF
        )
        assert collect_by_uid(flagged_df, "can_mail", "leaked") == {
            1: (1, 1),
            2: (0, 0),
        }


class TestHoldings:
    @staticmethod
    def catalog():
        return table(
            "product_catalog",
            make_product(1, "TIER1", discontinued_date=on("2025-06-16")),
            make_product(2, "TIER2"),
            make_product(4, "TIER4", is_backend=1),
            make_product(5, "OLD", discontinued_date=on("2025-06-15")),
            make_product(6, "QA1"),
        )

    def with_holdings(self, audience_df, *subscriptions):
        subscriptions_df = table("member_subscription", *subscriptions)
        return holdings.with_holdings(
            audience_df, subscriptions_df, self.catalog(), AS_OF
        )

    def test_product_is_sellable_through_discontinued_date_unless_denylisted(self):
        sellable_df = holdings.sellable_products(self.catalog(), AS_OF)
        assert rows_of(sellable_df, "product_id") == to_multiset([(1,), (2,), (4,)])

    def test_single_and_multi_product_flags_can_both_be_zero(self):
        flagged_df = self.with_holdings(
            members(8),
            *(
                make_subscription(1, 1),
                make_subscription(1, 1),
                make_subscription(1, None),
                make_subscription(1, 4, status=2),
            ),
            *(make_subscription(2, 1), make_subscription(2, 4)),
            make_subscription(3, 2),
            *(make_subscription(4, 1), make_subscription(4, 2)),
            *(make_subscription(5, 1), make_subscription(5, 999)),
            make_subscription(6, 5),
            make_subscription(7, 6),
        )
        unflagged = dict.fromkeys([2, 3, 5, 6, 7, 8], (0, 0))
        assert collect_by_uid(flagged_df, "single_product", "multi_product") == {
            1: (1, 0),
            4: (0, 1),
            **unflagged,
        }

    def test_new_member_is_suppressed_despite_older_subscription(self):
        flagged_df = self.with_holdings(
            members(2),
            make_subscription(1, 1, start_date=at("2025-06-02")),
            make_subscription(1, 1, start_date=at("2020-01-01")),
            make_subscription(2, 1, start_date=at("2025-06-01 23:59")),
        )
        actual = collect_by_uid(
            suppressions.suppress_new_members(flagged_df), "can_mail", "suppressions"
        )
        assert actual == {1: (0, {"new_member": 1}), 2: (1, {})}

    def test_assigns_highest_tier_and_preserves_existing_treatments(self):
        audience_df = audience(
            member(1),
            member(2, treatment="manual"),
            member(3, treatment="unengaged_kept"),
            member(4),
            member(5, can_mail=0),
        )
        holdings_df = self.with_holdings(
            audience_df,
            make_subscription(1, 2),
            make_subscription(1, 4),
            make_subscription(2, 4),
            make_subscription(4, 5),
            make_subscription(5, 4),
        )
        tiered_df = treatments.tier_waterfall(holdings_df, ProductRules.tiers)
        offers_df = treatments.fallback_offers(tiered_df, "entry")
        assert collect_by_uid(offers_df, "treatment", "offer", "attrs") == {
            1: ("tier_4", "report_only", {}),
            2: ("manual", None, {}),
            3: ("unengaged_kept", "entry", {}),
            4: ("former", "entry", {"no_subs": "1"}),
            5: (None, None, {}),
        }


class TestEngagement:
    @pytest.fixture
    def issues(self):
        names = [
            "BE-1-STEP-Nurture",
            "BE-1-STEP-Nurture",
            "BE-2-STEP-NURTURE",
            "NL-3-digest",
        ]
        return table(
            "mail_issue",
            *({"issue_id": i, "issue_name": name} for i, name in enumerate(names)),
        )

    def test_lookback_uses_exact_timestamp_for_clicks_and_midnight_for_visits(
        self, issues
    ):
        send_times = {1: at("2025-03-18 06:00"), 2: at("2025-03-18 12:00")}
        visit_times = {1: at("2025-04-17 06:00"), 2: at("2025-04-16 23:59")}
        clicks = (
            {"uid": uid, "issue_id": 1, "clicked": 2, "send_ts": ts}
            for uid, ts in send_times.items()
        )
        views = (
            {"uid": uid, "url": "/Premium/a", "event_ts": ts}
            for uid, ts in visit_times.items()
        )
        engagement_df = engagement.with_engagement(
            members(3),
            table("email_activity", *clicks),
            issues,
            table("web_event", *views),
            AS_OF,
        )
        assert collect_by_uid(engagement_df, "clicks", "visits") == {
            1: (0, 1),
            2: (1, 0),
            3: (0, 0),
        }

    def test_series_counts_deduplicate_resends_and_exclude_other_mailings(self, issues):
        sends = [(1, 3), (2, 0), (2, 1), (3, 0), (3, 2), (None, 0)]
        activity_df = table(
            "email_activity",
            *({"uid": uid, "issue_id": issue_id} for uid, issue_id in sends),
        )
        send_counts_df = engagement.with_series_sends(
            members(4), activity_df, issues, "Nurture"
        )
        actual = collect_by_uid(
            treatments.early_touch_treatment(send_counts_df),
            "treatment",
            "attrs.send_bucket",
        )
        first_mail = ("first_mail", "1st")
        assert actual == {
            1: first_mail,
            2: ("second_mail", "2+"),
            3: (None, "2+"),
            4: first_mail,
        }
        for series, expected_uids in ((None, {4}), ("Nurture", {1, 4})):
            never_emailed_df = engagement.find_never_emailed_members(
                members(4), activity_df, issues, series
            )
            assert collect_by_uid(never_emailed_df, "sends").keys() == expected_uids


class TestCredit:
    @staticmethod
    def sources(*periods):
        """Return ledger, subscription and catalog DataFrames for the given periods.

        Each ``(start, end, {txn_type: amount})`` period gets its own subscription to product 1.
        """
        ledger_lines = (
            {
                "subscription_id": uid,
                "period_id": uid,
                "item_active": 1,
                "period_start": start,
            }
            | {"period_end": end, "txn_type": txn_type, "amount": Decimal(amount)}
            for uid, (start, end, amounts) in enumerate(periods)
            for txn_type, amount in amounts.items()
        )
        subscriptions = (
            make_subscription(uid, 1, subscription_id=uid, end_date=at("2030-01-01"))
            for uid in range(len(periods))
        )
        catalog_df = table(
            "product_catalog",
            make_product(1, "LEAF"),
            make_product(
                2, "INNER", is_active=0, component_codes=["LEAF", "LEAF", "OUTER", None]
            ),
            make_product(3, "OUTER", component_codes=["INNER", "OUTER", "GONE"]),
        )
        return (
            table("ledger_line", *ledger_lines),
            table("member_subscription", *subscriptions),
            catalog_df,
        )

    def test_proration(self):
        amounts = {2: 500, 4: 100, 5: 50}
        sources = self.sources(
            (at("2025-04-02 23:59"), at("2025-07-11 00:01"), amounts),
            (at("2025-07-01"), at("2025-10-09"), amounts),
            (at("2025-04-02"), at("2025-07-11"), {5: 50}),
            (at("2025-07-01 08:00"), at("2025-07-01 20:00"), amounts),
            (at("2025-06-01"), at("2025-06-11"), amounts),
        )
        expected = {0: 100, 1: 400, 2: None, 3: None}
        assert (
            collect_by_uid(credit.period_credit(*sources, AS_OF), "credit") == expected
        )
        since_may_df = credit.period_credit(*sources, AS_OF, cutoff=at("2025-05-01"))
        assert collect_by_uid(since_may_df, "credit") == {**expected, 4: -200}

    def test_credit_is_rounded_once_using_half_up(self):
        rng, today = random.Random(1), at("2025-06-16")
        cases = [
            (Decimal("0.01"), 31, 1),
            (Decimal("-0.01"), 31, 1),
            (Decimal("9" * 16), 2, 1),
        ]
        cases += [
            (
                Decimal(rng.randrange(-(10**6), 10**6)) / 100,
                rng.randrange(400),
                rng.randrange(1, 400),
            )
            for _ in range(300)
        ]
        periods = (
            (today - timedelta(days_used), today + timedelta(days_left), {2: net})
            for net, days_used, days_left in cases
        )
        assert collect_by_uid(
            credit.period_credit(*self.sources(*periods), AS_OF), "credit"
        ) == {
            uid: (net * days_left / (days_used + days_left)).quantize(
                Decimal("0.000001"), ROUND_HALF_UP
            )
            for uid, (net, days_used, days_left) in enumerate(cases)
        }

    def test_only_nested_bundle_credit_expands_inner_bundles(self):
        sources = self.sources((at("2025-07-01"), at("2025-08-01"), {2: 70}))
        assert credit.bundle_credit(*sources, AS_OF, "OUTER").count() == 0
        assert credit.bundle_credit(*sources, AS_OF, "INNER").count() == 0
        assert rows_of(credit.nested_bundle_credit(*sources, AS_OF)) == to_multiset(
            [(0, "OUTER", 1, 70)]
        )

    def test_thresholds_are_inclusive(self):
        cases = [
            ("unengaged_kept", "355", ("upgraded_tier_1", 1, "offer_3")),
            ("former (manual)", "354.999999", (None, 1, None)),
            ("tier 1", "355", (None, 1, None)),
            ("tier_2", "1298", ("upgraded_tier_2", 1, "offer_4")),
            ("tier_2 ", "1298", (None, 1, None)),
            ("tier_2", "2993", ("suppressed", 0, None)),
        ]
        audience_df = audience(
            *(member(uid, treatment=case[0]) for uid, case in enumerate(cases))
        )
        credit_rows = [(uid, Decimal(case[1])) for uid, case in enumerate(cases)]
        with_credit_df = attach(
            audience_df, make_df("uid bigint, credit decimal(28,6)", credit_rows)
        )
        result_df = treatments.apply_credit_rules(with_credit_df, CreditRules())
        expected = {uid: case[2] for uid, case in enumerate(cases)}
        assert collect_by_uid(result_df, "outcome", "can_mail", "offer") == expected
        assert collect_by_uid(result_df, "attrs")[0] == {
            "credit": "355.000000",
            "upgraded_tier_1": "1",
        }


class TestScores:
    @staticmethod
    def account(uid, *entries, run="2025-06-15"):
        score_entries = [
            {"run_ts": at(run), "value": value, "model_id": model_id}
            for value, model_id in entries
        ]
        return {"uid": uid, "scores": score_entries}

    def test_latest_run_is_global_not_per_member(self):
        accounts_df = table(
            "member_account",
            self.account(1, (0.2, 9), (0.7, 1), (0.7, 2), (float("nan"), 99)),
            self.account(2, (float("nan"), 3), (None, None)),
            self.account(3, (0.9, 1), run="2025-05-15"),
        )
        assert collect_by_uid(
            scores.latest_scores(accounts_df), "score", "model_id"
        ) == {
            1: (0.7, 2),
            2: (None, 3),
        }

    def test_tiles_break_ties_by_lowest_uid_and_sort_nulls_last(self):
        rows = (
            self.account(uid, (None if uid == 1 else -0.5, 1)) for uid in range(1, 24)
        )
        scored_df = scores.with_scores(members(25), table("member_account", *rows))
        assigned_df = treatments.assign_top_tiles(
            treatments.with_score_tiles(scored_df, 10), TileRules()
        )
        assert {
            uid
            for uid, treatment in collect_by_uid(assigned_df, "treatment").items()
            if treatment
        } == set(range(2, 13))


def make_account_with_contacts(uid, *addresses, **crm_fields):
    """Build an account row with the given synthetic email addresses."""
    return {
        "uid": uid,
        "emails": [{"email": address, **crm_fields} for address in addresses],
    }


def test_crm_opt_out_suppresses_all_exact_email_matches():
    accounts_df = table(
        "member_account",
        make_account_with_contacts(9, "a@example.test", None, crm_opt_out="false"),
        make_account_with_contacts(1, "a@example.test"),
        make_account_with_contacts(2, "a@example.test"),
        make_account_with_contacts(3, "A@example.test", None),
    )
    audience_df = audience(
        member(1, can_mail=0), member(2, suppressions=None), member(3), member(4)
    )
    actual = collect_by_uid(
        suppressions.suppress_crm_opt_outs(audience_df, accounts_df),
        "can_mail",
        "suppressions",
    )
    assert actual == {1: (0, {"crm_opt_out": 1}), 2: (0, None), 3: (1, {}), 4: (1, {})}


def test_links_accounts_by_shared_email_ignoring_placeholders():
    accounts_df = table(
        "member_account",
        make_account_with_contacts(3, "a@example.test"),
        make_account_with_contacts(2, " A@example.test ", "b@example.test"),
        make_account_with_contacts(1, "b@example.test", "", crm_nevermail=""),
        make_account_with_contacts(4, "NONE@example.invalid", " "),
        make_account_with_contacts(5, "none@example.invalid", None),
        {"uid": 6},
    )
    groups = collect_by_uid(
        linked.linked_member_groups(accounts_df),
        "group_uid",
        "group_size",
        "group_opted_out",
    )
    assert groups == {
        uid: (1, 3, True) if uid <= 3 else (uid, 1, False) for uid in range(1, 7)
    }


def test_waterfall_reports_first_reason_or_falls_back_to_suppressions_json():
    reasons = [
        {"is_canadian": 1, "bouncer": 1},
        {"last_engaged_ts": None, "snoozed": 1},
        {"suppressions": {"owns_addon": 1, "forum_regular": 1}},
        {"suppressions": {"é/": None, "Z": 1, "bundle_test": 0}},
        {"suppressions": {"bundle_test": 0, "Z": 1, "é/": None}},
        {"suppressions": None},
        {},
    ]
    audience_df = audience(
        member(99),
        *(member(uid, can_mail=0, **reason) for uid, reason in enumerate(reasons)),
    )
    assert dict(audits.suppression_waterfall(audience_df, AS_OF).collect()) == {
        "is_canadian": 1,
        "inactive": 1,
        "forum_regular": 1,
        '{"Z":1,"bundle_test":0,"é/":null}': 2,
        None: 1,
        "{}": 1,
    }


def test_ab_split_clears_stale_arm_assignments():
    stale_attrs = {"arm": "Test", "note": "keep"}
    audience_df = audience(
        member(1, attrs=stale_attrs), member(2, can_mail=0, attrs=stale_attrs)
    )
    actual = collect_by_uid(treatments.ab_test(audience_df, "seed"), "attrs")
    assert actual == {1: {"arm": "control", "note": "keep"}, 2: {"note": "keep"}}


def test_treatments_can_be_cleared_or_relabelled():
    audience_df = audience(member(1, treatment="a"), member(2, treatment="b"))
    assert collect_by_uid(treatments.reset_treatment(audience_df), "treatment") == {
        1: None,
        2: None,
    }
    relabelled_df = treatments.reset_treatment(audience_df, "new", F.col("uid") == 2)
    assert collect_by_uid(relabelled_df, "treatment") == {1: None, 2: "new"}
