"""Synthetic campaigns, emails and products for tests with hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal
from itertools import count
from pathlib import Path

from tests.support import at, member, on, write_tables

LAGOON, HARBOR, SUMMIT, MAY, JUNE = range(1, 6)
WARM_UP, SALE, NURTURE_1, NURTURE_2, LAGOON_WARM_UP = range(1, 6)
TIER1, TIER2, TIER3, TIER4, TOP = range(1, 6)

_id_counter = count(1)


def _make_campaign(number: int, code: str, tag: str, month: str, **overrides) -> dict:
    return {
        "sales_campaign_id": number,
        "campaign": code,
        "campaign_name": f"{tag} {month}",
        "email_name": tag,
        "list_build_start_date": on(f"2025-{month}-01"),
        "start_date": on(f"2025-{month}-10"),
        "end_date": on(f"2025-{month}-20"),
        **overrides,
    }


CATALOGS = {
    "sales_campaign": [
        _make_campaign(LAGOON, "LagoonApr25", "Lagoon", "04", comparison_id_1=HARBOR),
        _make_campaign(
            HARBOR,
            "HarborMay25",
            "Harbor",
            "05",
            has_comparison=1,
            comparison_id_1=LAGOON,
        ),
        _make_campaign(SUMMIT, "SummitJun25", "Summit", "06"),
        _make_campaign(MAY, "NurtureMay25", "Nurture", "05"),
        _make_campaign(JUNE, "NurtureJun25", "Nurture", "06"),
    ],
    "mail_issue": [
        {
            "issue_id": n,
            "issue_name": f"BE-{n}-{suffix}",
            "subject": "Hi",
            "mailing_family": "Premium",
        }
        for n, suffix in enumerate(
            ["LB-Harbor", "SALE-Harbor", "STEP-Nurture", "STEP-Nurture", "LB-Lagoon"],
            start=1,
        )
    ],
    "product_catalog": [
        {
            "product_id": product_id,
            "product_code": code,
            "product_type": "subscription",
            "brand": "home",
            "is_subscription": 1,
            "is_active": 1,
            "is_backend": int(product_id > TIER2),
            "product_level": product_id,
            "component_codes": (
                ["TIER1", "TIER1", "TIER2", "TOP"] if code == "TOP" else None
            ),
        }
        for product_id, code in enumerate(
            ["TIER1", "TIER2", "TIER3", "TIER4", "TOP"], start=1
        )
    ],
}


def write_season(output_dir: Path, **tables: list[dict]) -> str:
    return write_tables(output_dir, **CATALOGS | tables)


def of(campaign_id: int, uid: int, **changes) -> dict:
    return member(uid, sales_campaign_id=campaign_id, **changes)


def make_send(uid: int | None, issue_id: int, time: str, **overrides) -> dict:
    """Build an email send row. If ``clicked`` is set, ``click_date`` defaults to the send date."""
    day = at(time).date()
    time_fields = {
        "send_ts": at(time),
        "send_date": day,
        "click_date": overrides.get("clicked") and day,
    }
    return {
        "uid": uid,
        "issue_id": issue_id,
        "opened": 0,
        "clicked": 0,
        **time_fields,
        **overrides,
    }


def make_click(uid: int, issue_id: int, time: str, **overrides) -> dict:
    """Build a click row, using a content link by default."""
    id_fields = {"user_id": uid, "customer_id": uid, "issue_id": issue_id}
    time_fields = {"click_ts": at(time), "click_date": at(time).date()}
    return {
        **id_fields,
        **time_fields,
        "link_id": 1,
        "link_alias": "Link 1",
        **overrides,
    }


def make_subscription(
    uid: int, product_id: int, start_date: str = "2020-01-01", status: int = 1
) -> dict:
    row = {"subscription_id": next(_id_counter), "uid": uid, "product_id": product_id}
    return {
        **row,
        "status": status,
        "start_date": at(start_date),
        "end_date": at("2030-01-01"),
    }


def make_order(uid: int | None, cash: int, **overrides) -> dict:
    """Build an order row in the Harbor campaign window. Negative ``cash`` represents a refund."""
    amounts = {"orders": 1 if cash > 0 else -1, "cash": Decimal(cash)}
    return {
        "campaign": "HarborMay25",
        "uid": uid,
        "description": "Window&1",
        **amounts,
        **overrides,
    }


def make_sync_change(
    account_id: str,
    change_type: int,
    time: str,
    number: int = 1,
    iid: str = "IX-NURTURE",
) -> dict:
    row = {"id": number, "account_id": account_id, "iid": iid}
    return {**row, "add_or_remove": change_type, "date_created": at(time)}


def make_scored_account(uid: int, *scores: float, run: str = "2025-06-01") -> dict:
    return {
        "uid": uid,
        "scores": [{"run_ts": at(run), "value": score} for score in scores],
    }
