"""Row-by-row Python reference implementations used to verify the two Spark audience builds.

Features come from the SQL statements, so nothing here depends on the code under test.
"""

from __future__ import annotations

from mailwright import catalog
from tests.support import run_sql, tile_numbers, expected_sample


def _query_by_uid(data_dir: str, sql: str) -> dict[int, dict]:
    columns, rows = run_sql(data_dir, catalog.expand_sql(sql))
    records = (dict(zip(columns, row, strict=True)) for row in rows)
    return {record["uid"]: record for record in records}


def _load_pool(data_dir: str, campaign: str) -> dict[int, dict]:
    return _query_by_uid(
        data_dir,
        f"""SELECT h.*, if(eligible = 1, 1, can_mail) AS can_mail, treatment, offer, iid,
                   map_keys(suppressions) AS reasons
            FROM ${{eligible_rows}} JOIN ${{member_holdings}} h USING (campaign, uid)
            WHERE campaign = '{campaign}'""",
    )


def _suppress(row: dict, reason: str | None = None) -> None:
    row["can_mail"] = 0
    if reason and row["reasons"] is not None:
        row["reasons"] = [*row["reasons"], reason]


def _finalize_pool(pool: dict[int, dict], iid: str) -> dict[int, dict]:
    for row in pool.values():
        if row["can_mail"] == 1:
            row["iid"] = iid
        if row["reasons"] is not None:
            row["reasons"] = ",".join(sorted(set(row["reasons"])))
        row.setdefault("segment", row["treatment"])
    return pool


def _filter_mailable(pool: dict[int, dict]) -> dict[int, dict]:
    return {uid: row for uid, row in pool.items() if row["can_mail"] == 1}


def find_unengaged_members(data_dir: str) -> dict[int, dict]:
    """Return the stored pool's unengaged members, with the ``reason`` flag expected if held out."""
    return _query_by_uid(
        data_dir,
        """SELECT uid, if(suppressions IS NULL, NULL, 1) AS reason
           FROM ${audience_rows}
           JOIN ${product_holding_flags} USING (uid)
           JOIN ${engagement_features} USING (uid)
           WHERE campaign = 'SummitJun25' AND can_mail = 1 AND single_product = 1
             AND recent_subscriber + clicks + visits = 0""",
    )


def reference_tiered_build(data_dir: str) -> dict[int, dict]:
    pool = _load_pool(data_dir, "SummitJun25")
    _screen_members(pool, data_dir)
    _assign_offers(pool, data_dir)
    _apply_credit_rules(pool, data_dir)
    return _finalize_pool(pool, "IX-SUMMIT")


def _screen_members(pool: dict[int, dict], data_dir: str) -> None:
    engagement = _query_by_uid(data_dir, "FROM ${engagement_features}")
    negative_feedback = _query_by_uid(
        data_dir,
        "FROM ${objections} WHERE campaign IN ('HarborMay25', 'LagoonFlashApr25')",
    )
    for uid, row in pool.items():
        row.update(engagement[uid])
    unengaged_uids = []
    for uid, row in _filter_mailable(pool).items():
        if uid in negative_feedback:
            _suppress(row, "negative_feedback")
            row["treatment"] = "feedback_held"
        elif row["single_product"] and row["new_subscriber"]:
            _suppress(row, "new_member")
        elif row["single_product"] and not (
            row["recent_subscriber"] or row["clicks"] or row["visits"]
        ):
            unengaged_uids.append(uid)
    sampled_uids = expected_sample(unengaged_uids, 10, "SummitJun25/holdout")
    for uid in unengaged_uids:
        pool[uid].update(segment="unengaged", treatment="unengaged_kept")
        if uid not in sampled_uids:
            pool[uid]["treatment"] = "unengaged_held"
            _suppress(pool[uid], "unengaged")


def _assign_offers(pool: dict[int, dict], data_dir: str) -> None:
    highest_tiers = _query_by_uid(
        data_dir,
        "SELECT uid, max(product_code) code FROM ${product_owners} GROUP BY uid",
    )
    tier_assignments = {
        "TIER4": ("tier_4", "report_only"),
        "TIER3": ("tier_3", "offer_4"),
        "TIER2": ("tier_2", "offer_3"),
        "TIER1": ("tier_1", "offer_2"),
        None: ("former", "offer_2"),
    }
    test_arm_uids = expected_sample(_filter_mailable(pool), 2, "SummitJun25/arms")
    for uid, row in _filter_mailable(pool).items():
        if row["treatment"] is None:
            row["treatment"], row["offer"] = tier_assignments[
                highest_tiers.get(uid, {}).get("code")
            ]
        elif row["treatment"] == "unengaged_kept":
            row["offer"] = "offer_2"
        row["arm"] = "test" if uid in test_arm_uids else "control"


def _apply_credit_rules(pool: dict[int, dict], data_dir: str) -> None:
    credits = _query_by_uid(
        data_dir, "FROM ${top_bundle_credit} WHERE credit IS NOT NULL"
    )
    buyers = _query_by_uid(
        data_dir, "FROM campaign_order WHERE campaign = 'LagoonApr25' AND orders > 0"
    )
    for uid, row in _filter_mailable(pool).items():
        row["credit"] = credits.get(uid, {}).get("credit")
        credit, treatment = row["credit"] or 0, row["treatment"]
        if credit >= 2993:
            _suppress(row, "high_credit")
        elif credit >= 1298 and treatment == "tier_2":
            row["offer"] = "offer_4"
        elif credit >= 355 and any(
            t in treatment for t in ("tier_1", "former", "unengaged_kept")
        ):
            row["offer"] = "offer_3"
        elif treatment == "tier_4" and uid in buyers:
            _suppress(row, "prior_buyer")
        if row["can_mail"] == 1 and "segment" not in row:
            row["settled_offer"] = row["offer"]


def reference_scored_build(data_dir: str) -> dict[int, dict]:
    pool = _load_pool(data_dir, "NurtureJun25")
    opted_out = _query_by_uid(
        data_dir, "FROM member_account WHERE 'IX-NURTURE' IN opt_out_iids"
    )
    sends = _query_by_uid(data_dir, "FROM ${series_send_counts}")
    scores = _query_by_uid(
        data_dir, "FROM ${latest_scores} ORDER BY score DESC NULLS LAST, uid"
    )
    for uid, row in pool.items():
        if not row["single_product"]:
            _suppress(row, "not_single")
        if uid in opted_out:
            _suppress(row, "opt_out")
        if uid in scores:
            row.update(
                model_score=scores[uid]["score"], model_id=scores[uid]["model_id"]
            )
    for uid, row in _filter_mailable(pool).items():
        send_count = sends.get(uid, {}).get("sends", 0)
        row.update(send_count=send_count, send_bucket="2+" if send_count else "1st")
        row["treatment"] = {0: "first_mail", 1: "second_mail"}.get(
            send_count, row["treatment"]
        )
    _assign_score_treatments(pool, list(scores))
    for row in pool.values():
        if row["treatment"] == "low_held" or (
            row["can_mail"] == 1 and row["treatment"] is None
        ):
            _suppress(row)
    return _finalize_pool(pool, "IX-NURTURE")


def _assign_score_treatments(pool: dict[int, dict], ranked_uids: list[int]) -> None:
    def compute_deciles() -> list[tuple[int, int]]:
        mailable = _filter_mailable(pool)
        unassigned = [
            uid
            for uid in ranked_uids
            if uid in mailable and pool[uid]["treatment"] is None
        ]
        return list(zip(unassigned, tile_numbers(len(unassigned), 10), strict=True))

    for uid, decile in compute_deciles():
        if decile <= 4:
            pool[uid]["treatment"] = "top_scored"
    low_score_uids = [uid for uid, decile in compute_deciles() if decile > 4]
    sampled_uids = expected_sample(low_score_uids, 10, "NurtureJun25/exploration")
    for uid in low_score_uids:
        pool[uid].update(
            segment="low", treatment="low_mailed" if uid in sampled_uids else "low_held"
        )
