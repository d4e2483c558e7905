"""Generate a copy of the source tables with synthetic data quality issues for testing.

The copy has random nulls in nullable fields, duplicate rows, tied or NaN scores, and key skew:
one member accounts for a third of every log. Rows are shuffled and split across several files.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mailwright.defaults import LAST_UPSELL
from mailwright.sources.schemas import SCHEMAS
from tests.support import read_rows

NON_NULLABLE_COLUMNS = {
    "sales_campaign": ("sales_campaign_id", "campaign"),
    "mail_issue": ("issue_id",),
    "product_catalog": ("product_id", "product_code"),
    "member_account": ("uid",),
    "campaign_audience": ("sales_campaign_id", "uid"),
    "member_subscription": ("subscription_id",),
    "trial_member": ("trial_id", "uid"),
}
MEMBER_COLUMN = {
    "email_activity": "uid",
    "link_click": "user_id",
    "web_event": "uid",
    "member_subscription": "uid",
    "ledger_line": "deliver_to_uid",
    "campaign_order": "uid",
    "opt_out_event": "uid",
    "trial_order": "uid",
}
# Overrides that let the skewed member pass the filters of as many jobs as possible.
SKEWED_MEMBER_ROWS = {
    "member_account": {"cohorts": ["spring_gift", "Spring_Gift", "spring_gift"]},
    "campaign_audience": {"can_mail": 1, "offer": "offer_2"},
}
NULL_FRACTION = 0.02
FILES_PER_TABLE = 3


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    skewed_uid = min(row["uid"] for row in read_rows(source_dir, "member_account"))
    for name in SCHEMAS:
        rows = read_rows(source_dir, name)
        for row in rows[::3]:
            _inject_skew_and_collisions(name, row, skewed_uid, rng)
        for row in rows:
            if row.get("uid") == skewed_uid:
                row.update(SKEWED_MEMBER_ROWS.get(name, {}))
        non_nullable = NON_NULLABLE_COLUMNS.get(name, ())
        for row in rows:
            # Skip LAST_UPSELL: most reports target it and would be empty without its dates or tag.
            if name != "sales_campaign" or row["campaign"] != LAST_UPSELL:
                row.update(
                    {
                        key: _inject_nulls(row[key], rng)
                        for key in row
                        if key not in non_nullable
                    }
                )
        if not non_nullable:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            part_table = pa.Table.from_pylist(rows[part::FILES_PER_TABLE], schema)
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


def _inject_skew_and_collisions(
    name: str, row: dict, skewed_uid: int, rng: random.Random
) -> None:
    if name in MEMBER_COLUMN:
        row[MEMBER_COLUMN[name]] = skewed_uid
    if "source_code" in row:
        row["source_code"] = "SHARED"
    if "customer_id" in row and rng.random() < 0.3:
        row["customer_id"] = 1
    if name == "member_account":
        row["account_guid"] = rng.choice(
            ["Shared", "shared", "", ' a,"b"\n', row["account_guid"]]
        )
        for contact in (row["emails"] or [])[:1]:
            contact["email"] = rng.choice(
                ["shared@example.test", " SHARED@example.test"]
            )
        for entry in row["scores"] or []:
            entry["value"] = rng.choice([0.5, 0.5, 0.0, float("nan")])


def _inject_nulls(value, rng: random.Random):
    if rng.random() < NULL_FRACTION:
        return None
    if isinstance(value, dict):
        return {key: _inject_nulls(item, rng) for key, item in value.items()}
    if isinstance(value, list):
        return [
            _inject_nulls(item, rng) for item in value + value[: rng.random() < 0.1]
        ]
    return value
