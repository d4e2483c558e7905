"""Tests that erasure removes exactly the requested members and commits only after validation."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from mailwright.plans import loads
from mailwright.sources.erasure import (
    MEMBER_TABLES,
    ErasureError,
    erase_members,
    get_erased_extract_path,
)
from mailwright.sources.tables import Tables
from tests.season import HARBOR, of, make_order, write_season
from tests.support import SimulatedCrash, make_df, rows_of, stopping_at_commit, table

# Members 1 and 2 request erasure. Member 3 does not, but shares a merged account with member 2.
ACCOUNTS = [(1, 10, "Own"), (2, 20, "SHARED"), (3, 20, "shared")]
RETAINED_ROWS = {
    "member_account": [{"uid": 3, "customer_id": 20, "account_guid": "shared"}],
    "campaign_audience": [of(HARBOR, 3, attrs={"note": None})],
    "email_activity": [{"uid": 3}, {"uid": 3}, {"uid": None}],
    "link_click": [{"user_id": 3, "customer_id": 20}, {"customer_id": 20}, {}],
    "sync_log": [{"account_id": account_id} for account_id in ("shared", " own", None)],
}
REMOVED_ROWS = {
    "member_account": [
        {"uid": u, "customer_id": c, "account_guid": g} for u, c, g in ACCOUNTS[:2]
    ],
    "campaign_audience": [of(HARBOR, 1)],
    "email_activity": [{"uid": 1}] * 30,
    "link_click": [
        {"user_id": 3, "customer_id": 10},
        {"user_id": 2, "customer_id": 20},
    ],
    "sync_log": [{"account_id": "OWN"}],
}


def make_sales_rows(first_uid: int | None, second_uid: int | None) -> dict:
    uid_pairs = [(first_uid, 3), (3, second_uid), (3, 3)]
    return {
        "ledger_line": [
            {"deliver_to_uid": recipient, "placed_by_uid": buyer, "amount": Decimal(5)}
            for recipient, buyer in uid_pairs
        ],
        "campaign_order": [
            make_order(first_uid, 7),
            make_order(first_uid, 7),
            make_order(None, -1),
        ],
    }


@pytest.fixture
def source(tmp_path) -> str:
    rows_by_table = {
        name: RETAINED_ROWS[name] + REMOVED_ROWS[name] for name in RETAINED_ROWS
    } | make_sales_rows(1, 2)
    data_dir = write_season(tmp_path / "data", **rows_by_table)
    pq.write_table(
        pa.table({"uid": [1, 2, 2, 99, None]}), f"{data_dir}/erasure_request.parquet"
    )
    return data_dir


def test_erases_members_by_uid_customer_id_and_account_guid(
    spark, source, tmp_path, monkeypatch, like_a_cluster
):
    output_dir = str(tmp_path / "out")
    with stopping_at_commit(monkeypatch, "/erased/"), pytest.raises(SimulatedCrash):
        loads.member_erasure(spark, source, output_dir=output_dir)
    counts = rows_of(loads.member_erasure(spark, source, output_dir=output_dir))
    assert counts == rows_of(loads.member_erasure(spark, source, output_dir=output_dir))
    assert {row[0] for row in counts} == set(MEMBER_TABLES)
    assert counts.keys() >= {
        ("email_activity", 33, 30, 0, 3, 1, None),
        ("sync_log", 4, 1, 0, 3, 2, None),
        ("ledger_line", 3, 0, 2, 3, 1, 15),
        ("campaign_order", 3, 0, 2, 3, 0, 13),
        ("trial_order", 0, 0, 0, 0, 0, None),
    }
    erased_tables = Tables(spark, get_erased_extract_path(spark, output_dir))
    for name, rows in (RETAINED_ROWS | make_sales_rows(None, None)).items():
        actual_df = spark.read.parquet(f"{erased_tables.root}/{name}.parquet")
        expected_df = table(name, *rows)
        assert actual_df.dtypes == expected_df.dtypes
        assert sorted(map(str, actual_df.collect())) == sorted(
            map(str, expected_df.collect())
        )
    assert erased_tables.audience("HarborMay25").count() == 1

    with pytest.raises(ErasureError, match="new folder"):
        erase_members(Tables(spark, source), make_df("uid bigint", [(3,)]), output_dir)


@pytest.mark.parametrize("damage", [{"cash": 0}, {"uid": 1}], ids=["cash", "id"])
def test_tables_failing_validation_are_not_committed(
    spark, source, tmp_path, monkeypatch, damage
):
    original_write = DataFrameWriter.parquet

    def write_corrupted(writer, path):
        df = writer._df
        if path.endswith("campaign_order.parquet"):
            overrides = {
                name: F.lit(v).cast(df.schema[name].dataType)
                for name, v in damage.items()
            }
            writer = df.withColumns(overrides).write
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_corrupted)
    with pytest.raises(ErasureError, match="campaign_order"):
        loads.member_erasure(spark, source, output_dir=str(tmp_path))
    with pytest.raises(FileNotFoundError):
        get_erased_extract_path(spark, str(tmp_path))
