"""Rewrite the member tables to remove members who have requested erasure.

Members are identified by uid, customer ID and the platform's GUID. Merged accounts share the latter
two, so those are erased only if every member sharing them has requested it. Sales rows are retained
so that financial totals still reconcile; only their uid is set to null.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mailwright.functions.logic import any_of
from mailwright.functions.numbers import CASH_TYPE
from mailwright.operators.joins import lookup_join_stored
from mailwright.operators.updates import mark
from mailwright.session import side_by_side
from mailwright.sources import files
from mailwright.sources.schemas import SCHEMAS
from mailwright.sources.scratch import literal_frame, stage
from mailwright.sources.store import Version, Versions
from mailwright.sources.tables import Tables

logger = logging.getLogger(__name__)

UID = "uid"
CUSTOMER = "customer_id"
GUID = "account_guid"
IdsBySystem = Mapping[str, DataFrame]

_COUNTS_TABLE = "erasure_counts"
_COUNTS_SCHEMA = f"""
    table_name string, rows_before bigint, rows_removed bigint, rows_blanked bigint,
    rows_after bigint, members_after bigint, cash_after {CASH_TYPE}
"""


class ErasureError(RuntimeError):
    """Raised when an erasure fails validation and is not committed."""


@dataclass(frozen=True)
class MemberTable:
    """A table's member ID columns, mapped to their ID systems, with the primary column first.

    If the table has a ``cash`` column, matching IDs are set to null and the rows are retained.
    """

    ids: Mapping[str, str] = field(default_factory=lambda: {"uid": UID})
    cash: str | None = None


MEMBER_TABLES = {
    "member_account": MemberTable(),
    "campaign_audience": MemberTable(),
    "email_activity": MemberTable(),
    "link_click": MemberTable({"user_id": UID, "customer_id": CUSTOMER}),
    "web_event": MemberTable(),
    "member_subscription": MemberTable(),
    "ledger_line": MemberTable(
        {"deliver_to_uid": UID, "placed_by_uid": UID}, cash="amount"
    ),
    "campaign_order": MemberTable(cash="cash"),
    "sync_log": MemberTable({"account_id": GUID}),
    "opt_out_event": MemberTable(),
    "trial_member": MemberTable(),
    "trial_order": MemberTable(cash="cash"),
}


def resolve_requested_ids(accounts: DataFrame, uids: DataFrame) -> IdsBySystem:
    """For each ID system, return the distinct IDs that belong exclusively to requested uids."""
    flagged_df = mark(accounts, uids, "asked")

    def get_exclusive_ids(id_system: str) -> DataFrame:
        grouped = flagged_df.groupBy(_normalize_id(id_system, id_system).alias("_id"))
        return (
            grouped.agg(F.min("asked").alias("all"))
            .filter(F.col("all") == 1)
            .select("_id")
        )

    ids = {
        UID: uids.toDF("_id"),
        CUSTOMER: get_exclusive_ids(CUSTOMER),
        GUID: get_exclusive_ids(GUID),
    }
    return {id_system: stage(ids_df.dropna()) for id_system, ids_df in ids.items()}


def erase_members(tables: Tables, requests: DataFrame, folder: str) -> DataFrame:
    """Write a full extract without the requested ``uid``s, validate it, and return its counts.

    All tables are committed atomically. The operation is idempotent for the same requests and input
    files. Files are never deleted, so a folder in which a different erasure was started is rejected:
    its tables would still contain the rows that this erasure must remove.
    """
    spark = tables.spark
    extract_store = Versions(tables.spark, f"{folder}/erased")
    uids = stage(requests.select(F.col("uid").cast("bigint")).dropna().distinct())
    request_summary = uids.select(F.count("*"), F.bit_xor(F.xxhash64("uid"))).first()

    def write(version: Version) -> None:
        attempt_paths = files.glob(spark, f"{extract_store.root}/*")
        if any(
            f"-{version.step}-" not in attempt_path for attempt_path in attempt_paths
        ):
            raise ErasureError(
                f"{folder} holds another erasure; give this one a new folder"
            )
        ids = resolve_requested_ids(tables.accounts, uids)
        counts = []

        def rewrite_table(name: str) -> None:
            df = tables.read(name)
            path = f"{version.path}/{name}.parquet"
            if name in MEMBER_TABLES:
                counts.append((name, *_erase_table(df, MEMBER_TABLES[name], ids, path)))
            else:
                df.write.parquet(path)

        with side_by_side(spark) as submit:
            for name in SCHEMAS:
                submit(rewrite_table, name)
        literal_frame(spark, counts, _COUNTS_SCHEMA).write.parquet(
            f"{version.path}/{_COUNTS_TABLE}"
        )

    version = extract_store.commit(
        write, once=f"{tuple(request_summary)} {tables.signature(*SCHEMAS)}"
    )
    logger.info(
        "the extract without %s members is %s", request_summary[0], version.path
    )
    return spark.read.schema(_COUNTS_SCHEMA).parquet(f"{version.path}/{_COUNTS_TABLE}")


def get_erased_extract_path(spark: SparkSession, folder: str) -> str:
    """Return the data folder written by an erasure, to be used in place of the source extract."""
    version = Versions(spark, f"{folder}/erased").latest()
    if version is None:
        raise FileNotFoundError(f"no erasure has been finished in {folder}")
    return version.path


def _erase_table(
    df: DataFrame, table: MemberTable, ids: IdsBySystem, path: str
) -> tuple:
    """Rewrite a table and collect input metrics in one pass, then validate and count the output."""
    is_requested = any_of(map(_is_requested, table.ids))
    total_cash = F.sum(table.cash or F.lit(None)).cast(CASH_TYPE)
    observation = Observation()
    flagged_df = _join_requested_ids(df, table, ids).observe(
        observation,
        F.count("*").alias("rows"),
        F.count_if(is_requested).alias("requested"),
        total_cash.cast("string").alias("cash"),
    )
    redacted_ids = {
        name: F.when(~_is_requested(name), F.col(name)) for name in table.ids
    }
    retained_df = (
        flagged_df.withColumns(redacted_ids)
        if table.cash
        else flagged_df.filter(~is_requested)
    )
    retained_df.select(*df.columns).write.parquet(path)

    written_df = _join_requested_ids(
        df.sparkSession.read.schema(df.schema).parquet(path), table, ids
    )
    member_count = F.count_distinct(_normalize_id(*next(iter(table.ids.items()))))
    unerased_count, *after = written_df.agg(
        F.count_if(is_requested), F.count("*"), member_count, total_cash
    ).first()
    before = observation.get
    if unerased_count or str(before["cash"]) != str(after[-1]):
        raise ErasureError(
            f"{path} has {unerased_count} requested rows, and {after[-1]} of {before['cash']}"
        )
    removed_count, redacted_count = (
        (0, before["requested"]) if table.cash else (before["requested"], 0)
    )
    return before["rows"], removed_count, redacted_count, *after


def _join_requested_ids(
    df: DataFrame, table: MemberTable, ids: IdsBySystem
) -> DataFrame:
    for name, id_system in table.ids.items():
        requested_df = ids[id_system].withColumn(f"_requested_{name}", F.lit(True))
        keyed_df = df.withColumn("_id", _normalize_id(name, id_system))
        df = lookup_join_stored(keyed_df, requested_df, ["_id"], "left")
    return df


def _is_requested(column: str) -> Column:
    return F.isnotnull(f"_requested_{column}")


def _normalize_id(column: str, id_system: str) -> Column:
    return F.lower(column) if id_system == GUID else F.col(column)
