"""Sync log of the adds and removes that update mailing membership on the messaging platform."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.delivery.lists import external_ids
from mailwright.functions.dates import timestamp_lit
from mailwright.functions.members import is_mailable
from mailwright.sources.schemas import ADD, REMOVE
from mailwright.sources.sync_log import SyncLog
from mailwright.sources.tables import Tables


def build_sync_batch(
    changes: DataFrame, log: DataFrame, iid: str, as_of: datetime
) -> DataFrame:
    """Convert ``(account_id, add_or_remove)`` changes to unprocessed log rows with the next id."""
    return changes.select(
        log.select(F.max("id") + 1).scalar().alias("id"),
        "account_id",
        F.lit(iid).alias("iid"),
        "add_or_remove",
        timestamp_lit(as_of).alias("date_created"),
        F.lit(None).cast("timestamp_ntz").alias("date_processed"),
    )


def build_removal_batch(log: DataFrame, iid: str, as_of: datetime) -> DataFrame:
    """Build a batch of log rows that reverts an interaction's most recent day of adds."""
    adds = log.filter((F.col("iid") == iid) & (F.col("add_or_remove") == ADD))
    latest_date = adds.select(F.to_date(F.max("date_created"))).scalar()
    latest_adds = adds.filter(F.col("date_created") >= latest_date)
    return build_sync_batch(
        latest_adds.withColumn("add_or_remove", F.lit(REMOVE)), log, iid, as_of
    )


def refresh_sync_log(tables: Tables, folder: str) -> SyncLog:
    """Update the output folder's sync log from the source extract and return it."""
    log = SyncLog(tables.spark, folder)
    log.take_in(tables.read("sync_log", without=folder))
    return log


def retire_batch(tables: Tables, iid: str, as_of: datetime, folder: str) -> DataFrame:
    """Refresh the sync log, append the ``build_removal_batch`` rows and return them as stored.

    Idempotent per interaction and as-of time: a rerun appends nothing.
    """
    log = refresh_sync_log(tables, folder)
    removals = build_removal_batch(log.read(), iid, as_of)
    return log.rows_of(log.append(removals, once=f"retire {iid} at {as_of}"))


def get_current_membership(log: DataFrame) -> DataFrame:
    """Return the membership status and latest change time for each interaction and account.

    Changes are ordered by time, then by id, and removes take precedence on ties. Aggregating with
    ``max`` instead of ranking also works on streams and allows map-side partial aggregation.
    """
    change = F.struct(
        "date_created", "id", (F.col("add_or_remove") == REMOVE).alias("removed")
    )
    return (
        log.filter(F.col("add_or_remove").isin(ADD, REMOVE))
        .dropna(subset=["iid", "account_id", "date_created"])
        .groupBy("iid", F.lower("account_id").alias("account_id"))
        .agg(F.max(change).alias("last"))
        .select(
            "iid",
            "account_id",
            (~F.col("last.removed")).alias("is_member"),
            F.col("last.date_created").alias("changed_at"),
        )
    )


def membership_diff(
    audience: DataFrame, accounts: DataFrame, log: DataFrame, iid: str
) -> DataFrame:
    """Return the minimal adds and removes that make the platform match the audience."""
    desired_members = (
        audience.filter(is_mailable() & (F.col("iid") == iid))
        .join(external_ids(accounts), "uid")
        .select(F.col("external_id").alias("account_id"), F.lit(ADD).alias("change"))
        .filter(F.col("account_id").isNotNull())
    )
    current_members = (
        get_current_membership(log.filter(F.col("iid") == iid))
        .filter("is_member")
        .select("account_id", F.lit(REMOVE).alias("change"))
    )
    # An account in both sets gets an add and a remove, which cancel out.
    return (
        desired_members.unionByName(current_members)
        .groupBy("account_id")
        .agg(F.max("change").alias("add_or_remove"), F.min("change").alias("lowest"))
        .filter(F.col("add_or_remove") == F.col("lowest"))
        .drop("lowest")
    )
