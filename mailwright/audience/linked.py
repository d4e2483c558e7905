"""Group accounts linked by shared email addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.audience.suppressions import has_crm_opt_out, suppress
from mailwright.operators.graph import connected_components
from mailwright.operators.joins import lookup_join, skew_join
from mailwright.operators.updates import mark
from mailwright.sources.scratch import checkpoint

# Dummy values entered in forms when no real address is available.
PLACEHOLDER_ADDRESSES = ("none@example.invalid",)


def linked_member_groups(
    accounts: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_ADDRESSES
) -> DataFrame:
    """Return the minimum uid and size of each account's group, and whether any member opted out.

    A group is a connected component of accounts that share addresses, after trimming and
    lowercasing. Accounts are linked only to the minimum uid for each address rather than pairwise,
    so the graph has at most one edge per address entry and omits accounts with no shared address.
    """
    addresses = (
        accounts.select("uid", F.explode("emails.email").alias("email"))
        .withColumn("email", F.lower(F.trim("email")))
        .filter(~F.col("email").isin("", *placeholders))
    )
    shared_addresses = (
        addresses.groupBy("email")
        .agg(F.min("uid").alias("peer"), F.max("uid").alias("highest"))
        .filter(F.col("peer") < F.col("highest"))
        .drop("highest")
    )
    edges = lookup_join(addresses, shared_addresses, ["email"]).select(
        F.col("uid").alias("node"), "peer"
    )

    opted_out = F.coalesce(F.exists("emails", has_crm_opt_out), F.lit(False))
    members = accounts.select("uid", opted_out.alias("opted_out"))
    linked_members = checkpoint(
        members.join(connected_components(edges).toDF("uid", "component"), "uid")
    )
    groups = linked_members.groupBy("component").agg(
        F.min("uid").alias("group_uid"),
        F.count("*").alias("group_size"),
        F.max("opted_out").alias("group_opted_out"),
    )
    member_groups = skew_join(
        linked_members.select("component", "uid"), groups, ["component"]
    )
    return members.join(member_groups, "uid", "left").select(
        "uid",
        F.coalesce("group_uid", "uid").alias("group_uid"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("group_opted_out", "opted_out").alias("group_opted_out"),
    )


def suppress_linked_opt_outs(audience: DataFrame, groups: DataFrame) -> DataFrame:
    """Suppress all members of any group from ``linked_member_groups`` that contains an opt-out."""
    flagged = mark(audience, groups.filter("group_opted_out"), "opted_out")
    return suppress(flagged, F.col("opted_out") == 1, "linked_opt_out").drop(
        "opted_out"
    )
