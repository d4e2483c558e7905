"""Audience lists and segment keys for the messaging platform."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions.logic import all_matching_cases
from mailwright.functions.members import attribute, has_access, is_mailable
from mailwright.functions.text import join_sorted
from mailwright.operators.joins import skew_join
from mailwright.operators.ranking import with_rank
from mailwright.operators.updates import attach
from mailwright.rules import DeliveryRules, KeyRule, ListRule
from mailwright.sources.changes import campaign_folder
from mailwright.sources.csv_files import CsvListStore


def external_ids(accounts: DataFrame) -> DataFrame:
    """Map each uid to its external id: the account GUID, lowercased as the platform requires."""
    return accounts.select("uid", F.lower("account_guid").alias("external_id"))


def audience_lists(
    audience: DataFrame, accounts: DataFrame, rules: Sequence[ListRule]
) -> DataFrame:
    """Return distinct ``list_name``, ``external_id``, ``aid`` for mailable members with an account.

    All rules are evaluated on each row in a single pass, instead of one scan and join per rule.
    """

    def build_case(rule: ListRule) -> tuple[Column, Column]:
        condition = F.col("offer") == rule.offer
        if rule.with_access_to is not None:
            condition &= has_access(rule.with_access_to)
        list_entry = F.struct(
            F.lit(rule.list_name).alias("list_name"), F.lit(rule.aid).alias("aid")
        )
        return list_entry, condition

    list_members = audience.filter(is_mailable()).select(
        "uid", F.inline(all_matching_cases(map(build_case, rules)))
    )
    return (
        list_members.join(external_ids(accounts), "uid")
        .select("list_name", "external_id", "aid")
        .distinct()
    )


def segment_keys(
    audience: DataFrame, accounts: DataFrame, rules: Sequence[KeyRule]
) -> DataFrame:
    """Return one row per mailable member and matching segment key.

    Test arm keys are looked up by external id, so they require an account; other keys use the uid.
    """
    members = audience.filter(is_mailable()).select(
        "uid", "offer", attribute("arm").alias("arm")
    )

    def matches_rule(rule: KeyRule) -> Column:
        matches_offer = F.col("offer") == rule.offer
        return (
            matches_offer
            if rule.arm is None
            else matches_offer & (F.col("arm") == rule.arm)
        )

    non_alternating_keys = all_matching_cases(
        (rule.segment_key, matches_rule(rule)) for rule in rules if not rule.alternating
    )
    assignments = members.select(
        "uid",
        F.explode(non_alternating_keys.cast("array<string>")).alias("segment_key"),
    )
    for rule in rules:
        if rule.alternating:
            alternate_members = select_alternate_members(
                members.filter(matches_rule(rule))
            )
            assignments = assignments.unionByName(
                alternate_members.withColumn("segment_key", F.lit(rule.segment_key))
            )

    keys = assignments.withColumn("key_value", F.lit(1))
    is_arm_key = F.col("segment_key").isin(
        [rule.segment_key for rule in rules if rule.arm is not None]
    )
    arm_keys = keys.filter(is_arm_key).join(external_ids(accounts), "uid")
    return arm_keys.unionByName(keys.filter(~is_arm_key), allowMissingColumns=True)


def select_alternate_members(members: DataFrame) -> DataFrame:
    """Return every other uid in ascending order, starting with the first."""
    return (
        with_rank(members.select("uid"), ["uid"])
        .filter(F.col("rank") % 2 == 1)
        .select("uid")
    )


def segment_members(audience: DataFrame, offer: str, treatment: str) -> DataFrame:
    """Return the uids of mailable members with the given offer and treatment."""
    in_segment = (F.col("offer") == offer) & (F.col("treatment") == treatment)
    return audience.filter(is_mailable() & in_segment).select("uid")


def export_audience_lists(
    audience: DataFrame,
    accounts: DataFrame,
    rules: Sequence[ListRule],
    output_dir: str,
    campaign_id: int | None,
    idempotency_key: str | None = None,
) -> DataFrame:
    """Write each of a campaign's lists as ``external_id,aid`` files, and return them as read back.

    Without a campaign nothing is written, so a mistyped code cannot empty anybody's lists.
    """
    lists_df = audience_lists(audience, accounts, rules)
    if campaign_id is None:
        return lists_df.limit(0)
    lists_dir = f"{campaign_folder(output_dir, campaign_id)}/lists"
    store = CsvListStore(
        lists_df.sparkSession, lists_dir, lists_df.drop("list_name").schema
    )
    list_names = [rule.list_name for rule in rules]
    return store.read(store.replace(lists_df, list_names, idempotency_key)).select(
        *lists_df.columns
    )


def export_segment_keys(
    audience: DataFrame,
    accounts: DataFrame,
    rules: Sequence[KeyRule],
    output_dir: str,
    campaign_id: int | None,
    idempotency_key: str | None = None,
) -> DataFrame:
    """Write one list per segment key and return the rows read back.

    Nothing is written if ``campaign_id`` is None.
    """
    keys_df = segment_keys(audience, accounts, rules)
    if campaign_id is None:
        return keys_df.limit(0)
    store = CsvListStore(
        keys_df.sparkSession,
        f"{campaign_folder(output_dir, campaign_id)}/keys",
        keys_df.schema,
    )
    lists_df = keys_df.withColumn("list_name", F.col("segment_key"))
    list_names = [rule.segment_key for rule in rules]
    return store.read(store.replace(lists_df, list_names, idempotency_key)).select(
        *keys_df.columns
    )


def export_delivery_files(
    audience: DataFrame,
    accounts: DataFrame,
    rules: DeliveryRules,
    output_dir: str,
    campaign_id: int | None,
    idempotency_key: str | None = None,
) -> DataFrame:
    """Overwrite a campaign's lists and keys, and join the exported assignments to its audience."""
    list_members = export_audience_lists(
        audience, accounts, rules.lists, output_dir, campaign_id, idempotency_key
    )
    keys = export_segment_keys(
        audience, accounts, rules.keys, output_dir, campaign_id, idempotency_key
    )
    return with_segment_keys(
        with_list_assignments(audience, accounts, list_members), keys
    )


def with_list_assignments(
    audience: DataFrame, accounts: DataFrame, list_members: DataFrame
) -> DataFrame:
    """Add each member's ``external_id`` and its assigned ``aids``, at most one per rule."""
    aids = list_members.groupBy("external_id").agg(
        join_sorted(F.collect_set("aid")).alias("aids")
    )
    return attach(
        audience, skew_join(external_ids(accounts), aids, ["external_id"], "left")
    )


def with_segment_keys(audience: DataFrame, keys: DataFrame) -> DataFrame:
    """Add the ``segment_keys`` exported for each member, at most one per rule."""
    keys_agg = join_sorted(F.collect_set("segment_key")).alias("segment_keys")
    return attach(audience, keys.groupBy("uid").agg(keys_agg))
