"""The monthly nurture cycle. All monthly runs share one output folder."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.audience.audits import count_members, suppression_waterfall
from mailwright.audience.builds import build_and_store, scored_campaign, segment
from mailwright.delivery.lists import external_ids
from mailwright.delivery.sync import retire_batch
from mailwright.functions import bags
from mailwright.operators.attributes import extract_attrs
from mailwright.operators.joins import skew_join
from mailwright.operators.updates import attach
from mailwright.rules import ScoredRules
from mailwright.session import side_by_side
from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.changes import campaign_folder
from mailwright.sources.store import save
from mailwright.sources.sync_log import SyncLog
from mailwright.sources.tables import Tables


def run_nurture_month(
    tables: Tables,
    campaign: str,
    as_of: datetime,
    iid: str,
    folder: str,
    rules: ScoredRules = ScoredRules(),
) -> DataFrame:
    """Build and validate a month's audience, then write reports and retire the previous mailing.

    A rerun or restart reuses and reports on the stored audience, including its sample assignments
    and later corrections. Removals are appended only once. An unknown campaign is a no-op. Returns
    each stored member with the removal ``batch_id`` and the number of ``removals`` that match
    their account.
    """
    idempotency_key = f"nurture {campaign} {as_of} {iid} {rules}"
    build_fn = partial(scored_campaign, tables, campaign, as_of, iid, rules)
    audience = build_and_store(tables, campaign, build_fn, folder, once=idempotency_key)
    campaign_id = tables.campaign(campaign).sales_campaign_id
    batch = SyncLog(tables.spark, folder).empty()
    if campaign_id is not None:
        reports = {
            "treatment_counts": count_members(audience, "can_mail", "treatment"),
            "waterfall": suppression_waterfall(
                audience, as_of, rules=rules.eligibility
            ),
        }
        report_key = AudienceTable(tables.spark, folder).step_on_present_rows(
            idempotency_key
        )
        with side_by_side(tables.spark) as submit:
            for name, report in reports.items():
                submit(
                    save,
                    report,
                    f"{campaign_folder(folder, campaign_id)}/{name}",
                    report_key,
                )
            batch = retire_batch(tables, iid, as_of, folder)

    removal_counts = batch.groupBy(F.lower("account_id").alias("external_id")).count()
    member_removals = skew_join(
        external_ids(tables.accounts), removal_counts, ["external_id"]
    )
    members = attach(
        extract_attrs(audience, {"single_product": "int"}),
        member_removals,
        zero=["count"],
    )
    return members.select(
        F.lit(campaign).alias("campaign"),
        "uid",
        segment(),
        bags.key_list("suppressions").alias("reasons"),
        "single_product",
        "can_mail",
        "treatment",
        batch.select(F.max("id")).scalar().alias("batch_id"),
        F.col("count").alias("removals"),
    )
