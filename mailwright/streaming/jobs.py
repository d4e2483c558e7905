"""Streaming jobs that incrementally update an output table as source files arrive.

Each job works in ``<output_dir>/<job name>``, resumes from its checkpoint there, and returns its
table. Late data is never dropped, and results do not depend on arrival order or batch boundaries.
A micro-batch either only appends, or reads and rewrites just the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.audience import engagement, suppressions
from mailwright.defaults import LAST_UPSELL
from mailwright.delivery import sync
from mailwright.functions.dates import explode_date_range, truncate_to_week
from mailwright.functions.emails import is_campaign_email
from mailwright.operators import bitmaps, joins
from mailwright.operators.joins import HotKeys, broadcast_dimension
from mailwright.reports import attribution, captures, sales, sends
from mailwright.reports.capture_table import CAPTURES_TABLE, get_capture_table
from mailwright.rules import EmailRules, EngagementRules, PromotionFilter
from mailwright.sources.scratch import resolve_output_folder, stage, stage_for_lookups
from mailwright.sources.tables import DataDir, Tables
from mailwright.sources.warehouse import CatalogLog, CatalogTable
from mailwright.streaming.runner import (
    TriggerConfig,
    merge_summaries,
    run_stream,
    upsert_aggregate,
)

_MAX_PARTITIONS = 4096
# Order item ids increase over time, so new payments fall into the latest id range.
_ORDER_RANGE_BITS = 20

_CLICK_SPAN = "first_click_ts timestamp_ntz, last_click_ts timestamp_ntz"
_FEEDBACK_SCHEMA = f"campaign string, uid bigint, {_CLICK_SPAN}"
_MATCH_SCHEMA = f"order_item_id bigint, uid bigint, issue_id bigint, {_CLICK_SPAN}"
_FUNNEL_SCHEMA = """
    issue_id bigint, send_date date, recipients bigint, openers bigint, clickers bigint
"""
_SALES_SCHEMA = """
    order_day date, product_id bigint, treatment string, payments bigint, cash decimal(28,2)
"""


def stream_member_visits(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    rules: EngagementRules = EngagementRules(),
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Update each member's daily premium page views as web events arrive."""
    page_views = Tables(spark, data_dir).stream("web_event", pace.files_per_batch)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/member_visits"
    visits = engagement.daily_visits(page_views, rules)
    return upsert_aggregate(visits, job_dir, ["uid", "visit_date"], pace)


def stream_sync_membership(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Derive the current members of each messaging platform interaction from the add/remove log."""
    sync_log = Tables(spark, data_dir).stream("sync_log", pace.files_per_batch)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/sync_membership"
    return upsert_aggregate(
        sync.get_current_membership(sync_log), job_dir, ["iid", "account_id"], pace
    )


def stream_live_sales(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    promotions: PromotionFilter = PromotionFilter(),
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Update a campaign's daily payments by product and treatment as ledger lines arrive."""
    tables = Tables(spark, data_dir)
    campaign_row = tables.campaign(campaign)
    audience = tables.audience(campaign)
    ledger = tables.stream("ledger_line", pace.files_per_batch)
    payments = sales.get_campaign_payments(
        ledger, tables.products, campaign_row.start_date, promotions
    )
    job_dir = f"{resolve_output_folder(spark, output_dir)}/live_sales/{campaign_row.sales_campaign_id}"
    return merge_summaries(
        payments.select("uid", "order_date", "product_id", "amount_before_taxes"),
        job_dir,
        CatalogTable(
            spark,
            f"{job_dir}/table",
            _SALES_SCHEMA,
            truncate_to_week("order_day").alias("week"),
        ),
        summarize=lambda batch_df: sales.daily_sales(batch_df, audience),
        combine=sales.add_up_daily_sales,
        pace=pace,
    )


def stream_first_click_captures(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    rules: EmailRules = EmailRules(),
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert into the capture table as sends arrive, keeping the earliest click.

    The click log is read once, as a snapshot at the start of the run.
    """
    tables = Tables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    campaigns = tables.campaigns
    issues = tables.issues
    clicks = captures.content_clicks(campaigns, issues, tables.clicks, rules)
    lookup_clicks = stage_for_lookups(clicks, F.col("issue_id"))
    clicked_sends = tables.stream("email_activity", pace.files_per_batch).filter(
        captures.has_reported_click()
    )

    def build_batch_captures(batch_df: DataFrame) -> DataFrame:
        emails = batch_df.join(
            captures.get_list_build_emails(campaigns, issues, rules), "issue_id"
        )
        return captures.build_captures_from_activity(
            campaigns, issues, batch_df, lookup_clicks(emails), rules
        )

    table = get_capture_table(spark, f"{output_root}/{CAPTURES_TABLE}")
    table.publish(CAPTURES_TABLE)
    return merge_summaries(
        clicked_sends.select("uid", "issue_id", "send_date", "clicked", "click_date"),
        f"{output_root}/first_click_captures",
        table,
        summarize=build_batch_captures,
        combine=captures.earliest,
        pace=pace,
    )


def stream_negative_feedback(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    rules: EmailRules = EmailRules(),
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Update each campaign's list of members who clicked thumbs-down as clicks arrive.

    Accounts are read once, as a snapshot at the start of the run, and bucketed by customer id.
    Each micro-batch reads only the buckets of customers who gave negative feedback.
    """
    tables = Tables(spark, data_dir)
    key_columns = ["campaign", "uid"]
    job_dir = f"{resolve_output_folder(spark, output_dir)}/negative_feedback"
    clicks = tables.stream("link_click", pace.files_per_batch)
    customers = tables.accounts.select("customer_id", "uid").dropna()
    num_buckets = min(1 + customers.count() // joins.ROWS_PER_TASK, _MAX_PARTITIONS)
    lookup_customers = stage_for_lookups(
        customers, F.pmod(F.hash("customer_id"), F.lit(num_buckets))
    )
    hot_keys = HotKeys.of(customers, ["customer_id"])

    def summarize_feedback(batch_df: DataFrame) -> DataFrame:
        campaigns = tables.campaigns
        issues = tables.issues
        feedback = stage(
            suppressions.negative_feedback_by_customer(
                batch_df, issues, campaigns, rules
            )
        )
        return hot_keys.join(lookup_customers(feedback), feedback, spread_by="uid")

    campaign_partition = F.crc32("campaign").alias("campaign_hash")
    return merge_summaries(
        suppressions.negative_feedback_clicks(clicks, rules),
        job_dir,
        CatalogTable(spark, f"{job_dir}/table", _FEEDBACK_SCHEMA, campaign_partition),
        summarize=summarize_feedback,
        combine=lambda spans: attribution.merge_click_spans(spans, *key_columns),
        pace=pace,
    )


def stream_issue_funnel(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    rules: EmailRules = EmailRules(),
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain exact distinct counts of recipients, openers and clickers for each campaign email.

    Exact counts require tracking the members already seen, at one bit per member and email. Each
    micro-batch unions its bitmaps with those stored for its send weeks, then recounts those weeks.
    """
    tables = Tables(spark, data_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/issue_funnel"
    activity = (
        tables.stream("email_activity", pace.files_per_batch)
        .select(*sends.FUNNEL_KEY, "uid", "opened", "clicked")
        .dropna(subset=["uid", "send_date"])
    )
    week_partition = truncate_to_week("send_date").alias("week")
    key_columns = sends.FUNNEL_KEY
    bitmap_table = CatalogTable(
        spark,
        f"{job_dir}/members",
        sends.build_funnel_bitmaps(activity, *key_columns).schema,
        week_partition,
    )
    table = CatalogTable(spark, f"{job_dir}/table", _FUNNEL_SCHEMA, week_partition)

    def process_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        emails = broadcast_dimension(tables.issues.filter(is_campaign_email(rules)))
        new_bitmaps = stage(
            sends.build_funnel_bitmaps(
                batch_df.join(emails, "issue_id", "left_semi"), *key_columns
            )
        )
        combined_bitmaps = bitmap_table.read(like=new_bitmaps).unionByName(new_bitmaps)
        bitmap_table.replace_partitions(
            bitmaps.union_bitmaps(combined_bitmaps, key_columns), idempotency_key
        )
        table.replace_partitions(
            bitmaps.sizes(bitmap_table.read(like=new_bitmaps), key_columns),
            idempotency_key,
        )

    run_stream(activity, job_dir, process_batch, pace)
    return table.read()


def stream_click_to_payment(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    lookback_days: int = attribution.LOOKBACK_DAYS,
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Join incoming payments to incoming email clicks on member and source code.

    Either side may be arbitrarily late. A stream-stream join would need unbounded state for both
    and would emit every matching pair for a high-volume account. Instead, both sides are appended
    to logs, and each micro-batch is joined to the other side's nearby weekly partitions.
    """
    tables = Tables(spark, data_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/click_to_payment"
    clicks = attribution.get_email_clicks(
        tables.stream("link_click", pace.files_per_batch), "source_code"
    )
    payments = attribution.get_payments_with_source_code(
        tables.stream("ledger_line", pace.files_per_batch)
    )
    week_partition = truncate_to_week("ts").alias("week")
    click_log = CatalogLog(spark, f"{job_dir}/clicks", clicks.schema, week_partition)
    payment_log = CatalogLog(
        spark, f"{job_dir}/payments", payments.schema, week_partition
    )
    order_partition = F.pmod(
        F.shiftright("order_item_id", _ORDER_RANGE_BITS), F.lit(_MAX_PARTITIONS)
    )
    table = CatalogTable(
        spark, f"{job_dir}/table", _MATCH_SCHEMA, order_partition.alias("order_range")
    )

    def get_window_dates(df: DataFrame, days_back: int) -> DataFrame:
        start_dates = df.select(
            F.date_sub(F.to_date("ts"), days_back).alias("day")
        ).distinct()
        return start_dates.select(
            explode_date_range(F.col("day"), lookback_days + 1).alias("ts")
        )

    def merge_spans(spans: DataFrame) -> DataFrame:
        return attribution.merge_click_spans(spans, *attribution.MATCH_KEY)

    def process_batch(batch_df: DataFrame, idempotency_key: str) -> None:
        is_click = F.col("issue_id").isNotNull()
        new_clicks = click_log.rows_of(
            click_log.append(batch_df.filter(is_click), idempotency_key)
        )
        payment_version = payment_log.append(
            batch_df.filter(~is_click), idempotency_key
        )
        new_payments = payment_log.rows_of(payment_version)

        candidate_clicks = click_log.read(
            like=get_window_dates(new_payments, days_back=lookback_days)
        )
        matches = attribution.find_clicks_before_payments(
            new_payments, candidate_clicks, lookback_days
        )
        if payment_version.number > 0:
            candidate_payments = payment_log.read(
                like=get_window_dates(new_clicks, days_back=0)
            )
            late_matches = attribution.find_clicks_before_payments(
                candidate_payments, new_clicks, lookback_days
            )
            matches = merge_spans(matches.unionByName(late_matches))
        table.merge(matches, merge_spans, idempotency_key)

    run_stream(
        clicks.unionByName(payments, allowMissingColumns=True),
        job_dir,
        process_batch,
        pace,
    )
    return table.read()
