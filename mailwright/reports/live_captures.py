"""Captures as a permanent view over the delivered logs. It is not materialized, so never stale."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.rules import EmailRules
from mailwright.sources.deliveries import DELIVERED_LOGS, delivered_view_name
from mailwright.sources.schemas import SCHEMAS
from mailwright.sources.tables import Tables
from mailwright.sources.warehouse import (
    qualify_table_name,
    build_file_query,
    publish_view,
    sql_text,
)

LIVE_CAPTURES_VIEW = "live_captures"

# Deduplicate the clicks in each log before joining to avoid fan-out on highly active members.
LIVE_CAPTURES_SQL = """
WITH emails AS (
    SELECT campaign, campaign_name, list_build_start_date, end_date, issue_id, issue_name
    FROM ({sales_campaign}) AS campaigns
    JOIN ({mail_issue}) AS issues ON lower(email_name) = lower(split_part(issue_name, '-', 4))
    WHERE subject IS NOT NULL AND mailing_family IN ({families})
      AND startswith(issue_name, {name_marker}) AND contains(lower(issue_name), {list_build_marker})
),
claimed AS (
    SELECT DISTINCT campaign, issue_id, uid, click_date
    FROM {email_activity} JOIN emails USING (issue_id)
    WHERE clicked = 1 AND send_date BETWEEN list_build_start_date AND end_date
),
confirmed AS (
    SELECT DISTINCT issue_id, user_id AS uid, click_date
    FROM {link_click}
    WHERE issue_id IN (SELECT issue_id FROM emails) AND link_id IN (
        SELECT DISTINCT link_id FROM {link_click} WHERE startswith(lower(link_alias), {content})
    )
),
earliest AS (
    SELECT campaign, uid, min(struct(click_date, issue_id)) AS click
    FROM claimed LEFT SEMI JOIN confirmed USING (issue_id, uid, click_date)
    GROUP BY campaign, uid
)
SELECT emails.campaign, campaign_name, issue_id, issue_name, uid,
       CAST(datediff(click.click_date, list_build_start_date) AS BIGINT) + 1 AS days_since_lb_start,
       click.click_date AS click_date
FROM earliest JOIN emails ON earliest.campaign = emails.campaign AND click.issue_id = issue_id
"""


def create_live_captures_view(tables: Tables, rules: EmailRules = EmailRules()) -> None:
    """Create or replace the view. It reads campaigns and issues directly from their source files."""
    spark = tables.spark
    dimensions = ("sales_campaign", "mail_issue")
    query = LIVE_CAPTURES_SQL.format(
        **{
            name: build_file_query(spark, tables.location(name), SCHEMAS[name])
            for name in dimensions
        },
        **{
            log: qualify_table_name(spark, delivered_view_name(log))
            for log in DELIVERED_LOGS
        },
        families=", ".join(map(sql_text, rules.families)) or "NULL",
        name_marker=sql_text(rules.name_marker),
        list_build_marker=sql_text(rules.list_build_marker.lower()),
        content=sql_text(rules.content_alias_prefix.lower()),
    )
    publish_view(spark, LIVE_CAPTURES_VIEW, query)


def compute_daily_totals(spark: SparkSession) -> DataFrame:
    """Count rows and members in the catalog views: logs by load date, captures by click date."""

    def read_view(
        relation: str, view: str, date_col: str, member_col: str
    ) -> DataFrame:
        df = spark.table(qualify_table_name(spark, view))
        return df.select(F.lit(relation), date_col, member_col).toDF(
            "relation", "day", "member"
        )

    logs = (
        read_view(log, delivered_view_name(log), "load_date", uid_col)
        for log, uid_col in DELIVERED_LOGS.items()
    )
    return (
        reduce(
            DataFrame.union,
            logs,
            read_view("captures", LIVE_CAPTURES_VIEW, "click_date", "uid"),
        )
        .groupBy("relation", "day")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("member").alias("members")
        )
    )
