"""Validate the raw send log before it is used in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.functions.logic import first_matching_case
from mailwright.operators.copies import number_duplicates
from mailwright.operators.joins import broadcast_dimension
from mailwright.sources.screened import ACCEPTED, ValidatedLog


def validate_activity(activity: DataFrame, issues: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each row's first validation error, or 'accepted' if none."""
    click_date = F.col("click_date")
    has_valid_flags = F.col("opened").isin(0, 1) & F.col("clicked").isin(0, 1)
    has_invalid_click_date = click_date.isNull() | (click_date < F.col("send_date"))
    validation_error = first_matching_case(
        [
            ("missing_uid", F.isnull("uid")),
            ("unknown_issue", F.isnull("known")),
            ("missing_time", F.isnull("send_date") | F.isnull("send_ts")),
            ("bad_flag", ~has_valid_flags.eqNullSafe(True)),
            ("bad_click", (F.col("clicked") == 1) & has_invalid_click_date),
            ("repeat", F.col("copy") > 1),
        ]
    )
    known_issues_df = issues.select("issue_id", F.lit(True).alias("known"))
    numbered_df = number_duplicates(
        activity.join(broadcast_dimension(known_issues_df), "issue_id", "left")
    )
    return numbered_df.select(
        *activity.columns,
        F.coalesce(validation_error, F.lit(ACCEPTED)).alias("outcome"),
    )


def store_activity(activity: DataFrame, issues: DataFrame, folder: str) -> DataFrame:
    """Atomically replace the accepted and quarantined rows, and return both as stored.

    Both are partitioned by ``send_month`` and sorted by date, so that a report's date filter can
    skip the files of other months.
    """
    validated_df = validate_activity(activity, issues).withColumns(
        {
            "is_accepted": F.col("outcome") == ACCEPTED,
            "send_month": F.trunc("send_date", "month"),
        }
    )
    log = ValidatedLog(activity.sparkSession, folder, "email_activity")
    return log.replace(
        activity, validated_df, folders=["send_month"], order=["send_date"]
    )
