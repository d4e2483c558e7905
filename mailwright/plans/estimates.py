"""Approximate aggregation jobs: single-pass, with minimal shuffle and a small, bounded error."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mailwright.audience.credit import bundle_credit
from mailwright.audience.scores import score_entries
from mailwright.defaults import AS_OF, LAST_UPSELL
from mailwright.functions.members import is_mailable
from mailwright.reports import estimates
from mailwright.rules import CreditRules
from mailwright.sources.scratch import resolve_output_folder
from mailwright.sources.store import save
from mailwright.sources.tables import DataDir, Tables


def approx_mail_reach(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate recipients and clickers per mailing family, by month and over all months.

    The monthly sketches are stored as ``monthly_reach`` and can be merged for any range of months.
    """
    tables = Tables(spark, data_dir)
    sketches_df = estimates.build_monthly_reach_sketches(tables.activity, tables.issues)
    stored_sketches_df = save(
        sketches_df, f"{resolve_output_folder(spark, output_dir)}/monthly_reach"
    )
    return estimates.estimate_reach_by_month(stored_sketches_df)


def approx_audience_overlap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the number of mailable members shared by each pair of campaigns."""
    return estimates.estimate_audience_overlap(
        Tables(spark, data_dir).audiences.filter(is_mailable())
    )


def approx_score_cutoffs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the decile cutoffs of every click-model run, to size mailings and monitor drift."""
    scores_df = score_entries(Tables(spark, data_dir).accounts)
    cutoffs_df = estimates.estimate_quantiles(
        scores_df, "run_ts", "score", range(1, 10), out_of=10
    )
    return cutoffs_df.toDF("run_ts", "decile", "entries", "cutoff")


def approx_credit_quantiles(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    campaign: str = LAST_UPSELL,
    as_of: datetime = AS_OF,
    target_code: str = CreditRules.target_code,
    percentiles: tuple[int, ...] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of unused credit per treatment, to help choose credit thresholds."""
    tables = Tables(spark, data_dir)
    credit_df = bundle_credit(
        tables.ledger, tables.subscriptions, tables.products, as_of, target_code
    )
    members_df = (
        tables.audience(campaign)
        .filter(is_mailable())
        .join(credit_df.dropna(subset="credit"), "uid")
    )
    quantiles_df = estimates.estimate_quantiles(
        members_df, "treatment", "credit", percentiles, out_of=100
    )
    return quantiles_df.toDF("treatment", "percentile", "members", "credit")
