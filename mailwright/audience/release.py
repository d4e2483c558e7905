"""Validation checks to run on an audience before its mailing is sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions import bags
from mailwright.functions.logic import all_matching_cases, any_of
from mailwright.functions.members import needs_treatment, is_mailable, is_ready_to_mail
from mailwright.operators.updates import attach
from mailwright.rules import EligibilityRules
from mailwright.sources.store import save


def _failure_conditions(rules: EligibilityRules) -> dict[str, Column]:
    is_excluded = any_of(F.col(name) == 1 for name in rules.exclusion_flags)
    return {
        "untreated": needs_treatment(),
        "missing_iid": is_ready_to_mail() & F.col("iid").isNull(),
        "excluded": is_mailable() & is_excluded,
        "suppressed": is_mailable() & (bags.key_count("suppressions") > 0),
        "no_account": is_mailable() & F.col("reachable").isNull(),
        "stray_iid": F.col("iid").isNotNull() & ~is_ready_to_mail().eqNullSafe(True),
    }


def release_failures(
    audiences: DataFrame,
    accounts: DataFrame,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Return one row per audience row and failed check, with the columns the checks use."""
    output_cols = [
        "sales_campaign_id",
        "uid",
        "can_mail",
        "treatment",
        "offer",
        "iid",
        "suppressions",
    ]
    reachable_accounts = accounts.filter(F.col("account_guid").isNotNull()).select(
        "uid", F.lit(True).alias("reachable")
    )
    failed_check = F.explode(
        all_matching_cases(_failure_conditions(rules).items())
    ).alias("check_name")
    return attach(audiences, reachable_accounts).select(
        failed_check, *output_cols, *rules.exclusion_flags
    )


def release_check_counts(
    audiences: DataFrame,
    failures: DataFrame,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Count ``release_failures`` per campaign and check, including checks that passed."""
    key_cols = ["sales_campaign_id", "check_name"]
    checks = (
        audiences.groupBy("sales_campaign_id")
        .agg(F.count("*").alias("audience_rows"))
        .withColumn("check_name", F.explode(F.lit(list(_failure_conditions(rules)))))
    )
    violations = failures.groupBy(*key_cols).agg(F.count("*").alias("violations"))
    return attach(checks, violations, zero=["violations"], on=key_cols).select(
        *key_cols,
        "violations",
        "audience_rows",
        (F.col("violations") == 0).alias("passed"),
    )


def store_release_checks(
    audiences: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    rules: EligibilityRules = EligibilityRules(),
    idempotency_key: str | None = None,
) -> DataFrame:
    """Save the failing rows and the counts derived from them, then return the counts."""
    failures = save(
        release_failures(audiences, accounts, rules),
        f"{output_dir}/check_failures",
        idempotency_key,
    )
    return save(
        release_check_counts(audiences, failures, rules),
        f"{output_dir}/check_counts",
        idempotency_key,
    )
