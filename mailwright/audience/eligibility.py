"""Eligibility rules that determine which pool members can be mailed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions import bags
from mailwright.functions.dates import date_lit
from mailwright.functions.logic import all_of, flag
from mailwright.functions.members import attribute
from mailwright.operators.updates import attach, update_where
from mailwright.rules import EligibilityRules


def engaged_recently(as_of: datetime, rules: EligibilityRules) -> Column:
    return F.col("last_engaged_ts") >= F.add_months(
        date_lit(as_of), -rules.engaged_within_months
    )


def is_eligible(as_of: datetime, rules: EligibilityRules) -> Column:
    """Check for recent engagement and no exclusions or suppressions. Unknown values never pass."""
    not_excluded = all_of(F.col(name) == 0 for name in rules.exclusion_flags)
    return (
        not_excluded
        & engaged_recently(as_of, rules)
        & (bags.key_count("suppressions") == 0)
    )


def flag_mailable(
    audience: DataFrame, as_of: datetime, rules: EligibilityRules = EligibilityRules()
) -> DataFrame:
    """Add ``eligible`` and set ``can_mail`` for eligible members. Never clears ``can_mail``."""
    flagged = audience.withColumn("eligible", flag(is_eligible(as_of, rules)))
    return update_where(flagged, F.col("eligible") == 1, {"can_mail": 1})


def flag_mailable_across_campaigns(
    audience: DataFrame,
    history: DataFrame,
    as_of: datetime,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Evaluate eligibility across all campaigns in ``history``, including the current one.

    Any eligible row makes a member mailable, but any row marking them as not single-product
    excludes them. A stale eligible row can therefore make a member mailable even though they have
    since been excluded; ``leaked`` flags those members.
    """
    history_flags = history.groupBy("uid").agg(
        F.max(flag(is_eligible(as_of, rules))).alias("eligible_anywhere"),
        F.max(flag(attribute("single_product") == "0")).alias("not_single_anywhere"),
    )
    flagged = attach(
        audience.withColumn("eligible_here", flag(is_eligible(as_of, rules))),
        history_flags,
        zero=["eligible_anywhere", "not_single_anywhere"],
    )
    is_excluded = F.col("not_single_anywhere") == 1
    is_included = (F.col("eligible_anywhere") == 1) & ~is_excluded
    return flagged.withColumns(
        {
            "can_mail": F.when(is_excluded, 0)
            .when(is_included, 1)
            .otherwise(F.col("can_mail")),
            "leaked": flag(is_included & (F.col("eligible_here") == 0)),
        }
    )
