"""Identify campaign emails by their issue name, ``BE-<date>-<kind>-<campaign tag>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailwright.functions.text import contains_ignore_case, piece
from mailwright.rules import EmailRules


def campaign_tag() -> Column:
    """Extract the campaign tag from the issue name, or an empty string if there is none."""
    return piece("issue_name", "-", 4)


def is_campaign_email(rules: EmailRules) -> Column:
    """Match sent marketing emails. Drafts have no subject and are excluded."""
    return (
        F.col("subject").isNotNull()
        & F.col("mailing_family").isin(list(rules.families))
        & F.col("issue_name").contains(rules.name_marker)
    )


def is_list_build_email(rules: EmailRules) -> Column:
    """Match a campaign's list-building emails, which ask for a click before the sale starts."""
    return is_campaign_email(rules) & is_series_email(rules.list_build_marker, rules)


def is_series_email(series: str, rules: EmailRules) -> Column:
    """Match issues whose name starts with the campaign email marker and contains ``series``."""
    issue_name = F.col("issue_name")
    return issue_name.startswith(rules.name_marker) & contains_ignore_case(
        issue_name, series
    )
