"""Suppress members from a mailing and record the reasons.

Each rule returns the full audience. Consent and ownership reasons are recorded for all matching
members. Other reasons are recorded only for members who were still mailable, so that they reflect
the rule's incremental effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions import bags
from mailwright.functions.emails import campaign_tag
from mailwright.functions.logic import any_of
from mailwright.functions.members import needs_treatment, has_access, is_mailable
from mailwright.functions.text import piece
from mailwright.labels import Treatment
from mailwright.operators.joins import broadcast_dimension, skew_join
from mailwright.operators.updates import mark, update_where
from mailwright.rules import EmailRules


def suppress(
    audience: DataFrame,
    condition: Column,
    reason: str | None = None,
    treatment: str | None = None,
) -> DataFrame:
    """Mark matching members as unmailable, optionally with a reason and a holdout treatment."""
    updates = {"can_mail": F.lit(0)}
    if reason is not None:
        updates["suppressions"] = bags.upsert("suppressions", {reason: F.lit(1)})
    if treatment is not None:
        updates["treatment"] = F.lit(treatment)
    return update_where(audience, condition, updates)


def negative_feedback_clicks(
    clicks: DataFrame, rules: EmailRules = EmailRules()
) -> DataFrame:
    """Return thumbs-down link clicks, with the columns ``negative_feedback_by_member`` requires."""
    negative_clicks = clicks.filter(
        F.col("url").contains(rules.negative_feedback_marker)
    )
    return negative_clicks.select("issue_id", "customer_id", "click_ts")


def negative_feedback_by_customer(
    feedback: DataFrame,
    issues: DataFrame,
    campaigns: DataFrame,
    rules: EmailRules = EmailRules(),
) -> DataFrame:
    """Return the first and last ``negative_feedback_clicks`` times per campaign and customer id.

    A derived campaign such as 'Lagoon_Flash' inherits the email feedback of its parent 'Lagoon'.
    """
    is_sent = F.col("subject").isNotNull() & F.col("issue_name").startswith(
        rules.name_marker
    )
    issue_tags = issues.filter(is_sent).select("issue_id", campaign_tag().alias("tag"))
    campaign_tags = campaigns.select(
        "campaign", piece("email_name", "_", 1).alias("tag")
    )
    return (
        feedback.join(broadcast_dimension(issue_tags), "issue_id")
        .join(broadcast_dimension(campaign_tags), "tag")
        .groupBy("campaign", "customer_id")
        .agg(
            F.min("click_ts").alias("first_click_ts"),
            F.max("click_ts").alias("last_click_ts"),
        )
    )


def negative_feedback_by_member(
    feedback: DataFrame,
    issues: DataFrame,
    campaigns: DataFrame,
    accounts: DataFrame,
    rules: EmailRules = EmailRules(),
) -> DataFrame:
    """Join ``negative_feedback_by_customer`` to every account with the same customer id."""
    customer_feedback = negative_feedback_by_customer(
        feedback, issues, campaigns, rules
    )
    members = skew_join(
        accounts.select("customer_id", "uid"), customer_feedback, ["customer_id"]
    )
    return members.select("campaign", "uid", "first_click_ts", "last_click_ts")


def with_objection(audience: DataFrame, objecting: DataFrame) -> DataFrame:
    """Add an ``objected`` flag for members in the given ``negative_feedback_by_member`` result."""
    return mark(audience, objecting, "objected")


def suppress_negative_feedback(audience: DataFrame) -> DataFrame:
    """Hold out members with negative feedback on a recent campaign. Requires ``with_objection``."""
    should_suppress = is_mailable() & (F.col("objected") == 1)
    return suppress(
        audience, should_suppress, "negative_feedback", Treatment.FEEDBACK_HELD
    )


def suppress_new_members(audience: DataFrame) -> DataFrame:
    """Suppress newly subscribed single-product members. Requires ``with_holdings``."""
    is_new = (F.col("single_product") == 1) & (F.col("new_subscriber") == 1)
    return suppress(audience, is_mailable() & is_new, "new_member")


def suppress_not_single_product(
    audience: DataFrame, judged_by: Column | None = None
) -> DataFrame:
    """Restrict a mailing to single-product members, using the ``with_holdings`` flag by default."""
    not_single = (
        F.coalesce("single_product", F.lit(0)) == 0 if judged_by is None else judged_by
    )
    return suppress(audience, not_single, "not_single")


def with_prior_purchase(
    audience: DataFrame, orders: DataFrame, campaign: str
) -> DataFrame:
    """Add a ``bought_before`` flag for any purchase in the campaign, even if later refunded."""
    sales = orders.filter((F.col("campaign") == campaign) & (F.col("orders") > 0))
    return mark(audience, sales, "bought_before")


def suppress_prior_buyers(audience: DataFrame, treatment: str) -> DataFrame:
    """Suppress prior buyers in the given treatment. Requires ``with_prior_purchase``."""
    is_prior_buyer = (F.col("treatment") == treatment) & (F.col("bought_before") == 1)
    return suppress(audience, is_mailable() & is_prior_buyer, "prior_buyer")


def has_opted_out(iid: str) -> Column:
    """Return a predicate matching accounts that opted out of the given interaction id."""
    return F.array_contains("opt_out_iids", iid)


def with_opt_outs(
    audience: DataFrame,
    accounts: DataFrame,
    iid: str,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Add ``opted_out`` from the union of account opt-out lists and any logged ``requests``."""
    members = accounts.filter(has_opted_out(iid)).select("uid")
    if requests is not None:
        members = members.union(requests.filter(F.col("iid") == iid).select("uid"))
    return mark(audience, members, "opted_out")


def suppress_opt_outs(audience: DataFrame) -> DataFrame:
    """Suppress the members who opted out of the mailing. Requires ``with_opt_outs``."""
    return suppress(audience, F.col("opted_out") == 1, "opt_out").drop("opted_out")


def has_crm_opt_out(contact: Column) -> Column:
    """Check for a CRM opt-out. These fields are only set on opt-out, so any non-null counts."""
    return contact["crm_nevermail"].isNotNull() | contact["crm_opt_out"].isNotNull()


def suppress_crm_opt_outs(audience: DataFrame, accounts: DataFrame) -> DataFrame:
    """Suppress members with an email address that has a CRM opt-out on any account."""
    contact = F.col("contact")
    addresses = (
        accounts.select("uid", F.explode("emails").alias("contact"))
        .select(
            "uid",
            contact["email"].alias("email"),
            has_crm_opt_out(contact).alias("refuses"),
        )
        .filter(F.col("email").isNotNull())
    )
    opted_out_emails = addresses.filter("refuses").select("email").distinct()
    flagged = mark(
        audience,
        skew_join(addresses, opted_out_emails, ["email"], "left_semi"),
        "opted_out",
    )
    return suppress(flagged, F.col("opted_out") == 1, "crm_opt_out").drop("opted_out")


def suppress_product_access(
    audience: DataFrame, product_codes: Sequence[str]
) -> DataFrame:
    """Suppress members who already have access to any of the promoted products."""
    return suppress(audience, any_of(map(has_access, product_codes)), "owns_product")


def suppress_unscored(
    audience: DataFrame, treatment: str = Treatment.UNSCORED
) -> DataFrame:
    """Hold out and label mailable members with no offer and no existing suppression reason."""
    is_unassigned = F.col("offer").isNull() & (bags.key_count("suppressions") == 0)
    return suppress(audience, is_mailable() & is_unassigned, "unscored", treatment)


def suppress_by_treatment(
    audience: DataFrame, treatment: str, reason: str | None = None
) -> DataFrame:
    """Suppress a holdout treatment. If ``reason`` is given, only mailable rows are updated."""
    is_holdout = F.col("treatment") == treatment
    return suppress(
        audience, is_holdout if reason is None else is_holdout & is_mailable(), reason
    )


def suppress_untreated(audience: DataFrame) -> DataFrame:
    """Suppress mailable members with no assigned treatment."""
    return suppress(audience, needs_treatment())
