"""Giving members their treatment, offer and test arm.

Every function returns the whole audience. Those that draw or tile add only row-wise expressions to
it, but read a few of its columns more than once first, so give them an audience that is stored or
staged rather than one that ends in joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.audience.scores import score_sort_key
from mailwright.audience.suppressions import suppress
from mailwright.functions import bags
from mailwright.functions.logic import any_of, first_matching_case, flag
from mailwright.functions.members import (
    attribute,
    needs_treatment,
    is_mailable,
    is_ready_to_mail,
)
from mailwright.labels import Arm, Treatment
from mailwright.operators.attributes import (
    set_default_attrs,
    upsert_attrs,
    copy_to_attrs,
)
from mailwright.operators.draws import draw
from mailwright.operators.ranking import build_ntile_expressions
from mailwright.operators.updates import update_from, update_where
from mailwright.rules import CreditRules, Tier, TileRules, Upgrade

FIRST_SEND, LATER_SEND = "1st", "2+"


def with_random_sample(
    audience: DataFrame, in_pool: Column, one_in: int, seed: str
) -> DataFrame:
    """Sample the pool, adding ``drawn`` (null outside it), ``pool_size`` and ``draw_size``."""
    sample = draw(audience.filter(in_pool), one_in, seed)
    return audience.withColumns(
        {
            "drawn": F.when(in_pool, sample.chosen),
            "pool_size": F.lit(sample.pool_size).cast("bigint"),
            "draw_size": F.lit(sample.size).cast("bigint"),
        }
    )


def is_unengaged() -> Column:
    """Return a predicate matching long-standing single-product members with no clicks or visits."""
    return (
        (F.col("single_product") == 1)
        & (F.col("recent_subscriber") == 0)
        & (F.col("clicks") == 0)
        & (F.col("visits") == 0)
    )


def unengaged_holdout(audience: DataFrame, seed: str, keep_one_in: int) -> DataFrame:
    """Hold out unengaged members, keeping a random sample mailable to measure lift.

    Requires ``with_holdings`` and ``with_engagement``.
    """
    with_sample = with_random_sample(
        audience, is_mailable() & is_unengaged(), keep_one_in, f"{seed}/holdout"
    )
    with_treatment = update_where(
        with_sample, F.col("drawn"), {"treatment": Treatment.UNENGAGED_KEPT}
    )
    with_holdout = suppress(
        with_treatment, ~F.col("drawn"), "unengaged", Treatment.UNENGAGED_HELD
    )
    return _record_experiment(with_holdout, "unengaged")


def tier_waterfall(audience: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """Assign untreated members the treatment and offer for the best tier they own.

    Requires ``with_holdings`` computed with the same ``tiers``.
    """

    def get_top_tier_label(labels: list[str]) -> Column:
        return F.try_element_at(F.lit(labels).cast("array<string>"), "top_tier")

    return update_where(
        audience,
        needs_treatment() & F.col("top_tier").isNotNull(),
        {
            "treatment": get_top_tier_label([tier.treatment for tier in tiers]),
            "offer": get_top_tier_label([tier.offer for tier in tiers]),
        },
    )


def fallback_offers(audience: DataFrame, entry_offer: str) -> DataFrame:
    """Assign the entry offer to the mailable unengaged sample and all remaining untreated members.

    The untreated members are labeled as former members.
    """
    flagged = audience.withColumn("no_subs", flag(needs_treatment()))
    is_former = F.col("no_subs") == 1
    in_unengaged_sample = is_mailable() & (
        F.col("treatment") == Treatment.UNENGAGED_KEPT
    )
    with_offer = update_where(
        flagged, is_former | in_unengaged_sample, {"offer": entry_offer}
    )
    with_treatment = update_where(
        with_offer, is_former, {"treatment": Treatment.FORMER}
    )
    return upsert_attrs(with_treatment, {"no_subs": 1}, is_former)


def ab_test(audience: DataFrame, seed: str) -> DataFrame:
    """Split mailable members into two ``arm``s; control gets the extra one if the count is odd."""
    with_sample = with_random_sample(audience, is_mailable(), 2, f"{seed}/arms")
    arm = F.when(F.col("drawn"), Arm.TEST).when(~F.col("drawn"), Arm.CONTROL)
    with_arm = with_sample.withColumns(
        {"arm": arm, "attrs": bags.drop_key("attrs", "arm")}
    )
    return copy_to_attrs(with_arm, "arm")


def apply_credit_rules(audience: DataFrame, rules: CreditRules) -> DataFrame:
    """Apply the rules to mailable members' ``credit`` and record the result in ``outcome``.

    Members whose credit would cover nearly any offer are suppressed. Those whose credit covers
    their current offer are upgraded to a higher one and keep their treatment.
    """
    credit = F.col("credit")
    treatment = F.col("treatment")
    outcome = F.col("outcome")

    def qualifies_for(upgrade: Upgrade) -> Column:
        matches = treatment.eqNullSafe if upgrade.exact else treatment.contains
        return any_of(map(matches, upgrade.treatments)) & (credit >= upgrade.min_credit)

    cases = [("suppressed", credit >= rules.suppress_from)]
    cases += [(upgrade.outcome, qualifies_for(upgrade)) for upgrade in rules.upgrades]
    result = audience.withColumn("credit", F.when(is_mailable(), credit))
    result = result.withColumn("outcome", first_matching_case(cases))
    result = suppress(result, outcome == "suppressed", "high_credit")
    for upgrade in rules.upgrades:
        result = update_where(
            result, outcome == upgrade.outcome, {"offer": upgrade.offer}
        )
    upgrade_flags = {
        upgrade.outcome: F.when(outcome == upgrade.outcome, 1)
        for upgrade in rules.upgrades
    }
    return upsert_attrs(result, {"credit": credit, **upgrade_flags}, credit.isNotNull())


def early_touch_treatment(audience: DataFrame) -> DataFrame:
    """Record mailable members' send history and assign a treatment to those new to the series.

    The model has too little data on members with zero or one sends, so their treatment is set by
    send count, overwriting any existing label. Requires ``with_series_sends``.
    """
    history_cols = _send_history()
    send_count = history_cols["send_count"]
    early_treatment = F.when(send_count == 0, Treatment.FIRST_MAIL).when(
        send_count == 1, Treatment.SECOND_MAIL
    )
    with_treatment = audience.withColumns(
        {**history_cols, "treatment": F.coalesce(early_treatment, "treatment")}
    )
    return copy_to_attrs(with_treatment, *history_cols)


def fill_send_history(audience: DataFrame) -> DataFrame:
    """Backfill missing send history for mailable members. Requires ``with_series_sends``."""
    return set_default_attrs(audience, _send_history())


def with_score_tiles(
    audience: DataFrame, num_tiles: int, top_tiles: int = 0
) -> DataFrame:
    """Add ``tile`` (score ntile, 1 is best) for scored, untreated members.

    Members below the ``top_tiles`` also get ``lower_tile``, the same ntile computed over only
    those members. Requires ``with_scores``.
    """
    in_pool = needs_treatment() & (F.col("scored") == 1)
    pool = audience.filter(in_pool)
    tile, lower_tile = build_ntile_expressions(
        pool, score_sort_key(), num_tiles, (0, top_tiles)
    )
    with_tile = audience.withColumn("tile", F.when(in_pool, tile))
    return with_tile.withColumn(
        "lower_tile", F.when(F.col("tile") > top_tiles, lower_tile)
    )


def assign_top_tiles(audience: DataFrame, rules: TileRules) -> DataFrame:
    """Assign the top-scored treatment to the top tiles. Requires ``with_score_tiles``."""
    return update_where(
        audience, F.col("tile") <= rules.top_tiles, {"treatment": Treatment.TOP_SCORED}
    )


def assign_exploration_sample(
    audience: DataFrame, seed: str, rules: TileRules
) -> DataFrame:
    """Randomly sample the lower tiles for mailing, so the model keeps getting data on them.

    The remaining members in those tiles are held out. Requires ``with_score_tiles``.
    """
    in_lower_tiles = F.col("tile") > rules.top_tiles
    with_sample = with_random_sample(
        audience, in_lower_tiles, rules.explore_one_in, f"{seed}/exploration"
    )
    with_treatment = update_where(
        with_sample, F.col("drawn"), {"treatment": Treatment.LOW_MAILED}
    )
    with_holdout = suppress(
        with_treatment, ~F.col("drawn"), treatment=Treatment.LOW_HELD
    )
    return _record_experiment(with_holdout, "low")


def stamp_interaction_id(audience: DataFrame, iid: str) -> DataFrame:
    """Set the mailing's interaction id on all members who are ready to mail."""
    return update_where(audience, is_ready_to_mail(), {"iid": iid})


def carry_over_assignments(
    audience: DataFrame, prior_audiences: DataFrame
) -> DataFrame:
    """Give untreated members the treatment, offer and arm that their latest campaign mailed them.

    ``earlier`` holds other campaigns' audience rows, each with its campaign's ``start_date``. Only
    a member's latest row counts: whoever was held out or suppressed there stays untreated, and
    gets no older assignment back. An arm that a member already has here is kept.
    """
    history = prior_audiences.withColumns(
        {"arm": attribute("arm"), "was_mailed": is_ready_to_mail()}
    ).select(
        "uid",
        "start_date",
        "sales_campaign_id",
        "was_mailed",
        "treatment",
        "offer",
        "arm",
    )
    return update_from(
        audience,
        history,
        ["uid"],
        {
            "treatment": F.col("source.treatment"),
            "offer": F.col("source.offer"),
            "attrs": bags.with_defaults("attrs", {"arm": F.col("source.arm")}),
        },
        condition=needs_treatment() & F.col("source.was_mailed"),
        prefer=F.struct("start_date", "sales_campaign_id"),
    )


def reset_treatment(
    audience: DataFrame, label: str | None = None, condition: Column | None = None
) -> DataFrame:
    """Clear all treatments and assign ``label`` to members matching ``condition``."""
    is_selected = F.lit(True) if condition is None else condition
    return audience.withColumn(
        "treatment", F.when(is_selected, F.lit(label).cast("string"))
    )


def _send_history() -> dict[str, Column]:
    send_count = F.when(is_mailable(), F.col("series_sends"))
    bucket = F.when(send_count == 0, FIRST_SEND).when(send_count > 0, LATER_SEND)
    return {"send_count": send_count, "send_bucket": bucket}


def _record_experiment(audience: DataFrame, name: str) -> DataFrame:
    """Record the experiment name in ``attrs`` for all members of the latest sampling pool.

    Treatment alone cannot identify participants, as it may be left over from the input pool.
    """
    return upsert_attrs(audience, {"experiment": name}, F.col("drawn").isNotNull())
