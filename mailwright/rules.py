"""Immutable business rules. Override one with ``dataclasses.replace`` and pass it to a job."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from mailwright import defaults
from mailwright.labels import Arm, Offer, Treatment

# Audience columns that exclude a member when set to 1.
EXCLUSION_FLAGS = (
    "top_tier_sub",
    "is_canadian",
    "staff_email",
    "fe_former",
    "nevermail",
    "bouncer",
    "admin_blocked",
    "complainer",
    "privacy_opt_out",
    "on_special_offers",
    "snoozed",
)

# Suppression reasons already set in the input pool, in waterfall report order.
POOL_REASONS = (
    "dormant_domain",
    "forum_regular",
    "advisory_client",
    "bundle_test",
    "owns_addon",
)


@dataclass(frozen=True)
class EligibilityRules:
    """Criteria that a member must meet to receive any mail."""

    exclusion_flags: tuple[str, ...] = EXCLUSION_FLAGS
    engaged_within_months: int = 12


@dataclass(frozen=True)
class Tier:
    """An upsell tier: the treatment and offer assigned to owners of a product."""

    product_code: str
    treatment: str
    offer: str


@dataclass(frozen=True)
class ProductRules:
    """Product catalog filters and ownership criteria. ``tiers`` is ordered highest first."""

    product_type: str = "subscription"
    brand: str = "home"
    denied_codes: tuple[str, ...] = ("QA1", "QA2", "LEGACY")
    entry_bundle_codes: tuple[str, ...] = ("TIER2",)
    recent_months: int = 6
    new_member_days: int = 14
    tiers: tuple[Tier, ...] = (
        Tier("TIER4", Treatment.TIER_4, Offer.REPORT_ONLY),
        Tier("TIER3", Treatment.TIER_3, Offer.TIER_4),
        Tier("TIER2", Treatment.TIER_2, Offer.TIER_3),
        Tier("TIER1", Treatment.TIER_1, Offer.TIER_2),
    )


@dataclass(frozen=True)
class EngagementRules:
    """Lookback windows for clicks and page views, and the prefix of qualifying pages."""

    click_days: int = 90
    visit_days: int = 60
    page_prefix: str = "/premium"


@dataclass(frozen=True)
class EmailRules:
    """Naming patterns that identify campaign emails and their links."""

    name_marker: str = "BE-"
    families: tuple[str, ...] = ("Premium", "Acquisition")
    list_build_marker: str = "lb"
    content_alias_prefix: str = "link"
    negative_feedback_marker: str = "vote=down"


@dataclass(frozen=True)
class Upgrade:
    """A higher offer for members with enough credit. ``exact=False`` matches label substrings."""

    outcome: str
    treatments: tuple[str, ...]
    min_credit: Decimal
    offer: str
    exact: bool = True


@dataclass(frozen=True)
class CreditRules:
    """Thresholds for unused credit towards the target bundle. The first matching upgrade wins."""

    target_code: str = "TOP"
    suppress_from: Decimal = Decimal(2993)
    upgrades: tuple[Upgrade, ...] = (
        Upgrade("upgraded_tier_2", (Treatment.TIER_2,), Decimal(1298), Offer.TIER_4),
        Upgrade(
            "upgraded_tier_1",
            (Treatment.TIER_1, Treatment.FORMER, Treatment.UNENGAGED_KEPT),
            Decimal(355),
            Offer.TIER_3,
            exact=False,
        ),
    )


@dataclass(frozen=True)
class TieredRules:
    """The complete rule set for an upsell build."""

    eligibility: EligibilityRules = EligibilityRules()
    products: ProductRules = ProductRules()
    engagement: EngagementRules = EngagementRules()
    emails: EmailRules = EmailRules()
    credit: CreditRules = CreditRules()
    feedback_campaigns: tuple[str, ...] = (
        defaults.LAST_UPSELL,
        defaults.LAST_FLASH_SALE,
    )
    keep_unengaged_one_in: int = 10
    entry_offer: str = Offer.TIER_2
    prior_campaign: str = defaults.PREVIOUS_UPSELL
    prior_buyer_treatment: str = Treatment.TIER_4


@dataclass(frozen=True)
class TileRules:
    """Score quantile (tile) settings, and the exploration sampling rate for the lower tiles."""

    tiles: int = 10
    top_tiles: int = 4
    explore_one_in: int = 10


@dataclass(frozen=True)
class ScoredRules:
    """The complete rule set for a nurture build.

    With ``retile``, members below the top tiles are tiled again, and only the lower of those tiles
    are sampled for exploration; the members in between get no treatment and no mail.

    With ``across_campaigns``, eligibility and the single-product rule use a member's rows in all
    campaigns instead of this pool and current holdings. This can include members who have since
    opted out, so use it only to reproduce historical mailings.
    """

    eligibility: EligibilityRules = EligibilityRules()
    products: ProductRules = ProductRules()
    emails: EmailRules = EmailRules()
    tiling: TileRules = TileRules()
    series: str = defaults.NURTURE_SERIES
    retile: bool = True
    across_campaigns: bool = False


@dataclass(frozen=True)
class PromotionFilter:
    """Matches promotion names containing ``include`` (case-insensitive) but not ``exclude``."""

    include: str = "window"
    exclude: str = "ADDON"


@dataclass(frozen=True)
class Relabel:
    """A report-only override of treatments that contain a substring, for members of one level."""

    containing: str = Treatment.FORMER
    level: str = "4"
    treatment: str = Treatment.TIER_4_RELABELED


@dataclass(frozen=True)
class ListRule:
    """Maps an offer's members to platform audience ``aid``, optionally only a product's owners."""

    list_name: str
    aid: int
    offer: str
    with_access_to: str | None = None


@dataclass(frozen=True)
class KeyRule:
    """Assigns a segment key to an offer's members: all, one test arm, or alternating by uid."""

    segment_key: str
    offer: str
    arm: str | None = None
    alternating: bool = False


@dataclass(frozen=True)
class DeliveryRules:
    """The lists and segment keys that the messaging platform expects."""

    lists: tuple[ListRule, ...] = (
        ListRule("offers", 1, Offer.TIER_4),
        ListRule("offers", 2, Offer.TIER_3),
        ListRule("offers", 3, Offer.TIER_2),
        ListRule("owners", 4, Offer.REPORT_ONLY),
        ListRule("owners", 5, Offer.TIER_4, with_access_to="TIER4"),
        ListRule("owners", 5, Offer.TIER_3, with_access_to="TIER3"),
        ListRule("owners", 5, Offer.TIER_2, with_access_to="TIER2"),
    )
    keys: tuple[KeyRule, ...] = (
        KeyRule("L2", Offer.TIER_2, alternating=True),
        KeyRule("L2Test", Offer.TIER_2, Arm.TEST),
        KeyRule("L2Ctrl", Offer.TIER_2, Arm.CONTROL),
        KeyRule("L3", Offer.TIER_3),
        KeyRule("L3Test", Offer.TIER_3, Arm.TEST),
        KeyRule("L3Ctrl", Offer.TIER_3, Arm.CONTROL),
        KeyRule("L4", Offer.REPORT_ONLY),
    )
