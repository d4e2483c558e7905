"""The treatment, offer and test-arm labels stored in audience rows."""


class Treatment:
    """The segment a member is assigned to."""

    TIER_1 = "tier_1"
    TIER_2 = "tier_2"
    TIER_3 = "tier_3"
    TIER_4 = "tier_4"
    TIER_4_RELABELED = "tier_4_relabeled"
    FORMER = "former"
    UNENGAGED_KEPT = "unengaged_kept"
    UNENGAGED_HELD = "unengaged_held"
    FEEDBACK_HELD = "feedback_held"
    FIRST_MAIL = "first_mail"
    SECOND_MAIL = "second_mail"
    TOP_SCORED = "top_scored"
    LOW_MAILED = "low_mailed"
    LOW_HELD = "low_held"
    UNSCORED = "unscored"


class Offer:
    """The offer presented to a member."""

    TIER_2 = "offer_2"
    TIER_3 = "offer_3"
    TIER_4 = "offer_4"
    REPORT_ONLY = "report_only"


class Arm:
    """The A/B test arm a member is assigned to."""

    TEST = "test"
    CONTROL = "control"
