"""Default job parameters: the current season's campaigns and dates."""

from datetime import date, datetime

# Jobs never read the system clock, so results are deterministic for a given as-of time and input.
AS_OF = datetime(2025, 6, 16, 12, 0)

# Upsell campaigns: the next one to build, then those already mailed, from newest to oldest.
NEXT_UPSELL = "SummitJun25"
LAST_UPSELL = "HarborMay25"
LAST_FLASH_SALE = "LagoonFlashApr25"
PREVIOUS_UPSELL = "LagoonApr25"
OLDER_UPSELL = "KestrelFeb25"
UPSELL_IID = "IX-SUMMIT"
LAST_UPSELL_IID = "IX-HARBOR"

# The monthly nurture series, which reuses one email tag and one interaction id.
NEXT_NURTURE = "NurtureJun25"
LAST_NURTURE = "NurtureMay25"
NURTURE_SERIES = "Nurture"
NURTURE_IID = "IX-NURTURE"

TREND_START = date(2025, 1, 1)
FIRST_UNMERGED_LOAD = date(2025, 5, 19)
FIRST_HELD_BACK_TRIAL = date(2025, 3, 1)
CLICK_MODEL_CUTOFF = datetime(2025, 5, 12)
PRODUCT_MODEL_CUTOFF = datetime(2025, 5, 12)
LAST_FULL_MONTH = date(2025, 5, 1)
