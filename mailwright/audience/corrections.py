"""Apply and persist a correction rule on an existing audience without rebuilding it."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.functions.dates import timestamp_lit
from mailwright.functions.members import is_mailable
from mailwright.operators.updates import update_where
from mailwright.sources.audience_table import AudienceTable
from mailwright.sources.tables import Tables

logger = logging.getLogger(__name__)

CorrectionRule = Callable[[DataFrame], DataFrame]


def apply_correction(
    tables: Tables,
    campaign: str,
    rule_name: str,
    rule: CorrectionRule,
    folder: str | None,
    as_of: datetime | None = None,
    keep_iid: bool = False,
) -> DataFrame:
    """Apply a rule to a campaign's audience, persisting the result only if ``folder`` is set.

    When persisting, the rule is applied on top of earlier corrections. Newly suppressed members are
    recorded with the rule name and as-of time, and their interaction id is cleared unless
    ``keep_iid`` is set. The operation is idempotent.
    """
    campaign_id = tables.campaign(campaign).sales_campaign_id
    if folder is None or campaign_id is None:
        return rule(tables.audience(campaign))

    def apply_rule(audience: DataFrame) -> DataFrame:
        newly_suppressed = F.col("was_mailable") & ~is_mailable()
        stopped_at = (
            F.lit(None).cast("timestamp_ntz") if as_of is None else timestamp_lit(as_of)
        )
        updated = rule(audience.withColumn("was_mailable", is_mailable()))
        annotated = updated.withColumns(
            {
                "stopped_by": F.when(newly_suppressed, rule_name),
                "stopped_at": stopped_at,
            }
        )
        return (
            annotated
            if keep_iid
            else update_where(annotated, newly_suppressed, {"iid": None})
        )

    table = AudienceTable(tables.spark, folder)
    corrected = table.update(campaign_id, apply_rule, tables.audiences)
    suppressed = table.stopped_members(campaign_id).filter(
        F.col("stopped_by") == rule_name
    )
    logger.info(
        "%s has stopped %s members of %s", rule_name, suppressed.count(), campaign
    )
    return corrected
