"""The persisted sync log, which merges each extract with the batches appended by jobs.

The messaging platform consumes a batch, which then appears in a later extract with ``date_processed``
set. Log rows have no unique key and may be legitimate duplicates, so the two sources are reconciled
as multisets: each matching extract row replaces one stored occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.operators.joins import broadcast_if_small
from mailwright.sources.schemas import SCHEMAS
from mailwright.sources.scratch import stage
from mailwright.sources.store import Version
from mailwright.sources.warehouse import CLEARED, CatalogLog

SYNC_LOG_VIEW = "stored_sync_log"

_BATCH_KEY = ("id", "iid", "date_created")
_CHANGE_KEY = (*_BATCH_KEY, "account_id", "add_or_remove")


def find_missing_rows(
    extract_df: DataFrame, appended_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the rows of ``appended_df`` that are missing from the extract, preserving duplicates.

    A batch that is entirely missing keeps its processing timestamps from ``stored_df``. Only the
    rows of appended batches are shuffled, never the rest of either log.
    """
    matched_df = stage(_filter_by_batch(extract_df, appended_df, "left_semi"))
    unmatched_df = _filter_by_batch(appended_df, matched_df, "left_anti")
    already_processed_df = _filter_by_batch(
        stored_df.dropna(subset="date_processed"), unmatched_df, "left_semi"
    )
    reconciled_df = matched_df.unionByName(already_processed_df)
    pending_df = appended_df.select(*_CHANGE_KEY).exceptAll(
        reconciled_df.select(*_CHANGE_KEY)
    )
    return already_processed_df.unionByName(pending_df, allowMissingColumns=True)


class SyncLog(CatalogLog):
    """The log stored at ``<folder>/sync_log`` and published as the view ``stored_sync_log``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, f"{folder}/sync_log", SCHEMAS["sync_log"], by=None)

    def laid_over(self, extract_df: DataFrame) -> DataFrame:
        """Return the union of the extract and any appended rows missing from it."""
        if not (batches := self._batches()):
            return extract_df
        return extract_df.unionByName(
            find_missing_rows(extract_df, self.rows_of(*batches), self.read())
        )

    def take_in(self, extract_df: DataFrame) -> None:
        """Update the stored log from an extract and publish it. This operation is idempotent."""
        self.replace(self.laid_over(extract_df))
        self.publish(SYNC_LOG_VIEW)

    def superseded(self) -> list[str]:
        """Return the paths of earlier extracts. Appended batches are retained for reconciliation."""
        retained_paths = {
            path for batch in self._batches() for path in self.written(batch).values()
        }
        return [path for path in super().superseded() if path not in retained_paths]

    def _batches(self) -> list[Version]:
        return [
            version
            for version in self.committed()
            if CLEARED not in self.notes(version)
        ]


def _filter_by_batch(df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join ``df`` to ``other_df`` on the batch key, using null-safe equality."""
    batch_key = F.struct(*_BATCH_KEY)
    batches_df = broadcast_if_small(
        other_df.select(batch_key.alias("other_batch")).distinct()
    )
    return df.join(batches_df, batch_key == F.col("other_batch"), how)
