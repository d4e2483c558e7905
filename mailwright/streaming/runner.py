"""Helpers for writing a stream to a table with exactly-once processing of input files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mailwright.session import with_settings
from mailwright.sources.store import Version
from mailwright.sources.warehouse import ALL, CLEARED, CatalogLog, CatalogTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COMPACTION_RATIO = 0.5


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming query.

    Without ``every``, the query processes the available files and stops. With an interval such as
    '5 minutes', it polls for new files until it is stopped.
    """

    files_per_batch: int = 1_000
    every: str | None = None


def run_stream(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, str], object],
    pace: TriggerConfig,
) -> None:
    """Pass each micro-batch and its idempotency key to ``process_batch``.

    The checkpoint is stored in ``job_dir``. On restart, Spark replays the unfinished batch with
    the same key, so a handler that passes the key as ``once`` writes the batch exactly once.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{job_dir}/progress")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch {batch_id}")
        )
        .trigger(**trigger)
    )
    # Late data is always accepted, so state is never evicted and must live on disk, not the heap.
    # A query copies the session config at startup, so the override can be reverted afterwards.
    spark = stream_df.sparkSession
    state_store_provider = spark.conf.get(_STATE_STORE_SETTING, None) or _ROCKSDB
    with with_settings(spark, {_STATE_STORE_SETTING: state_store_provider}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregate(
    aggregated_df: DataFrame,
    job_dir: str,
    key_columns: Sequence[str],
    pace: TriggerConfig,
) -> DataFrame:
    """Log the updates from a streaming aggregation and return the latest record for each key.

    Micro-batches only append. Once the updates exceed half of the base row count, the log is
    compacted to its latest records, so the amortized cost per update is independent of table size.
    """
    changelog = CatalogLog(
        aggregated_df.sparkSession, f"{job_dir}/table", aggregated_df.schema, by=None
    )

    def compact(version: Version) -> dict:
        row_count = changelog.write(
            changelog.newest_per_key(key_columns), version
        ).count()
        return {CLEARED: ALL, "stored": row_count, "changes": 0}

    # Rewrite replayed batches instead of skipping them: Spark commits state only when the rows are
    # consumed, and writing the same aggregates again is idempotent.
    def process_batch(updates_df: DataFrame, _: str) -> None:
        def append_updates(version: Version) -> dict:
            previous_counts = changelog.notes()
            row_count = changelog.write(updates_df, version).count()
            if not previous_counts:
                return {"stored": row_count, "changes": 0}
            return {
                "stored": previous_counts["stored"],
                "changes": previous_counts["changes"] + row_count,
            }

        counts = changelog.notes(changelog.commit(append_updates))
        if counts["changes"] > _COMPACTION_RATIO * counts["stored"]:
            changelog.commit(compact)

    run_stream(aggregated_df, job_dir, process_batch, pace)
    return changelog.newest_per_key(key_columns)


def merge_summaries(
    stream_df: DataFrame,
    job_dir: str,
    table: CatalogTable,
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    pace: TriggerConfig,
) -> DataFrame:
    """Summarize each micro-batch, upsert the result into ``table``, and return the table's rows.

    Use this for results that need a join. Because ``summarize`` runs as a batch query, it can
    aggregate before joining and be replanned for skew; a streaming aggregation allows neither.
    """
    run_stream(
        stream_df,
        job_dir,
        lambda batch_df, idempotency_key: table.merge(
            summarize(batch_df), combine, idempotency_key
        ),
        pace,
    )
    return table.read()
