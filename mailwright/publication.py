"""Publish an output folder's datasets to the catalog so other sessions can query them by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from mailwright.reports.capture_table import CAPTURES_TABLE, get_capture_table
from mailwright.sources import files
from mailwright.sources.audience_table import AUDIENCE_VIEW, AudienceTable
from mailwright.sources.deliveries import (
    DELIVERED_LOGS,
    DeliveredLog,
    delivered_view_name,
)
from mailwright.sources.store import Versions
from mailwright.sources.sync_log import SYNC_LOG_VIEW, SyncLog
from mailwright.sources.warehouse import build_file_query, publish_view

DASHBOARDS = "dashboards"


def publish_dashboards(spark: SparkSession, folder: str) -> list[str]:
    """Publish the latest dashboard tables and their underlying captures, and return the names."""
    version = Versions(spark, f"{folder}/{DASHBOARDS}").latest()
    if version is None:
        return []
    paths = files.glob(spark, f"{version.path}/[a-z]*")
    report_paths = {path.rpartition("/")[2]: path for path in paths}
    for name, path in report_paths.items():
        publish_view(spark, name, build_file_query(spark, path))
    get_capture_table(spark, f"{folder}/{CAPTURES_TABLE}").publish(
        "first_click_captures"
    )
    return ["first_click_captures", *report_paths]


def publish_folder(spark: SparkSession, folder: str) -> list[str]:
    """Publish all datasets stored in an output folder, and return their names.

    Jobs publish their own output, so use this for a new application without a metastore, or for
    another database. No rows are read or written. The live capture view also depends on campaigns
    and issues; recreate it with ``create_live_captures_view``.
    """
    tables = {
        AUDIENCE_VIEW: AudienceTable(spark, folder),
        SYNC_LOG_VIEW: SyncLog(spark, folder),
        CAPTURES_TABLE: get_capture_table(spark, f"{folder}/{CAPTURES_TABLE}"),
        **{
            delivered_view_name(log): DeliveredLog(spark, folder, log)
            for log in DELIVERED_LOGS
        },
    }
    existing_names = [name for name, table in tables.items() if table.latest()]
    for name in existing_names:
        tables[name].publish(name)
    return [*existing_names, *publish_dashboards(spark, folder)]
