"""Incremental, idempotent ingestion of delivered log files into named tables.

A delivery has the same layout as a data folder, with each log's files in ``<table>.parquet``. Files
are deduplicated by file name and partition directories, so the sender must give new files new names.
File names are committed atomically with the rows; ingestion does not depend on any date column.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.session import side_by_side
from mailwright.sources import files
from mailwright.sources.arrivals import list_data_files, read_files
from mailwright.sources.schemas import SCHEMAS
from mailwright.sources.scratch import stage
from mailwright.sources.store import Version
from mailwright.sources.warehouse import CatalogLog

logger = logging.getLogger(__name__)

# Logs that are delivered as files, mapped to their member ID column.
DELIVERED_LOGS = {
    "email_activity": "uid",
    "link_click": "user_id",
    "opt_out_event": "uid",
}


def delivered_view_name(table: str) -> str:
    return f"delivered_{table}"


class DeliveredLog(CatalogLog):
    """A log stored at ``<folder>/delivered/<table>``, with one partition per load."""

    def __init__(self, spark: SparkSession, folder: str, table: str) -> None:
        super().__init__(spark, f"{folder}/delivered/{table}", SCHEMAS[table], by=None)
        self.table = table

    def loaded_files(self) -> DataFrame:
        """Return the ``name``, ``size`` and ``path`` of every file that has been loaded."""
        manifest_paths = (f"{version.path}/_files/list" for version in self.committed())
        return self.spark.read.schema("name string, size bigint, path string").parquet(
            *manifest_paths
        )

    def load(self, delivery_path: str) -> None:
        """Append any new files for this log from the delivery, then publish the table."""
        for location in files.glob(self.spark, f"{delivery_path}/{self.table}.parquet"):
            self._load_new_files(location)
        self.publish(delivered_view_name(self.table))

    def _load_new_files(self, location: str) -> None:
        loaded_df = self.loaded_files().select(
            "name", F.col("size").alias("loaded_size")
        )
        incoming_df = stage(
            list_data_files(self.spark, location)
            .groupBy(_relative_file_name(location).alias("name"))
            .agg(F.min_by("size", "path").alias("size"), F.min("path").alias("path"))
            .join(loaded_df, "name", "left")
        )
        new_paths = []
        for file in incoming_df.filter(
            ~F.col("size").eqNullSafe(F.col("loaded_size"))
        ).collect():
            if file.loaded_size is None:
                new_paths.append(file.path)
            else:
                logger.warning(
                    "%s is skipped: another file of that name was loaded", file.path
                )
        logger.info("loading %s new files of %s", len(new_paths), location)

        def write(version: Version) -> None:
            self.write(read_files(self.spark, self.table, location, new_paths), version)
            manifest_df = incoming_df.filter(F.isnull("loaded_size")).drop(
                "loaded_size"
            )
            manifest_df.write.parquet(f"{version.path}/_files/list")

        if new_paths:
            self.commit(write)


def load_delivery(spark: SparkSession, delivery_path: str, folder: str) -> None:
    """Load new files from a delivery folder into the output folder's tables."""
    with side_by_side(spark) as submit:
        for table in DELIVERED_LOGS:
            submit(DeliveredLog(spark, folder, table).load, delivery_path)


def _relative_file_name(location: str) -> Column:
    parts = F.split(F.substr("path", F.lit(len(location) + 1)), "/")
    name_parts = F.filter(
        parts, lambda part, i: part.contains("=") | (i == F.size(parts) - 1)
    )
    return F.array_join(name_parts, "/")
