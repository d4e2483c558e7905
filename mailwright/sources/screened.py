"""Store a validated log, split into accepted rows for downstream jobs and quarantined rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.sources import files
from mailwright.sources.store import Version, Versions

logger = logging.getLogger(__name__)

VALIDATED_TABLES = ("email_activity", "link_click")
ACCEPTED, QUARANTINED = "accepted", "quarantined"


class ValidatedLog(Versions):
    """A versioned log at ``<folder>/<table>``, split into ``status=accepted`` and ``status=quarantined``."""

    def __init__(self, spark: SparkSession, folder: str, table: str) -> None:
        super().__init__(spark, f"{folder}/{table}")

    def replace(
        self,
        raw_df: DataFrame,
        validated_df: DataFrame,
        folders: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Atomically replace both status partitions with ``validated_df`` and return the stored rows.

        ``is_accepted`` is converted to the ``status`` partition column. Within each status, rows are
        partitioned by ``folders`` and sorted by ``order``. ``raw_df`` identifies the source files.
        """
        status = F.when(F.col("is_accepted"), ACCEPTED).otherwise(QUARANTINED)
        output_df = validated_df.withColumn("status", status).drop("is_accepted")

        def write(version: Version) -> dict:
            sorted_df = output_df.sortWithinPartitions("status", *folders, *order)
            sorted_df.write.partitionBy("status", *folders).parquet(version.path)
            for status in {ACCEPTED, QUARANTINED} - set(
                self.partition_values(version, "status")
            ):
                files.create(self.spark, f"{version.path}/status={status}/_EMPTY")
            return {"origin": files.signature(self.spark, raw_df.inputFiles())}

        return self.spark.read.schema(output_df.schema).parquet(self.commit(write).path)

    def accepted_folder(self, raw_df: DataFrame) -> str | None:
        """Return the accepted partition's path if it was built from ``raw_df``'s files, else None."""
        version = self.latest()
        if version is None:
            return None
        if self.notes(version)["origin"] != files.signature(
            self.spark, raw_df.inputFiles()
        ):
            logger.warning(
                "the log has changed since %s was made of it; it is read raw", self.root
            )
            return None
        return f"{version.path}/status={ACCEPTED}"
