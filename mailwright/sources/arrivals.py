"""Incremental log ingestion that detects new rows by source file, regardless of their dates."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailwright.sources import files
from mailwright.sources.schemas import SCHEMAS
from mailwright.sources.scratch import stage

# A file is treated as new when its size or modification time changes.
PROGRESS_SCHEMA = "path string, size bigint, modified bigint, read_before date"


def list_data_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path``, ``size`` and ``modified`` time of every data file without opening it."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    return listing.select(
        "path",
        F.col("length").alias("size"),
        F.unix_millis("modificationTime").alias("modified"),
    )


def read_files(
    spark: SparkSession, table: str, location: str, paths: Sequence[str]
) -> DataFrame:
    """Read the given files with the table's declared schema, including partition columns."""
    schema = StructType.fromDDL(SCHEMAS[table])
    reader = spark.read.schema(schema)
    if paths and not files.is_file(spark, location):
        reader = reader.option("basePath", location)
    escaped_paths = (re.sub(r"([{}\[\]*?\\])", r"\\\1", path) for path in paths)
    return reader.parquet(*escaped_paths).select(*schema.names)


@dataclass(frozen=True)
class UnreadBatch:
    """A log's unread ``rows`` and the ``progress`` checkpoint to save after processing them."""

    rows: DataFrame
    progress: DataFrame
    file_count: int

    @classmethod
    def of(
        cls, table: str, location: str, progress: DataFrame, until: date | None
    ) -> UnreadBatch:
        """Build a batch of the rows not covered by ``progress``. Fully read files are skipped.

        With ``until``, rows with a ``load_date`` on or after that date are deferred, and their
        files are marked as partially read.
        """
        spark = progress.sparkSession
        cutoff = F.lit(until or date.max)
        read_before = F.col("read_before")
        joined = list_data_files(spark, location).join(
            progress, ["path", "size", "modified"], "left"
        )
        file_progress = stage(joined)
        pending_files = file_progress.filter(
            read_before.isNull() | (read_before < cutoff)
        )
        paths_by_watermark: dict[date | None, list[str]] = {None: []}
        for since, path in pending_files.select(read_before, "path").collect():
            paths_by_watermark.setdefault(since, []).append(path)
        unread_dfs = (
            read_files(spark, table, location, paths).filter(
                _is_in_load_window(since, until)
            )
            for since, paths in paths_by_watermark.items()
        )
        return cls(
            rows=reduce(DataFrame.unionByName, unread_dfs),
            progress=file_progress.withColumn(
                "read_before", F.greatest(read_before, cutoff)
            ),
            file_count=sum(map(len, paths_by_watermark.values())),
        )


def _is_in_load_window(since: date | None, until: date | None) -> Column:
    """Match load dates in ``[since, until)``. Null dates match only on a file's first read."""
    load_date = F.col("load_date")
    before_end = F.lit(True) if until is None else load_date < until
    return (
        before_end | load_date.isNull()
        if since is None
        else before_end & (load_date >= since)
    )
