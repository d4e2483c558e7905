"""Read a timestamp column's range from Parquet footer statistics, without scanning any rows.

Spark supports min/max aggregate pushdown for integers but not for timestamps, so the column is read
as its physical type, epoch microseconds. Spark then resolves the statistics by position, not by
name, so the schema must be flat and all files must have the same column order.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from mailwright.functions.dates import EPOCH, from_epoch_micros

logger = logging.getLogger(__name__)

_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
# Sanity bounds: other time units or columns, read as microseconds, fall far outside these years.
_EARLIEST, _LATEST = (
    (datetime(y, 1, 1) - EPOCH) // timedelta.resolution for y in (1980, 2200)
)


def read_footer_time_range(
    spark: SparkSession, location: str, column: str
) -> DataFrame | None:
    """Return one row with ``dated_rows``, ``oldest`` and ``newest`` from the footer statistics.

    Returns None if a file lacks statistics or has no non-null timestamps, or if timestamps are not
    stored in microseconds. The query runs once eagerly so that the caller can fall back to a scan.
    """
    reader = _create_pushdown_session(spark).read
    try:
        schema = reader.parquet(location).schema
        is_flat = all(isinstance(field.dataType, AtomicType) for field in schema)
        if not is_flat or StructField(column, TimestampNTZType()) not in schema.fields:
            return None
        physical_fields = [
            StructField(column, LongType()) if f.name == column else f for f in schema
        ]
        df = reader.schema(StructType(physical_fields)).parquet(location)
        stats_df = df.agg(F.count(column), F.min(column), F.max(column)).toDF(
            "rows", "min", "max"
        )
        count, min_micros, max_micros = stats_df.first()
    except (PySparkException, Py4JJavaError):
        logger.info(
            "the footers of %s have no usable statistics on %s", location, column
        )
        return None
    if count and not _EARLIEST <= min_micros <= max_micros < _LATEST:
        return None
    return stats_df.select(
        F.coalesce("rows", F.lit(0)).alias("dated_rows"),
        from_epoch_micros("min").alias("oldest"),
        from_epoch_micros("max").alias("newest"),
    )


def _create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with aggregate pushdown enabled.

    A scan uses the config of the session that created it, so the caller's session needs no changes.
    """
    session = spark.newSession()
    fs_settings = {
        key: value for key, value in spark.conf.getAll.items() if key.startswith("fs.")
    }
    for key, value in (fs_settings | _PUSHDOWN_SETTINGS).items():
        session.conf.set(key, value)
    return session
