"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailwright.sources.scans import prune_partitions

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    checkpoint_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            checkpoint_dir is None
            or urlparse(configured_dir).path.strip("./") not in checkpoint_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailwright-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder`` if given, otherwise a new path under the shared folder."""
    return folder or f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new path under ``scratch-<application id>``, safe to delete once the application ends."""
    return f"{get_shared_folder(spark)}/scratch-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Use for narrow DataFrames that are read in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Use for wide DataFrames that are only partly read downstream.

    Also use this in loops. A checkpoint retains its plan's size estimate, which every join
    multiplies, until arithmetic on the growing estimate takes longer than processing the data.
    """
    path = new_scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_for_lookups(
    df: DataFrame, partition_expr: Column
) -> Callable[[DataFrame], DataFrame]:
    """Stage ``df`` in partitions and return a function that reads only those matching given keys."""
    path = new_scratch_folder(df.sparkSession)
    partition_column = partition_expr.alias("part")
    keyed_df = df.select("*", partition_column)
    keyed_df.hint("rebalance", "part").write.partitionBy("part").parquet(path)
    staged_df = df.sparkSession.read.schema(keyed_df.schema).parquet(path)
    return lambda keys_df: prune_partitions(staged_df, keys_df, partition_column).drop(
        "part"
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which has known size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
