"""Tests that file and task sizes stay bounded as data volume grows. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwright.session import with_settings
from mailwright.sources import audience_table
from mailwright.sources.audience_table import BUCKETS_SETTING, AudienceTable
from mailwright.sources.csv_files import csv_reader, export_csv
from tests.support import rows_of, table


def audiences(spark, num_rows: int, num_campaigns: int = 1) -> DataFrame:
    keys_df = spark.range(num_rows, numPartitions=20).select(
        (F.col("id") % num_campaigns).alias("sales_campaign_id"),
        F.col("id").alias("uid"),
    )
    return table("campaign_audience").unionByName(keys_df, allowMissingColumns=True)


def max_rows_per_task(target: AudienceTable) -> int:
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)-", 1).alias("task")
    return max(rows_of(target.read().select(task_id)).values())


def test_large_csv_export_is_split_into_multiple_files(spark, tmp_path):
    source_df = spark.range(250_000, numPartitions=1).withColumn(
        "note", F.lit('two\n"lines"')
    )
    export_csv(source_df, f"{tmp_path}/files")
    exported_df = csv_reader(spark, source_df.schema).csv(f"{tmp_path}/files")
    rows_per_file_df = (
        exported_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert sorted(row["count"] for row in rows_per_file_df.collect()) == [
        50_000,
        100_000,
        100_000,
    ]
    assert source_df.exceptAll(exported_df).count() == 0


@pytest.mark.parametrize("campaigns", [1, 10])
def test_oversized_buckets_are_written_by_multiple_tasks(spark, tmp_path, campaigns):
    target = AudienceTable(spark, str(tmp_path))
    pools_df = audiences(spark, 20_000, campaigns)
    with with_settings(spark, {BUCKETS_SETTING: 2}):
        target.load(audiences(spark, 400, campaigns))
    assert len(target.read().inputFiles()) == 2 * campaigns
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with with_settings(spark, small_partition_conf):
        target.load(pools_df)
    assert target.buckets.count == 2 and max_rows_per_task(target) <= 4_000
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = target.read().join(pools_df.select("uid"), "uid")
        assert rows_of(joined_df, *pools_df.columns) == rows_of(pools_df)


@pytest.mark.parametrize("first_write", ["load", "update"])
def test_bucket_count_scales_with_largest_campaign(
    spark, tmp_path, monkeypatch, first_write
):
    monkeypatch.setattr(audience_table, "ROWS_PER_BUCKET", 100)
    expected_buckets = spark.sparkContext.defaultParallelism + 3
    target = AudienceTable(spark, str(tmp_path))
    source_df = audiences(spark, 200 * expected_buckets, 2)
    if first_write == "load":
        target.load(source_df)
    else:
        target.update(0, lambda df: df, source_df)
    assert (
        target.buckets.count
        == len(target.read_campaign(0).inputFiles())
        == expected_buckets
    )
    assert rows_of(target.read()) == rows_of(source_df)
