from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from mailwright import build_session
from mailwright.operators import joins
from tests.odd_tables import write_edge_case_tables
from tests.support import read_rows, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "mailwright tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tiny_dir, tmp_path_factory) -> str:
    """Create a data directory in which only the campaign table has rows."""
    campaigns = read_rows(tiny_dir, "sales_campaign")
    return write_tables(tmp_path_factory.mktemp("empty"), sales_campaign=campaigns)


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Force large-scale code paths on small data: no broadcasts or coalescing, hot keys salted."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 4)
    monkeypatch.setattr(joins, "MAX_CATALOG_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written, checkpointed or collected in a test."""
    captured_plans = []

    def spy_on(cls: type, action: str) -> None:
        original = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in ("checkpoint", "collect", "toArrow"):
        spy_on(type(spark.range(0)), action)
    for action in ("parquet", "csv", "saveAsTable"):
        spy_on(DataFrameWriter, action)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        yield captured_plans


@pytest.fixture
def foreign_settings(spark):
    """Simulate an externally configured session, whose settings must not affect any result."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
