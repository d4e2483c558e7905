"""Helpers for building small test tables and comparing results. All test data is synthetic."""

from __future__ import annotations

import io
import struct
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailwright.rules import EXCLUSION_FLAGS
from mailwright.sources import files
from mailwright.sources.schemas import SCHEMAS
from mailwright.sources.scratch import literal_frame


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def on(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def member(uid: int, **changes) -> dict:
    """Build an audience row that by default is eligible, mailable and has no treatment."""
    return {
        "sales_campaign_id": 1,
        "uid": uid,
        "can_mail": 1,
        **dict.fromkeys(EXCLUSION_FLAGS, 0),
        "email_valid": 1,
        "last_engaged_ts": at("2025-06-01"),
        "attrs": {},
        "suppressions": {},
        **changes,
    }


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    assert all(row.keys() <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, schema)


def table(name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling omitted columns with null."""
    return SparkSession.active().createDataFrame(
        arrow_table(name, list(rows)), SCHEMAS[name]
    )


def make_df(schema: str, rows) -> DataFrame:
    return literal_frame(SparkSession.active(), rows, schema)


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_glob}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def to_multiset(rows) -> Counter:
    """Count rows for order-independent comparison, rounding floats to ten decimal places."""
    return Counter(
        tuple(round(v, 10) if isinstance(v, float) else v for v in row) for row in rows
    )


def rows_of(df: DataFrame, *columns: str) -> Counter:
    return to_multiset((df.select(*columns) if columns else df).collect())


def collect_by_uid(df: DataFrame, *columns: str) -> dict:
    """Map each uid to its column value or tuple of values, asserting that uids are unique."""
    rows = df.select("uid", *columns).collect()
    assert len({row.uid for row in rows}) == len(rows)
    return {row.uid: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the column names and rows match the SQL result, and return the row count."""
    columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == columns
    actual = rows_of(df)
    expected = to_multiset(expected_rows)
    assert (
        actual == expected
    ), f"extra {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"
    return len(expected_rows)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def sort_by_sampling_key(uids, seed: str) -> list[int]:
    """Sort uids by their seeded sampling hash, computed without Spark."""
    hash_seed = xxhash.xxh64_intdigest(seed.encode(), 42)

    def hash_uid(uid: int) -> int:
        return int.from_bytes(
            xxhash.xxh64_digest(struct.pack("<q", uid), hash_seed), signed=True
        )

    return sorted(uids, key=hash_uid)


def expected_sample(uids, one_in_n: int, seed: str) -> set[int]:
    sorted_uids = sort_by_sampling_key(uids, seed)
    return set(sorted_uids[: len(sorted_uids) // one_in_n])


def tile_numbers(num_rows: int, num_tiles: int) -> list[int]:
    """Return the ``NTILE`` bucket number for each of ``num_rows`` ordered rows."""
    return sorted(position % num_tiles + 1 for position in range(num_rows))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(monkeypatch, folder_part: str):
    """Simulate a crash between write and commit of a version with ``folder_part`` in its path."""
    commit = files.create

    def crash_or_commit(spark, path, *content):
        if folder_part in path:
            raise SimulatedCrash(path)
        commit(spark, path, *content)

    with monkeypatch.context() as patch:
        patch.setattr(files, "create", crash_or_commit)
        yield
