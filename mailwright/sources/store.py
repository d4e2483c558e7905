"""Versioned storage with atomic commits and idempotent writes.

Overwriting plain files is not atomic, so nothing is overwritten. Every change is an ordinary Spark
write to a new numbered folder, and becomes visible only once its commit marker is written::

    <table>/00000000-<step>-<attempt>/_COMMITTED
    <table>/00000001-<step>-<attempt>/              no marker: an incomplete attempt, never read

``once="some step"`` sets an idempotency key: the write is skipped if that step is already committed,
which makes restarts and replayed micro-batches safe. Concurrent writers to a table are not supported.
This module never deletes data: ``superseded`` lists the folders that a retention policy may remove.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailwright.sources import files

_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_notes.json"


@dataclass(frozen=True)
class Version:
    """A single write to a table, stored in ``<root>/<name>``."""

    root: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def number(self) -> int:
        return int(self.name.split("-")[0])

    @property
    def step(self) -> str:
        return self.name.split("-")[1]


class Versions:
    """Manages the committed versions under a root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def committed(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(self.newest_first())[::-1]

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def commit(
        self, write: Callable[[Version], dict | None], once: str | None = None
    ) -> Version:
        """Call ``write`` to populate the next version's folder, then commit that version.

        The return value of ``write`` is stored as version metadata, available through ``notes``.
        """
        step = "any" if once is None else hashlib.sha256(once.encode()).hexdigest()[:24]
        if once is not None and (
            existing_version := next(self.newest_first(step), None)
        ):
            return existing_version
        latest = self.latest()
        number = latest.number + 1 if latest else 0
        version = Version(self.root, f"{number:08d}-{step}-{uuid.uuid4().hex[:8]}")
        if (metadata := write(version)) is not None:
            files.create(
                self.spark,
                f"{version.path}/{_METADATA_FILE}",
                json.dumps(metadata).encode(),
            )
        files.create(self.spark, f"{version.path}/{_COMMIT_MARKER}")
        return version

    def notes(self, version: Version | None = None) -> dict:
        """Return the metadata of a version (default: the latest), or an empty dict if there is none."""
        version = version or self.latest()
        if version is None or not files.is_file(
            self.spark, f"{version.path}/{_METADATA_FILE}"
        ):
            return {}
        return json.loads(files.read(self.spark, f"{version.path}/{_METADATA_FILE}"))

    def current(self) -> list[Version]:
        """Return the versions that make up the current table state."""
        return [latest] if (latest := self.latest()) else []

    def superseded(self) -> list[str]:
        """Return the paths of versions that are no longer part of the current table state."""
        current = self.current()
        return [version.path for version in self.committed() if version not in current]

    def partition_values(self, version: Version, column: str) -> list[str]:
        """List the partition values of a version written with ``partitionBy(column)``."""
        folders = files.glob(self.spark, f"{version.path}/{column}=*")
        return [folder.rpartition("=")[2] for folder in folders]

    def newest_first(self, step: str = "*") -> Iterator[Version]:
        for folder in files.glob_descending(self.spark, f"{self.root}/*-{step}-*"):
            if files.is_file(self.spark, f"{folder}/{_COMMIT_MARKER}"):
                yield Version(self.root, folder.rpartition("/")[2])


class ParquetTable(Versions):
    """A versioned Parquet table with a fixed schema. Columns are matched by name."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def empty(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet()

    def _conform(self, rows: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        cast_columns = (F.col(field.name).cast(field.dataType) for field in self.schema)
        return rows.select(*cast_columns, *extra_columns)


class _PlainTable(ParquetTable):
    def read(self) -> DataFrame:
        return self.rows_of(*self.current())

    def rows_of(self, *versions: Version) -> DataFrame:
        """Read the rows written in the given versions."""
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )

    def _write(self, rows: DataFrame, once: str | None) -> Version:
        return self.commit(
            lambda version: self._conform(rows).write.parquet(version.path), once
        )


class SnapshotTable(_PlainTable):
    """A table that is fully replaced on each write."""

    def replace(self, rows: DataFrame, once: str | None = None) -> Version:
        return self._write(rows, once)


class LogTable(_PlainTable):
    """An append-only table for infrequent writes and full reads."""

    def append(self, rows: DataFrame, once: str | None = None) -> Version:
        return self._write(rows, once)

    def current(self) -> list[Version]:
        return self.committed()


def save(rows: DataFrame, root: str, once: str | None = None) -> DataFrame:
    """Replace the table at ``root`` with ``rows`` and return them as stored."""
    table = SnapshotTable(rows.sparkSession, root, rows.schema)
    return table.rows_of(table.replace(rows, once))


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version of a snapshot table."""
    version = Versions(spark, root).latest()
    if version is None:
        raise FileNotFoundError(f"no table has been stored at {root}")
    if files.glob(spark, f"{version.path}/rows-*"):
        raise ValueError(
            f"the newest version at {root} may hold only a part of the table"
        )
    return spark.read.parquet(version.path)
