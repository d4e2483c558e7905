"""Partitioned tables and permanent views in the Spark catalog, readable by name from any session.

Like all writes, a table write commits a new directory. Partition locations are then updated with
``ALTER TABLE``. Partition directories are immutable, so readers need no ``REFRESH``, and Spark
handles partition pruning and bucketed joins. Tables are external: dropping one deletes no files.

Everything is created in the session's current database. With a metastore, catalog entries persist
across applications. Without one, they are shared by the application's sessions, and
``mailwright.publication`` registers them again in the next application.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailwright.sources import files
from mailwright.sources.scans import prune_partitions
from mailwright.sources.scratch import stage
from mailwright.sources.store import ParquetTable, Version

BATCH_COLUMN = "batch"
# Version metadata key: the partitions to drop before adding the version's own, or ALL.
CLEARED, ALL = "cleared", "all"


def sql_text(text: str) -> str:
    """Quote text as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + re.sub(r"(['\\{])", r"\\\1", text) + "'"


def qualify_table_name(spark: SparkSession, name: str) -> str:
    """Qualify a name with the current database so that a temporary view cannot shadow it."""
    parts = (spark.catalog.currentDatabase(), name)
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a permanent view."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualify_table_name(spark, name)} AS {query}")


def build_file_query(spark: SparkSession, path: str, schema: str | None = None) -> str:
    """Build SQL that reads a Parquet file or directory, listing its files on every execution."""
    fields = StructType.fromDDL(schema) if schema else []
    casts = (
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields
    )
    escaped_path = files.qualify_path(spark, path).replace("`", "``")
    return f"SELECT {', '.join(casts) or '*'} FROM parquet.`{escaped_path}`"


@dataclass(frozen=True)
class BucketSpec:
    """Each partition is hashed on ``column`` into ``count`` buckets of sorted files."""

    column: str
    count: int

    def __str__(self) -> str:
        return f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.count} BUCKETS"

    def rebalance(self, rows: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        """Shuffle each bucket of each partition to one task, or to several if it is large."""
        # Match Spark's bucket id so that each task writes few buckets, limiting the file count.
        bucketed_df = rows.withColumn(
            "_bucket", F.pmod(F.hash(self.column), F.lit(self.count))
        )
        return bucketed_df.hint("rebalance", *partition_columns, "_bucket").drop(
            "_bucket"
        )


class CatalogTable(ParquetTable):
    """A table whose partitions can be overwritten individually.

    ``by`` is the partition column or an aliased expression. It must produce low-cardinality
    integers or dates, such as one value per campaign or week.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        by: Column | None,
    ) -> None:
        super().__init__(spark, files.qualify_path(spark, root), schema)
        self._by = by
        self._registered: Version | None = None

    @property
    def buckets(self) -> BucketSpec | None:
        return None

    @cached_property
    def name(self) -> str:
        """The qualified table name, with a hash suffix to keep it unique per output directory."""
        digest = hashlib.sha256(
            f"{self.root} {self.schema} {self.buckets}".encode()
        ).hexdigest()
        prefix = re.sub(r"\W", "_", self.root.rpartition("/")[2], flags=re.ASCII)
        return qualify_table_name(self.spark, f"{prefix}_{digest[:16]}")

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the table as of each action, optionally pruned to the partitions in ``like``."""
        if not self._register():
            return self.empty()
        df = self.spark.table(self.name)
        if like is not None:
            df = prune_partitions(df, like, self._by)
        return df.select(*self.schema.names)

    def publish(self, view_name: str) -> None:
        """Expose the table through a permanent view that reflects all later changes."""
        if not self._register():
            self._create()
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        publish_view(self.spark, view_name, f"SELECT {columns} FROM {self.name}")

    def replace(self, rows: DataFrame, once: str | None = None) -> Version:
        """Overwrite the whole table."""

        def write_version(version: Version) -> dict:
            self.write(rows, version)
            return {CLEARED: ALL}

        return self.commit(write_version, once)

    def replace_partitions(self, rows: DataFrame, once: str | None = None) -> Version:
        """Overwrite only the partitions present in ``rows``."""

        def write_version(version: Version) -> None:
            self.write(rows, version)

        return self.commit(write_version, once)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        once: str | None = None,
    ) -> Version:
        """Upsert ``rows`` into their partitions; ``combine`` reduces each key's rows to one."""

        def write_version(version: Version) -> None:
            merged_df = self._conform(rows)
            if version.number > 0:
                updates_df = stage(merged_df)
                merged_df = combine(self.read(like=updates_df).unionByName(updates_df))
            self.write(merged_df, version)

        return self.commit(write_version, once)

    def write(
        self,
        rows: DataFrame,
        version: Version,
        also: Sequence[str] = (),
        by_bucket: bool = False,
    ) -> DataFrame:
        """Write the partitions of a pending version and return a DataFrame over the written files.

        ``also`` lists extra columns to store in the files but not in the table schema.
        ``by_bucket`` uses exactly one task per bucket. This suits single-partition writes and
        avoids a shuffle if the input is already bucketed.
        """
        path = f"{version.path}/rows-{uuid.uuid4().hex[:8]}"
        output_df = self._laid_out(self._conform(rows, also), version.number)
        partition_columns = self._partition_columns
        if (buckets := self.buckets) is None:
            # Rebalancing writes one file per small partition while still splitting large ones.
            clustered_df = (
                output_df
                if self._by is None
                else output_df.hint("rebalance", partition_columns[0])
            )
            clustered_df.write.partitionBy(*partition_columns).parquet(path)
        else:
            # Spark only supports bucketed writes to tables, so use a staging table at this path.
            num_buckets = buckets.count
            bucket_column = buckets.column
            staging_table = qualify_table_name(
                self.spark, f"writing_{uuid.uuid4().hex}"
            )
            if by_bucket:
                clustered_df = output_df.repartition(num_buckets, bucket_column)
            else:
                clustered_df = buckets.rebalance(output_df, partition_columns)
            writer = clustered_df.write.partitionBy(*partition_columns)
            writer.bucketBy(num_buckets, bucket_column).sortBy(
                bucket_column
            ).saveAsTable(staging_table, "parquet", path=path)
            self.spark.sql(f"DROP TABLE {staging_table}")
        return self.spark.read.schema(output_df.schema).parquet(path)

    def commit(
        self, write: Callable[[Version], dict | None], once: str | None = None
    ) -> Version:
        version = super().commit(write, once)
        self._register()
        return version

    def partitions(self) -> list[str]:
        """List the current partitions as ``column=value`` strings."""
        return self._listed() if self._register() else []

    def superseded(self) -> list[str]:
        """List the partition directories that the table no longer references."""
        active_paths = set(self._moves(None, []).values())
        written_paths = (
            path
            for version in self.committed()
            for path in self.written(version).values()
        )
        return [path for path in written_paths if path not in active_paths]

    def written(self, version: Version) -> dict[str, str]:
        """Map each partition written by a version to its directory."""
        partition_globs = [f"{name}=*" for name in self._partition_columns]
        paths = files.glob(
            self.spark, "/".join([version.path, "rows-*", *partition_globs])
        )
        return {
            "/".join(path.split("/")[-len(partition_globs) :]): path for path in paths
        }

    def _partition_values(self, version_number: int) -> list[Column]:
        return [] if self._by is None else [self._by]

    @cached_property
    def _partition_columns(self) -> list[str]:
        return self.empty().select(*self._partition_values(0)).columns

    def _laid_out(self, rows: DataFrame, version_number: int) -> DataFrame:
        values = self._partition_values(version_number)
        return rows.withColumns(dict(zip(self._partition_columns, values, strict=True)))

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} "
            f"({self._laid_out(self.empty(), 0).schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(self._partition_columns)}) {self.buckets or ''} "
            f"LOCATION {sql_text(self.root)}"
        )

    def _listed(self) -> list[str]:
        return [
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def _register(self) -> bool:
        """Sync the catalog to the latest commit, even after a restart. Return False if none exists."""
        latest = self.latest()
        if latest is None or latest == self._registered:
            return latest is not None

        def alter_table(clause: str) -> None:
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")

        def format_partition_spec(partition: str) -> str:
            values = re.sub("=([^/]*)", r" = '\1'", partition).replace("/", ", ")
            return f"PARTITION ({values})"

        self._create()
        catalog_version = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        ).get("version")
        if catalog_version != latest.name:
            existing_partitions = set(self._listed())
            add_clauses = []
            for partition, path in self._moves(
                catalog_version, existing_partitions
            ).items():
                if path is None:
                    alter_table(f"DROP IF EXISTS {format_partition_spec(partition)}")
                elif partition in existing_partitions:
                    alter_table(
                        f"{format_partition_spec(partition)} SET LOCATION {sql_text(path)}"
                    )
                else:
                    add_clauses.append(
                        f"{format_partition_spec(partition)} LOCATION {sql_text(path)}"
                    )
            if add_clauses:
                alter_table(f"ADD IF NOT EXISTS {' '.join(add_clauses)}")
            alter_table(f"SET TBLPROPERTIES (version = {sql_text(latest.name)})")
        self._registered = latest
        return True

    def _moves(
        self, since_version: str | None, existing_partitions: Sequence[str]
    ) -> dict[str, str | None]:
        """Map each partition changed after ``since_version`` to its location, or None if dropped."""
        locations = {}
        for version in self.newest_first():
            if version.name == since_version:
                return locations
            locations = self.written(version) | locations
            cleared_partitions = self.notes(version).get(CLEARED, [])
            if cleared_partitions == ALL:
                break
            locations = dict.fromkeys(cleared_partitions) | locations
        return dict.fromkeys(existing_partitions) | locations


class CatalogLog(CatalogTable):
    """A log table in which each append adds new partitions, numbered by the ``batch`` column.

    ``by`` is an optional expression that partitions the batches further.
    """

    def append(self, rows: DataFrame, once: str | None = None) -> Version:
        return self.replace_partitions(rows, once)

    def rows_of(self, *versions: Version) -> DataFrame:
        """Read the rows written by the given versions."""
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(version.path for version in versions))

    def newest_per_key(self, key_columns: Sequence[str]) -> DataFrame:
        """Return the latest record for each key, by batch number."""
        if not self._register():
            return self.empty()
        latest_record = F.max_by(F.struct(*self.schema.names), BATCH_COLUMN).alias(
            "newest"
        )
        return (
            self.spark.table(self.name)
            .groupBy(*key_columns)
            .agg(latest_record)
            .select("newest.*")
        )

    def _partition_values(self, version_number: int) -> list[Column]:
        return [
            *super()._partition_values(version_number),
            F.lit(version_number).cast("bigint").alias(BATCH_COLUMN),
        ]
