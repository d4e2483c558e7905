"""Read and write CSV files that round-trip losslessly."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from mailwright.sources.store import Version, Versions

# RFC 4180 quoting, preserving whitespace and microseconds. Null is written as an empty field
# and an empty string as "".
DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Fields may contain line breaks, so files are not splittable: each is read by a single task.
ROWS_PER_FILE = 100_000
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def export_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` to a new folder of CSV files, serializing maps, arrays and structs as JSON."""
    json_columns = {
        field.name: F.to_json(field.name)
        for field in rows.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    }
    writer = rows.withColumns(json_columns).write.partitionBy(*partition_by)
    writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.options(**DIALECT, timestampNTZFormat=_TIMESTAMP_FORMAT).csv(path)


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a reader for this CSV dialect that fails if a header does not match the schema."""
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    null_sentinel = uuid.uuid4().hex
    return spark.read.schema(schema).options(
        **DIALECT, multiLine="true", enforceSchema="false", nullValue=null_sentinel
    )


class CsvListStore(Versions):
    """A set of named CSV lists that is replaced atomically, so no reader sees a partial list.

    Each version stores a list's files under ``list_name=<name>/``, each with a header.
    """

    def __init__(self, spark: SparkSession, root: str, columns: StructType) -> None:
        super().__init__(spark, root)
        self.columns = columns

    def replace(
        self, rows: DataFrame, names: Sequence[str], once: str | None = None
    ) -> Version:
        """Replace all lists with ``rows``, partitioned by ``list_name``, in a single pass.

        A list in ``names`` that has no rows gets a header-only file, because consumers treat an
        empty list differently from a missing one.
        """
        for name in names:
            if not re.fullmatch(r"[\w.-]+", name):
                raise ValueError(
                    f"{name!r} cannot be used as the name of a list's folder"
                )

        def write(version: Version) -> None:
            export_csv(
                rows.select(*self.columns.names, "list_name"),
                version.path,
                ["list_name"],
            )
            for name in set(names) - set(self.partition_values(version, "list_name")):
                empty_df = rows.select(*self.columns.names).limit(0)
                export_csv(empty_df, f"{version.path}/list_name={name}")

        return self.commit(write, once)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read all lists with their ``list_name``, defaulting to the latest version."""
        schema = StructType([*self.columns, StructField("list_name", StringType())])
        return csv_reader(self.spark, schema).csv((version or self.latest()).path)
