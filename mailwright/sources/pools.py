"""Load audience pools from CSV files with JSON-encoded nested columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwright.functions.logic import any_of, first_matching_case
from mailwright.operators.joins import lookup_join
from mailwright.sources.csv_files import csv_reader
from mailwright.sources.scans import spread
from mailwright.sources.schemas import (
    ATTRS_TYPE,
    AUDIENCE_PLAIN_COLUMNS,
    FLAG_MAP_TYPE,
    PROFILE_FIELDS,
)
from mailwright.sources.scratch import stage

_KEY_COLUMNS = ["sales_campaign_id", "uid"]
_MAP_COLUMN_TYPES = {
    "attrs": ATTRS_TYPE,
    "suppressions": FLAG_MAP_TYPE,
    "product_access": FLAG_MAP_TYPE,
}
_CORRUPT_RECORD_COLUMN = "unparsed"
_FILE_SCHEMA = f"""
    {AUDIENCE_PLAIN_COLUMNS},
    attrs string, suppressions string, product_access string, profile string, {_CORRUPT_RECORD_COLUMN} string
"""


@dataclass(frozen=True)
class PoolRows:
    """Accepted rows parsed to their target types, and raw rejected rows with a ``problem`` column."""

    accepted: DataFrame
    rejected: DataFrame


def read_pools(spark: SparkSession, path: str, line_ending: str = "\n") -> PoolRows:
    """Read and check pool files. Copies of a row load once; different rows with one key do not."""
    reader = csv_reader(spark, _FILE_SCHEMA)
    raw_df = reader.options(
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, lineSep=line_ending
    ).csv(path)
    validated_df = stage(_with_validation_error(spread(raw_df, "uid")))
    valid_df = validated_df.filter(F.col("problem").isNull())

    # Find duplicates by shuffling only keys and row hashes, to avoid shuffling the wide rows.
    row_hash = F.xxhash64(*raw_df.columns, *(F.isnull(name) for name in raw_df.columns))
    duplicate_keys_df = (
        valid_df.groupBy(*_KEY_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            (F.min(row_hash) < F.max(row_hash)).alias("differ"),
        )
        .filter(F.col("rows") > 1)
    )
    joined_df = lookup_join(
        valid_df, duplicate_keys_df.drop("rows"), _KEY_COLUMNS, "left"
    )
    has_conflict = F.col("differ")
    deduped_df = joined_df.filter(has_conflict.isNull()).unionByName(
        joined_df.filter(~has_conflict).dropDuplicates(_KEY_COLUMNS)
    )
    conflicts_df = (
        joined_df.filter(has_conflict)
        .drop("differ")
        .withColumn("problem", F.lit("conflicting_key"))
    )

    json_schemas = {**_MAP_COLUMN_TYPES, "profile": PROFILE_FIELDS}
    parsed_df = deduped_df.withColumns(
        {name: F.from_json(name, schema) for name, schema in json_schemas.items()}
    )
    return PoolRows(
        accepted=parsed_df.drop(_CORRUPT_RECORD_COLUMN, "problem", "differ"),
        rejected=validated_df.filter(F.col("problem").isNotNull()).unionByName(
            conflicts_df
        ),
    )


def _is_invalid_json_object(column: str) -> Column:
    """Check whether a non-null string is blank, is not a JSON object, or has trailing content.

    Spark's parser stops after the first value, so the string is wrapped in an array that must have
    exactly one element. Parsing again with a second element catches input that closes the array early.
    """

    def count_wrapped_elements(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), F.col(column), F.lit(suffix)))

    is_single_object = (
        F.col(column).rlike(r"^\s*\{")
        & (count_wrapped_elements("]") == 1)
        & (count_wrapped_elements(",0]") == 2)
    )
    return F.isnotnull(column) & ~is_single_object.eqNullSafe(True)


def _with_validation_error(raw_df: DataFrame) -> DataFrame:
    map_key_columns = {
        f"{name}_keys": F.map_keys(F.from_json(name, schema))
        for name, schema in _MAP_COLUMN_TYPES.items()
    }
    profile = F.from_json(
        "profile",
        f"{PROFILE_FIELDS}, {_CORRUPT_RECORD_COLUMN} string",
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )

    def is_invalid_map(column: str) -> Column:
        keys = F.col(f"{column}_keys")
        return F.isnotnull(column) & (keys.isNull() | (keys != F.array_distinct(keys)))

    validation_error = first_matching_case(
        [
            ("unreadable_row", F.isnotnull(_CORRUPT_RECORD_COLUMN)),
            ("missing_key", any_of(map(F.isnull, _KEY_COLUMNS))),
            (
                "unreadable_json",
                any_of(map(_is_invalid_json_object, [*_MAP_COLUMN_TYPES, "profile"])),
            ),
            (
                "unreadable_json",
                any_of(map(is_invalid_map, _MAP_COLUMN_TYPES))
                | profile[_CORRUPT_RECORD_COLUMN].isNotNull(),
            ),
        ]
    )
    return raw_df.withColumns(map_key_columns).select(
        *raw_df.columns, validation_error.alias("problem")
    )
