"""Helpers for moving values between typed columns and the free-form ``attrs`` map."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwright.functions import bags
from mailwright.functions.numbers import safe_cast
from mailwright.operators.updates import Assignments, update_where
from mailwright.sources.schemas import ATTRS_TYPE


def reset_attrs(df: DataFrame) -> DataFrame:
    """Set ``attrs`` to an empty map, even where it is null, so that later writes take effect."""
    return df.withColumn("attrs", F.create_map().cast(ATTRS_TYPE))


def attr_insert(
    df: DataFrame, values: Assignments, where: Column | None = None, bag: str = "attrs"
) -> DataFrame:
    """Insert keys, failing if one is already set."""
    return _update_attrs(df, bags.insert, values, where, bag)


def upsert_attrs(
    df: DataFrame, values: Assignments, where: Column | None = None, bag: str = "attrs"
) -> DataFrame:
    """Add or replace keys."""
    return _update_attrs(df, bags.upsert, values, where, bag)


def set_default_attrs(
    df: DataFrame, values: Assignments, where: Column | None = None, bag: str = "attrs"
) -> DataFrame:
    """Set keys only where they are missing."""
    return _update_attrs(df, bags.with_defaults, values, where, bag)


def copy_to_attrs(df: DataFrame, *columns: str) -> DataFrame:
    """Copy columns into ``attrs``, keyed by column name and skipping nulls."""
    return upsert_attrs(df, {name: F.col(name) for name in columns})


def extract_attrs(
    df: DataFrame, types: Mapping[str, str], bag: str = "attrs"
) -> DataFrame:
    """Extract each key into a typed column; null if the value is missing or cannot be cast."""
    return df.withColumns(
        {key: safe_cast(F.col(bag)[key], dtype) for key, dtype in types.items()}
    )


def _update_attrs(
    df: DataFrame,
    update_fn: Callable[[str, Mapping[str, Column]], Column],
    values: Assignments,
    where: Column | None,
    bag: str,
) -> DataFrame:
    value_type = df.schema[bag].dataType.valueType
    updated = update_fn(
        bag, {key: F.lit(value).cast(value_type) for key, value in values.items()}
    )
    return (
        df.withColumn(bag, updated)
        if where is None
        else update_where(df, where, {bag: updated})
    )
