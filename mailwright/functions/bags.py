"""Helpers for free-form map columns ("bags") on audience rows. A null map always yields null."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailwright.functions.text import join_sorted


def _create_non_null_map(entries: Mapping[str, Column]) -> Column:
    pairs = chain.from_iterable((F.lit(key), value) for key, value in entries.items())
    return F.map_filter(F.create_map(*pairs), lambda _, value: value.isNotNull())


def upsert(bag: Column | str, entries: Mapping[str, Column]) -> Column:
    """Insert or update map entries. Entries with a null value are ignored."""
    return F.map_zip_with(
        bag, _create_non_null_map(entries), lambda _, old, new: F.coalesce(new, old)
    )


def with_defaults(bag: Column | str, entries: Mapping[str, Column]) -> Column:
    """Fill in default values for keys that are missing or null."""
    return F.map_zip_with(
        bag, _create_non_null_map(entries), lambda _, old, new: F.coalesce(old, new)
    )


def insert(bag: Column | str, entries: Mapping[str, Column]) -> Column:
    """Insert map entries, failing the job if a key already has a value."""

    def merge_or_raise(key: Column, old: Column, new: Column) -> Column:
        conflict_error = F.raise_error(F.concat(F.lit("key is already set: "), key))
        return F.when(old.isNotNull() & new.isNotNull(), conflict_error).otherwise(
            F.coalesce(old, new)
        )

    return F.map_zip_with(bag, _create_non_null_map(entries), merge_or_raise)


def drop_key(bag: Column | str, key: str) -> Column:
    return F.map_filter(bag, lambda k, _: k != key)


def key_count(bag: Column | str) -> Column:
    """Return the number of keys, or null for a null map (where ``size`` may return -1)."""
    return F.array_size(F.map_keys(bag))


def key_list(bag: Column | str) -> Column:
    """Return the keys as a sorted, comma-separated string."""
    return join_sorted(F.map_keys(bag))


def canonical_json(bag: Column | str) -> Column:
    """Serialize a map to JSON with sorted keys, so that maps can be compared and grouped."""
    return F.to_json(F.map_from_entries(F.sort_array(F.map_entries(bag))))
