"""String predicates and helpers. Patterns match literally: '%' and '_' are not wildcards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_ignore_case(column: Column | str, substring: str) -> Column:
    return F.lower(column).contains(substring.lower())


def starts_with_ignore_case(column: Column | str, prefix: str) -> Column:
    return F.lower(column).startswith(prefix.lower())


def equals_ignore_case(column: Column | str, text: str) -> Column:
    return F.lower(column) == text.lower()


def piece(column: Column | str, separator: str, index: int) -> Column:
    """Split on ``separator`` and return the part at 1-based ``index``, or "" if out of range."""
    return F.split_part(column, F.lit(separator), F.lit(index))


def join_sorted(values: Column) -> Column:
    """Sort an array and join it into a comma-separated string."""
    return F.array_join(F.sort_array(values).cast("array<string>"), ",")
