"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_case(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return the name of the first case whose condition is true, or null if none matches."""
    branches = [F.when(condition, name) for name, condition in cases]
    return F.coalesce(*branches, F.lit(None).cast("string"))


def all_matching_cases(cases: Iterable[tuple[str | Column, Column]]) -> Column:
    """Return an array with the value of every case whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, value) for value, condition in cases))
    )
