"""SQL-style UPDATE transformations that change column values and preserve all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Assignments = Mapping[str, Column | str | int | None]


def update_where(
    df: DataFrame, condition: Column, assignments: Assignments
) -> DataFrame:
    """Update columns where ``condition`` is true. All expressions use the pre-update row."""
    return df.withColumns(
        {
            name: F.when(condition, F.lit(value)).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    df: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Assignments,
    condition: Column | None = None,
    prefer: Column | None = None,
) -> DataFrame:
    """Update columns on rows that have a match in ``source``.

    Assignments and ``condition`` reference the matching row as ``source.<column>``. The source may
    contain duplicate keys. If their rows conflict, the one with the highest ``prefer`` is used;
    without ``prefer``, the job fails rather than pick one nondeterministically.
    """
    row = F.struct(*source.columns)
    if prefer is None:
        conflict_error = F.raise_error(
            F.lit("the update source has different rows for one key")
        )
        selected_row = F.when(F.min(row) == F.max(row), F.max(row)).otherwise(
            conflict_error
        )
    else:
        selected_row = F.max(F.struct(prefer, row.alias("row")))["row"]
    is_matched = F.col("source").isNotNull()
    joined = df.join(
        source.groupBy(*on).agg(selected_row.alias("source")), list(on), "left"
    )
    should_update = is_matched if condition is None else is_matched & condition
    return update_where(joined, should_update, assignments).select(*df.columns)


def attach(
    df: DataFrame,
    features: DataFrame,
    zero: Sequence[str] = (),
    on: Sequence[str] = ("uid",),
) -> DataFrame:
    """Left join ``features`` (one row per key) and fill nulls in the ``zero`` columns with 0."""
    joined = df.join(features, list(on), "left")
    return joined.withColumns({name: F.coalesce(name, F.lit(0)) for name in zero})


def mark(df: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Add a flag column: 1 if the uid appears in ``members`` at least once, otherwise 0."""
    return attach(
        df, members.select("uid").distinct().withColumn(name, F.lit(1)), zero=[name]
    )
