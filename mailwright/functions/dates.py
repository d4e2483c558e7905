"""Date, timestamp and interval expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_lit(dt: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal, comparable with source table timestamps."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def date_lit(dt: datetime) -> Column:
    """Return a date literal, which is treated as midnight when compared with a timestamp."""
    return timestamp_lit(dt).cast("date")


def to_epoch_micros(column: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to integer microseconds since the Unix epoch."""
    since_epoch = (
        F.col(column) if isinstance(column, str) else column
    ) - timestamp_lit(EPOCH)
    return (since_epoch.cast("decimal(19,6)") * 1_000_000).cast("bigint")


def from_epoch_micros(column: str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. Inverse of ``to_epoch_micros``."""
    return timestamp_lit(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.col(column)


def truncate_to_week(column: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday that starts its week."""
    return F.trunc(F.to_date(column), "week")


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` days for timestamp arithmetic."""
    return F.make_dt_interval(F.lit(num_days))


def explode_date_range(start_date: Column, num_days: int) -> Column:
    """Explode ``num_days`` dates from ``start_date``, to turn a range join into an equi-join."""
    return F.explode(F.sequence(start_date, F.date_add(start_date, num_days - 1)))
