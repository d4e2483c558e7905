"""Column expressions for monetary totals, ratios and numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CASH_TYPE = "decimal(28,2)"
CREDIT_TYPE = "decimal(28,6)"

# A plain cast is too permissive: it also accepts 'NaN', '2d', '0x1p3' and control characters.
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A *[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|Infinity) *\z",
}


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def total_cash(column: Column | str) -> Column:
    return total(column).cast(CASH_TYPE)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator))


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def safe_cast(text: Column, data_type: str) -> Column:
    """Cast a string to ``data_type``, or to null if invalid. Spaces around numbers are ignored."""
    if data_type in _NUMBER_PATTERNS:
        text = F.when(text.rlike(_NUMBER_PATTERNS[data_type]), text)
    return text.try_cast(data_type)
