"""Predicates and accessors for audience rows, shared across rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_mailable() -> Column:
    return F.col("can_mail") == 1


def needs_treatment() -> Column:
    return is_mailable() & F.col("treatment").isNull()


def is_ready_to_mail() -> Column:
    return is_mailable() & F.col("treatment").isNotNull()


def has_access(product_code: str) -> Column:
    return F.col("product_access")[product_code] == 1


def attribute(key: str) -> Column:
    return F.col("attrs")[key]


def get_suppression(reason: str) -> Column:
    return F.col("suppressions")[reason]
