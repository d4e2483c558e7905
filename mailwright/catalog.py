"""Look up jobs and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Sequence
from functools import cache
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from mailwright.plans import (
    audits,
    builds,
    captures,
    delivery,
    emails,
    estimates,
    features,
    loads,
    models,
    sales,
    suppressions,
    treatments,
)
from mailwright.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOB_MODULES = (
    builds,
    features,
    suppressions,
    treatments,
    delivery,
    audits,
    captures,
    emails,
    sales,
    estimates,
    models,
    loads,
    streaming,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by function name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def result_sql() -> dict[str, str]:
    """Return DuckDB SQL over the source tables for each job with a deterministic default result."""
    return {
        name: expand_sql(_load_sql_statements()[name])
        for name in discover_jobs()
        if name in _load_sql_statements()
    }


def expand_sql(sql: str) -> str:
    """Recursively replace each ``${name}`` with the named statement from the ``sql`` folders."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{expand_sql(_load_sql_statements()[match[1]])}\n)",
        sql,
    )


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for package in ("mailwright.plans", "mailwright.streaming")
        for file in (resources.files(package) / "sql").iterdir()
    }
