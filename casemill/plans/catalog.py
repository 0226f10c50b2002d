"""Registry of named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from casemill.plans import (
    calls,
    checkpoints,
    drugs,
    enrichment,
    models,
    pages,
    preparation,
    profile,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        pages,
        reports,
        checkpoints,
        drugs,
        enrichment,
        calls,
        profile,
        preparation,
        models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_sql_statement(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has no SQL equivalent."""
    return getattr(
        import_module(f"{QUERIES[name].__module__}_sql"), f"{name.upper()}_SQL", None
    )
