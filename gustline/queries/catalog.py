"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gustline.queries import (
    ingestion,
    learning,
    operations,
    quality,
    streams,
    tables,
    wind,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (ingestion, tables, streams, learning, quality, operations, wind)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
