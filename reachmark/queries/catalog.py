"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reachmark.queries import (
    accounts,
    audit,
    dashboard,
    funnels,
    lifecycle,
    loads,
    models,
    quality,
    refresh,
    risk,
    sketches,
    star,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loads,
    audit,
    star,
    quality,
    risk,
    refresh,
    accounts,
    dashboard,
    funnels,
    lifecycle,
    streams,
    sketches,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
