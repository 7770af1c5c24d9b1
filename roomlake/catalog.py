"""Query catalog. A query takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "jobs",
    "plans.agents",
    "plans.dashboards",
    "plans.duplicates",
    "plans.feeds",
    "plans.geo",
    "plans.history",
    "plans.learning",
    "plans.listings",
    "plans.search",
    "plans.sketches",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"roomlake.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
