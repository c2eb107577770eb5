"""Registry of built-in queries for the CLI, keyed by name.

A query is a function of ``(spark, data_dir)`` over the Parquet tables in ``data_dir``.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("tabmill.plans", "tabmill.streaming")
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a query function under its name and return it unchanged."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    for package in map(importlib.import_module, _QUERY_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))
