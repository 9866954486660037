"""Discover the warehouse's built-in queries: functions of the form `<name>_query(spark, data_dir)`."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline import analytics, learning, models, plans, quality, sources

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in alphabetical order."""
    queries = {}
    for package in (sources, models, plans, quality, analytics, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, value in vars(importlib.import_module(module.name)).items():
                if name.endswith("_query") and not name.startswith("_"):
                    queries[name.removesuffix("_query")] = value
    return dict(sorted(queries.items()))
