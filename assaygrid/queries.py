"""Query discovery. A query is any function with the signature ``(spark, sf_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assaygrid import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries in the ``plans`` and ``streaming`` packages, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]:
                    queries[name] = function
    return queries
