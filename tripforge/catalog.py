"""The queries on trips by name: the public functions of the ``queries`` modules."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "analytics",
    "history",
    "jobs",
    "models",
    "monitoring",
    "plans",
    "quality",
    "sketches",
    "streaming",
    "synthetic",
)


def discover_queries() -> dict[str, Query]:
    """Every query. Each takes a session and the folder of the input tables."""
    modules = (
        importlib.import_module(f"tripforge.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
