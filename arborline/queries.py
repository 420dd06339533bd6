"""Discovery of the queries that can be run by name from the command line."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arborline import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_parameters = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_query_parameters
        and signature.return_annotation is DataFrame
        and not name.startswith(("_", "load"))
    )


def discover_queries() -> dict[str, Query]:
    """Return every public ``(spark, data_dir) -> DataFrame`` function in the job modules by name, excluding loaders."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {name: function for name, function in functions if _is_query(name, function)}
