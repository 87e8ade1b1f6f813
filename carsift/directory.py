"""Discover the library's queries so the CLI can look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carsift import learning, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Find every public function that takes exactly ``(spark, data_dir)`` and returns a DataFrame."""
    queries = {}
    for package in (plans, streaming, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                has_query_params = list(signature.parameters) == ["spark", "data_dir"]
                if (
                    has_query_params
                    and signature.return_annotation is DataFrame
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))
