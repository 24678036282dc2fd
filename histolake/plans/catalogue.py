"""Query discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import histolake.plans
import histolake.streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir) -> DataFrame`` query functions, keyed by name."""
    queries = {}
    for package in (histolake.plans, histolake.streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    # Functions prefixed with raw_ match the query signature, but only read an input table.
    if not inspect.isfunction(member) or member.__name__.startswith(("_", "raw_")):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters) == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
