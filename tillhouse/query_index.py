"""Registry of named queries that run on a directory of feed tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "tillhouse.sources.queries",
    "tillhouse.models.queries",
    "tillhouse.models.cleaning_audits",
    "tillhouse.models.step_traces",
    "tillhouse.quality.queries",
    "tillhouse.reports.queries",
    "tillhouse.plans.queries",
    "tillhouse.streaming.queries",
    "tillhouse.learning.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
