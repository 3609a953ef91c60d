"""The named queries: every public function of the modules below, by its name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "perilbook.jobs.queries",
    "perilbook.plans.feeds.queries",
    "perilbook.plans.quakes.queries",
    "perilbook.plans.alerts.queries",
    "perilbook.plans.storms.queries",
    "perilbook.plans.activity.queries",
    "perilbook.plans.costs.queries",
    "perilbook.streaming.queries",
    "perilbook.models.queries",
)


def get_named_queries() -> dict[str, Query]:
    """Each takes a session and the folder of the input tables."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and not name.startswith("_")
    }
