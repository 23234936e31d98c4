"""Discover plans and look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from policyloom.plans import (
    asking,
    embeddings,
    history,
    ingestion,
    layers,
    learning,
    search,
    service_logs,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    ingestion,
    history,
    embeddings,
    layers,
    search,
    learning,
    asking,
    service_logs,
    streams,
)


def all_plans() -> dict[str, Plan]:
    """Return all public functions in the plan modules that take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
