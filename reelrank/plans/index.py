"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans import (
    averages,
    catalogue,
    evaluation,
    predictions,
    ratings,
    recommendations,
    retention,
    scoring,
    statistics,
    streams,
    training,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    catalogue,
    ratings,
    averages,
    statistics,
    training,
    evaluation,
    scoring,
    predictions,
    recommendations,
    retention,
    streams,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
