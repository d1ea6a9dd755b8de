"""Registry for looking up analyses by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    alerts,
    estimates,
    events,
    ingest,
    learning,
    live_tables,
    live_trends,
    metrics,
    orders,
    sales,
    shoppers,
    trends,
)

Analysis = Callable[[SparkSession, str], DataFrame]

ANALYSIS_MODULES = (
    ingest,
    events,
    metrics,
    trends,
    alerts,
    live_trends,
    live_tables,
    sales,
    shoppers,
    orders,
    estimates,
    learning,
)


def discover_analyses() -> dict[str, Analysis]:
    """Return the public functions defined in `ANALYSIS_MODULES`, keyed by name."""
    return {
        name: function
        for module in ANALYSIS_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
