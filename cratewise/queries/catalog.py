"""Registry of all queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cratewise.queries import (
    cleaning,
    deliveries,
    exploration,
    forecasting,
    ingestion,
    ranking,
    refresh,
    segments,
    series,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    cleaning,
    warehouse,
    exploration,
    series,
    forecasting,
    ranking,
    segments,
    deliveries,
    streams,
    refresh,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
