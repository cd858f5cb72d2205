"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from priceloupe.plans import (
    chunks,
    cleaning,
    models,
    prices,
    quality,
    reports,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Collect the query modules' public functions, so new queries register automatically."""
    return {
        name: query
        for module in (
            reports,
            chunks,
            cleaning,
            quality,
            tables,
            prices,
            models,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
