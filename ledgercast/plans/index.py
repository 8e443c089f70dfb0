"""Discovery of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgercast.plans import (
    cleaning,
    features,
    ingestion,
    models,
    quality,
    reports,
    runs,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return this package's public functions whose first parameters are ``spark`` and ``folder``, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            cleaning,
            quality,
            features,
            training,
            models,
            reports,
            runs,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
