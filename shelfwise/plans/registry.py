"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import (
    activity,
    catalog,
    moderation,
    monitoring,
    recommender,
    responses,
    search,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: function
        for module in (
            catalog,
            moderation,
            search,
            activity,
            recommender,
            responses,
            monitoring,
        )
        for name, function in vars(module).items()
        if not name.startswith("_") and inspect.getmodule(function) is module
    }
