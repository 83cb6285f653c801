"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    audits,
    charts,
    intraday,
    market,
    models,
    quotes,
    services,
    store,
    streams,
    watchlist,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    services,
    quotes,
    store,
    watchlist,
    charts,
    intraday,
    audits,
    streams,
    market,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
