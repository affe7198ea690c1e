"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cotalake.plans import (
    funds,
    history,
    listing_steps,
    listings,
    market,
    models,
    refined,
    snapshot_steps,
    stocks,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    history,
    refined,
    listings,
    streams,
    funds,
    market,
    stocks,
    models,
    listing_steps,
    snapshot_steps,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
