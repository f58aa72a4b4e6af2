"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmark.queries import (
    charts,
    estimates,
    genres,
    layers,
    network,
    quality,
    streams,
    users,
)

QUERY_MODULES = (
    layers,
    quality,
    charts,
    genres,
    users,
    streams,
    estimates,
    network,
)

# Every function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
