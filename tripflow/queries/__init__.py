"""Predefined queries that run the library's jobs, reports and models on a directory of Parquet tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that write tables use a
new store in the cluster's shared directory, so runs are isolated. See the README for the input tables.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripflow.queries import (
    cleaning,
    corrections,
    estimates,
    layers,
    models,
    network,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    layers,
    cleaning,
    quality,
    corrections,
    reports,
    streams,
    estimates,
    network,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    return {
        name: function
        for topic in _TOPICS
        for name, function in vars(topic).items()
        if inspect.isfunction(function)
        and function.__module__ == topic.__name__
        and not name.startswith("_")
    }
