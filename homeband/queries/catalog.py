"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from homeband.queries import (
    enrichment,
    estimates,
    evaluation,
    loading,
    preprocessing,
    profiling,
    sampling,
    scoring,
    streams,
    text,
    training,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    profiling,
    preprocessing,
    validation,
    sampling,
    training,
    scoring,
    evaluation,
    text,
    enrichment,
    estimates,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}
