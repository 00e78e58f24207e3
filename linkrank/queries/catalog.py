"""Registry of the analyses and their SQL specifications, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkrank.queries import (
    adjacency_files,
    chains,
    discovery,
    predictions,
    rank_reports,
    ranking,
    steps,
    streams,
    structure,
    triangles,
)

_MODULES = (
    adjacency_files,
    chains,
    discovery,
    predictions,
    rank_reports,
    ranking,
    steps,
    streams,
    structure,
    triangles,
)

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SPECIFICATIONS: dict[str, str] = {
    name.removesuffix("_SQL").lower(): query
    for module in _MODULES
    for name, query in vars(module).items()
    if name.endswith("_SQL")
}
