"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffin.queries import (
    clean,
    dimensions,
    feeds,
    governance,
    landing,
    marts,
    quality,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        warehouse,
        landing,
        clean,
        feeds,
        dimensions,
        quality,
        governance,
        marts,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
