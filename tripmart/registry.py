"""Registry of the built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.lake import queries as lake
from tripmart.plans.learning import queries as learning
from tripmart.plans.lineage import queries as lineage
from tripmart.plans.marts import queries as marts
from tripmart.plans.quality import queries as quality
from tripmart.plans.serving import queries as serving
from tripmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (lake, marts, quality, serving, lineage, learning, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
