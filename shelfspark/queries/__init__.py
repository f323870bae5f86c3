"""Jobs and reports exposed as query functions: ``(spark, data_dir) -> DataFrame``.

The data directory stores each table as ``<name>.parquet``. A query that runs a job writes to a new
output directory under ``spark.checkpoint.dir`` and returns the job's main table from there. The
``_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "lists",
    "enrichment",
    "negatives",
    "analysis",
    "modeling",
    "scoring",
    "streams",
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by function name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
