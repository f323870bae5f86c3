"""Jobs that manage versioned table and model stores."""

from pyspark.sql import SparkSession

from shelfspark.jobs.reporting import Figures
from shelfspark.sources.versions import Store


def describe_store(spark: SparkSession, store: str) -> Figures:
    """Return a store's current version and the ordered history of versions it has served."""
    version_store = Store(spark, store)
    return {"current": version_store.current(), "history": version_store.history()}


def restore_version(spark: SparkSession, store: str, version: int) -> Figures:
    """Roll back to an earlier version. No data is copied."""
    Store(spark, store).restore(version)
    return describe_store(spark, store)
