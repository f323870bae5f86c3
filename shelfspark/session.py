"""Spark session setup, concurrent job submission and package distribution."""

import io
import uuid
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable
from posixpath import join
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from shelfspark import storage

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state can grow without bound, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_contexts_with_library = WeakSet()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("shelfspark").config(
        map=SPARK_CONF | dict(extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T](
    spark: SparkSession, *actions: Callable[[], T], limit: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so tasks can import it without installation."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    zip_path = join(
        storage.get_shared_dir(spark), f"{__package__}-{uuid.uuid4().hex}.zip"
    )
    storage.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, zip_path))
    _contexts_with_library.add(spark.sparkContext)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, join(prefix, entry.name))
        elif entry.name.endswith(".py"):
            archive.writestr(join(prefix, entry.name), entry.read_bytes())
