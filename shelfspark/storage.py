"""Shared storage utilities for marker files and intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename, join
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from shelfspark.errors import InputError


class FileInfo(NamedTuple):
    """File metadata: relative path, full URI, size in bytes and modification time in ms."""

    name: str
    location: str
    size: int
    modified: int


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so that equivalent paths compare equal."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def is_complete(spark: SparkSession, table: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker from a completed Spark write."""
    return exists(spark, join(table, "_SUCCESS"))


def has_data(spark: SparkSession, table: str) -> bool:
    """Return whether the table contains anything besides markers, hidden entries or empty files."""
    file_system, path = _resolve_hadoop_path(spark, table)
    return file_system.exists(path) and any(
        (entry.isDirectory() or entry.getLen() > 0)
        and not entry.getPath().getName().startswith(("_", "."))
        for entry in file_system.listStatus(path)
    )


def contains_only_table_files(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is missing or contains only Spark output files."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return True
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter("{part-*,_*,.*.crc}")
    return len(file_system.listStatus(path)) == len(
        file_system.listStatus(path, output_filter)
    )


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a directory's recursive file count and size in bytes, including hidden files."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def walk_files(
    spark: SparkSession, folder: str, within: str = ""
) -> Iterator[FileInfo]:
    """Recursively yield the files counted by :func:`get_file_count_and_size`."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    for entry in file_system.listStatus(path):
        location = entry.getPath().toString()
        relative_path = join(within, basename(location))
        if entry.isDirectory():
            yield from walk_files(spark, location, relative_path)
        else:
            yield FileInfo(
                relative_path, location, entry.getLen(), entry.getModificationTime()
            )


def copy_file(spark: SparkSession, file: FileInfo, target: str) -> None:
    """Copy a file to ``target``, preserving its modification time."""
    file_system, path = _resolve_hadoop_path(spark, target)
    source = _resolve_hadoop_path(spark, file.location)
    conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *source, file_system, path, False, conf
    )
    file_system.setTimes(path, file.modified, -1)


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Rename a directory. Raise OSError if ``target`` already exists or the rename fails."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if exists(spark, target) or not file_system.rename(
        path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not rename {location} to {target}")


def fingerprint(spark: SparkSession, table: str) -> str:
    """Return a fingerprint that changes when the table is overwritten or appended to."""
    file_system, path = _resolve_hadoop_path(spark, table)
    status = file_system.getFileStatus(path)
    size = file_system.getContentSummary(path).getLength()
    return f"{status.getPath().toString()} {status.getModificationTime()} {size}"


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, such as a marker or a model's metadata."""
    write_bytes(spark, location, text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a text file written by :func:`write_text`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfspark-"))
    return configured_dir or sc.getCheckpointDir()


def new_unique_dir(spark: SparkSession, purpose: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return join(parent or get_shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and read it back.

    Unlike a checkpoint, Parquet is compressed and supports column pruning in downstream steps.
    """
    return Scratch(rows.sparkSession, purpose).keep(rows, "rows")


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block, retaining lineage to recompute lost blocks."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Scratch:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits.

    These are the only directories the library deletes, and each run deletes only its own.
    """

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        self._spark = spark
        self._location = new_unique_dir(spark, purpose, parent)

    @property
    def location(self) -> str:
        """The path of the scratch directory."""
        return self._location

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back for reuse across steps."""
        table_path = join(self._location, name)
        rows.write.parquet(table_path)
        return self._spark.read.schema(rows.schema).parquet(table_path)

    def remove(self) -> None:
        """Recursively delete the scratch directory."""
        file_system, path = _resolve_hadoop_path(self._spark, self._location)
        file_system.delete(path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
