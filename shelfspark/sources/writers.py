"""Write tables as Parquet, CSV or JSON Lines."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial
from posixpath import join
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfspark import storage
from shelfspark.errors import InputError
from shelfspark.functions.lists import encode_list_text
from shelfspark.schemas import TableSchema
from shelfspark.session import run_concurrently
from shelfspark.sources.observed import Observed
from shelfspark.sources.readers import CSV_DIALECT, infer_file_format, read_table
from shelfspark.sources.versions import (
    Store,
    resolve_current_location,
    get_sidecar_store,
)

# Restarts detect complete tables by the _SUCCESS marker, which some clusters disable by default.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def write_table(rows: DataFrame, location: str) -> None:
    """Overwrite the table at ``location``. For CSV, string arrays are serialized as text.

    The existing table remains readable until the new one is complete, or if the write fails.
    """
    _replace(rows.sparkSession, location, _build_writer(rows, location))


def write_counted(
    rows: DataFrame, location: str, **aggregates: Column
) -> dict[str, Any]:
    """Write with :func:`write_table` and return the aggregates plus the row count as ``rows``."""
    observed = Observed(rows, **aggregates)
    write_table(observed.rows, location)
    return observed.figures()


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, int]:
    """Overwrite tables under ``output_dir`` concurrently and return their row counts."""
    tasks = (
        partial(write_counted, df, join(output_dir, name))
        for name, df in tables.items()
    )
    return {
        name: metrics["rows"]
        for name, metrics in zip(tables, run_concurrently(spark, *tasks))
    }


def write_parquet(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite a Parquet table and read it back so downstream steps avoid recomputing it."""
    writer = rows.write.format("parquet").options(**_SUCCESS_MARKER_OPTIONS)
    data_path = _replace(rows.sparkSession, location, writer)
    return rows.sparkSession.read.schema(rows.schema).parquet(data_path)


def publish_table(rows: DataFrame, location: str) -> int:
    """Write and publish the next version of a version store, and return its version number.

    Any job can then read from the location, and subsequent overwrites publish new versions.
    """
    store = Store(rows.sparkSession, location)
    store.require_only_versions()
    store.add(_build_writer(rows, location).save)
    return store.current()


def append_table(rows: DataFrame, location: str) -> None:
    """Append rows to the table at ``location``, creating it if it does not exist."""
    _build_writer(rows, location).mode("append").save(
        _resolve_append_location(rows.sparkSession, location)
    )


def exclude_existing_keys(rows: DataFrame, location: str, key: str) -> DataFrame:
    """Return the rows whose key is not already in the table at ``location``.

    The scan is limited to the input's key range, which skips most files when IDs are increasing.
    """
    spark = rows.sparkSession
    if not storage.has_data(spark, resolve_current_location(spark, location)):
        return rows
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    existing_df = read_table(
        spark, location, TableSchema(location, {key: dict(rows.dtypes)[key]})
    )
    return rows.join(
        existing_df.filter(col(key).between(min_key, max_key)), key, "left_anti"
    )


def append_new(rows: DataFrame, location: str, key: str) -> None:
    """Append rows whose key is not already in the table. Input keys must be unique.

    The append is idempotent: rerunning after an interruption writes only the missing rows.
    """
    append_table(
        exclude_existing_keys(rows, location, key).select(rows.columns), location
    )


def append_new_by_day(
    rows: DataFrame, location: str, key: str, day_col: Column, days: Collection[date]
) -> None:
    """Like :func:`append_new`, but for a table partitioned by day.

    Duplicates of a row must share the same ``day_col`` value, and ``days`` must include every such
    value. Only those partitions are listed and read, so cost scales with the input, not the table.
    """
    dated_df = rows.withColumn("day", day_col)
    if (existing_df := read_keys_for_days(rows, location, key, days)) is not None:
        dated_df = dated_df.join(existing_df, key, "left_anti").select(dated_df.columns)
    writer = _build_writer(dated_df.hint("rebalance", "day"), location)
    writer.partitionBy("day").mode("append").save(location)


def read_keys_for_days(
    rows: DataFrame, location: str, key: str, days: Collection[date]
) -> DataFrame | None:
    """Read keys, typed as in ``rows``, from the given day partitions. Return None if none exist."""
    spark = rows.sparkSession
    partitions = {f"day={day}" for day in days}.intersection(
        storage.children(spark, location)
    )
    if not partitions:
        return None
    reader = spark.read.format(file_format := _spark_format(location))
    if file_format == "csv":
        reader = reader.options(**CSV_DIALECT)
    else:
        reader = reader.schema(rows.select(key).schema)
    existing_df = reader.load([join(location, name) for name in sorted(partitions)])
    return existing_df.select(col(key).cast(rows.schema[key].dataType))


def require_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise InputError if overwriting ``output_path`` would destroy any of the inputs."""
    output_prefix = storage.qualify_path(spark, output_path) + "/"
    for input_path in input_paths:
        if (storage.qualify_path(spark, input_path) + "/").startswith(output_prefix):
            raise InputError(
                f"the output {output_path} would replace the input {input_path}"
            )


def _replace(spark: SparkSession, location: str, writer: DataFrameWriter) -> str:
    """Overwrite a table and return the directory containing the new data files.

    A plain table's replacement is published to its sidecar store, then renamed into place so that
    external tools also see the new files. Between the renames, readers follow the version pointer.
    """
    if (store := Store(spark, location)).current():
        return store.add(writer.save)
    if not storage.children(spark, location):
        writer.mode("append").save(location)
    elif storage.contains_only_table_files(spark, location):
        store = get_sidecar_store(spark, location)
        staging_path = store.add(writer.save)
        storage.rename(spark, location, f"{staging_path}-predecessor")
        storage.rename(spark, staging_path, location)
        spark.catalog.refreshByPath(location)
    else:
        raise InputError(
            f"{location} holds something other than a table written by Spark"
        )
    return location


def _resolve_append_location(spark: SparkSession, location: str) -> str:
    if Store(spark, location).current():
        raise InputError(f"{location} is a store, whose versions are never added to")
    return resolve_current_location(spark, location)


def _spark_format(location: str) -> str:
    return (
        "json"
        if (file_format := infer_file_format(location)) == "jsonl"
        else file_format
    )


def _build_writer(rows: DataFrame, location: str) -> DataFrameWriter:
    if (file_format := _spark_format(location)) != "csv":
        return rows.write.format(file_format).options(**_SUCCESS_MARKER_OPTIONS)
    encoded_arrays = {
        name: encode_list_text(name)
        for name, dtype in rows.dtypes
        if dtype == "array<string>"
    }
    return (
        rows.withColumns(encoded_arrays)
        .write.format("csv")
        .options(
            **CSV_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    )
