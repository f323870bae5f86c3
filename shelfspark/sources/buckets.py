"""Store both sides of a join as bucketed tables so repeated joins avoid a shuffle.

Bucketing by the join key alone would send all rows for a hot key to one task. Both sides are
therefore salted before writing and bucketed by key and salt, which mitigates skew while keeping
the join shuffle-free.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from shelfspark import storage
from shelfspark.errors import InputError
from shelfspark.operators.joins import ROWS_PER_SALT, join_salted_sides, salt_join_sides
from shelfspark.session import run_concurrently

_BUCKET_SPEC_FILE = "_buckets.json"
_JOIN_SIDES = ("left", "right")


def store_join_sides(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ids: tuple[str, str],
    folder: str,
    buckets: int,
    rows_per_salt: int = ROWS_PER_SALT,
) -> None:
    """Salt both join inputs and write them to a new directory for :func:`bucketed_left_join`."""
    salted_dfs = salt_join_sides(left, right, key, ids, buckets, rows_per_salt)
    write_actions = (
        partial(write_bucketed, df, join(folder, side), [key, "salt"], buckets)
        for side, df in zip(_JOIN_SIDES, salted_dfs)
    )
    run_concurrently(left.sparkSession, *write_actions)


def bucketed_left_join(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Left join the stored tables with a sort-merge join, one pair of buckets per task."""
    left, right = (read_bucketed(spark, join(folder, side)) for side in _JOIN_SIDES)
    return join_salted_sides(left, right.hint("merge"), key)


def write_bucketed(
    rows: DataFrame, location: str, keys: Sequence[str], buckets: int
) -> None:
    """Write one sorted Parquet file per bucket, plus the bucket spec, to a new location."""
    spark = rows.sparkSession
    writer = (
        rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    )
    with _temporary_table(spark) as table:
        writer.saveAsTable(table, "parquet", path=storage.qualify_path(spark, location))
    bucket_spec = {
        "keys": list(keys),
        "buckets": buckets,
        "columns": rows.schema.toNullable().toDDL(),
    }
    storage.write_text(
        spark, join(location, _BUCKET_SPEC_FILE), json.dumps(bucket_spec)
    )


def read_bucketed(spark: SparkSession, location: str) -> DataFrame:
    """Read :func:`write_bucketed` output in any session, restoring its bucketing metadata."""
    if not storage.exists(spark, join(location, _BUCKET_SPEC_FILE)):
        raise InputError(f"there is no bucketed table in {location}")
    bucket_spec = json.loads(
        storage.read_text(spark, join(location, _BUCKET_SPEC_FILE))
    )
    keys = ", ".join(f"`{key}`" for key in bucket_spec["keys"])
    escaped_path = (
        storage.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({bucket_spec['columns']}) USING parquet CLUSTERED BY ({keys})"
            f" SORTED BY ({keys}) INTO {bucket_spec['buckets']:d} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table leaves its
    files in place.
    """
    name = f"shelfspark_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
