"""Embed small arrays, maps and rows in a query plan as literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit, try_element_at


def constant(value: list | tuple | dict, data_type: str) -> Column:
    """Build a typed literal of any size that is sent to the JVM in one call and constant-folded."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(constant(rows, f"array<struct<{schema}>>"))
    )


def sql_string(text: str) -> str:
    """Format text as a SQL string constant, hex-encoded so that it never needs escaping."""
    return f"CAST(X'{text.encode().hex()}' AS string)"


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Like ``Column.isin``, but built in a single JVM call regardless of the number of values."""
    in_list = ", ".join(map(sql_string, values))
    return expr(f"{column} IN ({in_list})" if in_list else "false")


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Look up ``key`` in a small, static ``mapping``, returning null if it is absent."""
    return try_element_at(constant(mapping, "map<string,string>"), key)
