"""Flatten JSON objects with an unknown schema into a table with one column per key.

Every record is scanned, since a key may occur only once. Records are parsed into ``variant``
values, their entries are aggregated by key, and only one row per key and type is collected.
"""

import re
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    bool_or,
    col,
    count_distinct,
    explode,
    inline,
    lit,
    map_filter,
    schema_of_variant,
    schema_of_variant_agg,
    struct,
    to_json,
    to_variant_object,
    try_element_at,
    when,
)

from shelfspark.errors import InputError
from shelfspark.functions.json_text import json_type
from shelfspark.functions.literals import constant

# Exceeding this limit suggests that data values are used as keys, too many for one column each.
MAX_KEYS = 10_000

_JSON_TYPE_COUNT = 6
_SIMPLE_TYPE_PATTERN = re.compile(
    r"(ARRAY<)?(STRING|BOOLEAN|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>?"
)


class JsonKey(NamedTuple):
    """A top-level key, its output column, and its value counts by JSON type."""

    key_name: str
    column_name: str
    column_type: str
    value_counts: dict[str, int]

    @property
    def type_conflict(self) -> bool:
        """Whether the key has more than one non-null JSON type."""
        return len(self.value_counts.keys() - {"null"}) > 1


def discover_keys(records: DataFrame, max_keys: int = MAX_KEYS) -> list[JsonKey]:
    """Return all top-level keys in the ``record`` column, sorted by name.

    A key whose values are scalars of one type, or arrays of them, gets that SQL type. Other keys
    stay ``variant``, which preserves each value's type. Columns are named after their keys, with
    suffixes starting at ``__2`` when names differ only in case.
    """
    entries = records.select(explode(_record_as_map()).alias("key_name", "value"))
    value_schema = schema_of_variant("value")
    # Exclude objects from the merged schema, which would otherwise grow with every nested key.
    is_nested = value_schema.contains("OBJECT")
    type_stats = entries.groupBy("key_name", json_type("value").alias("json_type")).agg(
        F.count("*").alias("values"),
        schema_of_variant_agg(when(~is_nested, col("value"))).alias("layout"),
        bool_or(is_nested).alias("is_nested"),
        bool_and(value_schema == "DOUBLE").alias("all_doubles"),
    )
    stats_rows = sorted(type_stats.limit(_JSON_TYPE_COUNT * max_keys + 1).collect())
    if len({row.key_name for row in stats_rows}) > max_keys:
        raise InputError(f"the records have more than {max_keys} different keys")

    keys, used_names = [], set()
    for name, rows in groupby(stats_rows, lambda row: row.key_name):
        rows = list(rows)
        candidates = (
            f"{name}__{suffix}" if suffix > 1 else name for suffix in count(1)
        )
        column_name = next(
            c for c in candidates if c and c.casefold() not in used_names
        )
        used_names.add(column_name.casefold())
        counts = {row.json_type: row["values"] for row in rows}
        keys.append(JsonKey(name, column_name, _infer_column_type(rows), counts))
    return keys


def _infer_column_type(stats_rows: list[Row]) -> str:
    match [row for row in stats_rows if row.json_type != "null"]:
        case [stats] if (
            _SIMPLE_TYPE_PATTERN.fullmatch(stats.layout) and not stats.is_nested
        ):
            # Integers and decimals would lose precision in a column shared with doubles.
            if stats.all_doubles or "DOUBLE" not in stats.layout:
                return stats.layout.lower()
    return "variant"


def flatten_records(records: DataFrame, keys: list[JsonKey]) -> DataFrame:
    """Return one row per object and one column per key, with nulls for missing keys.

    A table needs at least one column, so a null placeholder column is used if there are no keys.
    """

    def extract_column(key: JsonKey) -> Column:
        value = try_element_at("members", lit(key.key_name)).cast(key.column_type)
        return value.alias(key.column_name, metadata={"key_name": key.key_name})

    # Use a generator so the map is evaluated once, however many columns reference it.
    map_df = records.select(explode(array(_record_as_map())).alias("members"))
    return map_df.select(
        list(map(extract_column, keys)) or lit(None).cast("string").alias("no_keys")
    )


def select_variant_keys(keys: list[JsonKey]) -> Column:
    """Filter ``record`` to the keys typed as ``variant``, since their columns expose no schema."""
    names = [key.key_name for key in keys if key.column_type == "variant"]
    variant_keys = constant(names, "array<string>")
    return to_variant_object(
        map_filter(_record_as_map(), lambda k, _: array_contains(variant_keys, k))
    )


def profile_keys(df: DataFrame) -> DataFrame:
    """Count total and distinct values per ``key_name`` and ``json_type``.

    ``df`` is the output of :func:`flatten_records`. ``absent_count`` is the number of rows with no
    value for the key, and ``type_conflict`` flags keys with more than one type.
    """
    key_names = [field.metadata.get("key_name", field.name) for field in df.schema]
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(key_names))))
    entries = (
        struct(lit(name).alias("key_name"), col(column).cast("variant").alias("value"))
        for name, column in zip(key_names, renamed_df.columns)
    )
    values = renamed_df.select(inline(array(*entries))).withColumn(
        "json_type", json_type("value")
    )
    by_type = values.filter("json_type <> 'null'").groupBy("key_name", "json_type")
    counts = by_type.agg(
        F.count("*").alias("value_count"),
        count_distinct(to_json("value")).alias("distinct_values"),
    )
    key_window = Window.partitionBy("key_name")
    return counts.withColumns(
        {
            "absent_count": df.count() - F.sum("value_count").over(key_window),
            "type_conflict": F.count("*").over(key_window) > 1,
        }
    )


def _record_as_map() -> Column:
    return col("record").cast("map<string,variant>")
