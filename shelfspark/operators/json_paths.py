"""Profile the structure of arbitrarily nested JSON and detect drift from a declared schema.

Paths have the form ``$.results.lists[*]."list name"``, so all elements of an array share one path.
Values are expanded map-side, and only counts per path and type are shuffled. Nothing is collected
to the driver, so there is no limit on the number of paths.
"""

import json
import re
from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    parse_json,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from shelfspark.functions.json_text import json_type
from shelfspark.functions.literals import create_literal_df, lookup
from shelfspark.operators.joins import lookup_join
from shelfspark.storage import Scratch

# Nesting levels expanded per pass; deeper levels go to the next pass. Does not affect results.
LEVELS_PER_PASS = 6

_SIMPLE_KEY_PATTERN = "[A-Za-z][A-Za-z0-9_]*"


def profile_paths(
    df: DataFrame,
    value: Column,
    scratch: Scratch,
    seen_at_column: str | None = None,
    levels_per_pass: int = LEVELS_PER_PASS,
) -> DataFrame:
    """Compute ``value_count`` for each ``path`` and ``json_type`` in a ``variant`` column.

    ``absent_count`` is the number of parent objects missing the path's last key, and
    ``type_conflict`` flags paths with more than one non-null type. If ``seen_at_column`` is given,
    ``first_seen`` and ``last_seen`` hold its minimum and maximum. Rows without a value are ignored.
    The result is backed by ``scratch``.
    """
    if levels_per_pass < 1:
        raise ValueError("levels_per_pass must be positive")
    seen_at = col(seen_at_column) if seen_at_column else lit(0)
    roots = df.select(
        lit(1).cast("bigint").alias("value_count"),
        seen_at.alias("first_seen"),
        seen_at.alias("last_seen"),
        inline(transform(array(value), lambda v: _build_node(lit(""), lit("$"), v))),
    )
    counts = _count_nodes(
        roots.filter(isnotnull("json_type")), scratch, levels_per_pass
    )

    objects = counts.filter("json_type = 'object'")
    parent_counts = objects.selectExpr("path AS parent", "value_count AS holders")
    path_window = Window.partitionBy("path")
    absent_count = col("holders") - F.sum("value_count").over(path_window)
    return lookup_join(counts, parent_counts, "parent").select(
        "path",
        "json_type",
        "value_count",
        zeroifnull(when(~col("path").endswith("[*]"), absent_count)).alias(
            "absent_count"
        ),
        (count_if(col("json_type") != "null").over(path_window) > 1).alias(
            "type_conflict"
        ),
        *(("first_seen", "last_seen") if seen_at_column else ()),
    )


def compare_with_schema(profile: DataFrame, schema: DataType) -> DataFrame:
    """Add ``declared_type`` and ``finding`` columns to the output of :func:`profile_paths`.

    The finding is ``as_declared`` (always the case for nulls at a declared path), ``other_type`` or
    ``undeclared``. Declared paths missing from the data are appended as ``never_seen`` rows.
    """
    declared_types = dict(_iter_schema_paths("$", schema))
    finding = (
        when(isnull("declared_type"), "undeclared")
        .when(col("json_type").isin("null", col("declared_type")), "as_declared")
        .otherwise("other_type")
    )
    typed_df = profile.withColumn("declared_type", lookup(declared_types, col("path")))
    declared_df = create_literal_df(
        profile.sparkSession,
        [
            {"path": path, "declared_type": type_name}
            for path, type_name in declared_types.items()
        ],
        "path string, declared_type string",
    )
    unseen_df = declared_df.join(
        typed_df.filter(isnotnull("declared_type")), "path", "left_anti"
    )
    return typed_df.withColumn("finding", finding).unionByName(
        unseen_df.selectExpr("*", "0L AS value_count", "'never_seen' AS finding"),
        allowMissingColumns=True,
    )


def _count_nodes(nodes: DataFrame, scratch: Scratch, levels_per_pass: int) -> DataFrame:
    """Count nodes and their descendants, deduplicating unexpanded values between passes."""
    completed = []
    for pass_index in count():
        for _ in range(levels_per_pass):
            nodes = nodes.select(
                "value_count", "first_seen", "last_seen", inline(_expand_node())
            )
        unexpanded_json = to_json("closed").alias("closed")
        counts = scratch.keep(
            _aggregate_node_counts(nodes, unexpanded_json), f"paths-{pass_index}"
        )
        completed.append(counts.filter(isnull("closed")))
        nodes = counts.filter(isnotnull("closed")).withColumn(
            "closed", parse_json("closed")
        )
        if nodes.isEmpty():
            return _aggregate_node_counts(reduce(DataFrame.union, completed))


def _aggregate_node_counts(nodes: DataFrame, *extra_keys: Column) -> DataFrame:
    return nodes.groupBy("parent", "path", "json_type", *extra_keys).agg(
        F.sum("value_count").alias("value_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _build_node(parent: Column, segment: Column, value: Column) -> Column:
    """Build a struct of a value's path and type. ``closed`` holds an unexpanded object or array."""

    def build_struct(value_type: Column) -> Column:
        return struct(
            parent.alias("parent"),
            concat(parent, segment).alias("path"),
            value_type.alias("json_type"),
            when(value_type.isin("object", "array"), value).alias("closed"),
        )

    return get(transform(array(json_type(value)), build_struct), 0)


def _expand_node() -> Column:
    """Return an array of the node, with ``closed`` set to null, followed by its direct children."""
    path, unexpanded = col("path"), col("closed")

    def build_member_node(entry: Column) -> Column:
        key = entry["key"]
        simple_key = when(key.rlike(rf"\A{_SIMPLE_KEY_PATTERN}\z"), key)
        segment = concat(lit("."), simple_key.otherwise(to_json(key.cast("variant"))))
        return _build_node(path, segment, entry["value"])

    members = transform(
        map_entries(unexpanded.cast("map<string,variant>")), build_member_node
    )
    elements = transform(
        unexpanded.cast("array<variant>"), lambda e: _build_node(path, lit("[*]"), e)
    )
    children = when(col("json_type") == "object", members).otherwise(elements)
    null_variant = lit(None).cast("variant").alias("closed")
    current_node = array(struct("parent", path, "json_type", null_variant))
    return when(unexpanded.isNull(), current_node).otherwise(
        concat(current_node, children)
    )


def _iter_schema_paths(path: str, data_type: DataType) -> Iterator[tuple[str, str]]:
    match data_type:
        case StructType():
            yield path, "object"
            for field in data_type:
                is_simple_key = re.fullmatch(_SIMPLE_KEY_PATTERN, field.name)
                key = (
                    field.name
                    if is_simple_key
                    else json.dumps(field.name, ensure_ascii=False)
                )
                yield from _iter_schema_paths(f"{path}.{key}", field.dataType)
        case ArrayType():
            yield path, "array"
            yield from _iter_schema_paths(f"{path}[*]", data_type.elementType)
        case NumericType():
            yield path, "number"
        case BooleanType():
            yield path, "boolean"
        case _:
            yield path, "string"
