"""Key-based deduplication and uniqueness checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, isnotnull, max_by, struct

from shelfspark.errors import InputError


def lowest(integer: Column | str) -> Column:
    """Return an expression that gives the lowest integer the highest precedence."""
    return bitwise_not(integer)


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[Column | str],
    **aggs: Column,
) -> DataFrame:
    """Keep the row with the highest ``precedence`` for each key. Nulls rank lowest.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    ``aggs`` adds or replaces columns with aggregates over all rows for the key.
    """
    columns = rows.columns
    value_cols = [
        column for column in columns if column not in keys and column not in aggs
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    if value_cols:
        agg_exprs.append(max_by(struct(value_cols), struct(*precedence)).alias("best"))
    output_cols = dict.fromkeys([*columns, *aggs])
    grouped = rows.groupBy(*keys).agg(*agg_exprs)
    return grouped.selectExpr(
        *(f"best.{name}" if name in value_cols else name for name in output_cols)
    )


def require_unique(rows: DataFrame, key: str, table_name: str) -> None:
    """Raise ``InputError`` on duplicate non-null keys, which would silently fan out a join."""
    duplicate = (
        rows.filter(isnotnull(key)).groupBy(key).count().filter("count > 1").first()
    )
    if duplicate:
        raise InputError(
            f"{table_name} holds {key} {duplicate[key]!r} {duplicate['count']} times"
        )
