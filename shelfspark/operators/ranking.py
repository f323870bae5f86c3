"""Rankings and running totals that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number, zeroifnull


def top_k(rows: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 in ``place``. Each task emits at most ``k`` rows."""
    rank = row_number().over(Window.orderBy(*order_by)).alias("place")
    return rows.orderBy(*order_by).limit(k).select(rank, "*")


def top_k_per_group(
    rows: DataFrame, group_key: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark limits each
    task's output to ``k`` rows per group before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= k)


def value_counts(
    rows: DataFrame, columns: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Count values of several columns in one pass, returning ``column_name, value, row_count``."""
    casts = (f"string({column}) AS {column}" for column in columns)
    values = rows.selectExpr(f"{weight} AS n", *casts).unpivot(
        "n", None, "column_name", "value"
    )
    return values.groupBy("column_name", "value").agg(F.sum("n").alias("row_count"))


def most_common(counts: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` :func:`value_counts` per column. Ties sort by value, with nulls last."""
    order_by = [desc("row_count"), asc_nulls_last("value")]
    ranked = top_k_per_group(counts, "column_name", order_by, k)
    return ranked.select("column_name", "place", "value", "row_count")


def bucket_offsets(
    rows: DataFrame, group_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``<measure>_offset`` (the sum over the group's preceding buckets) and
    ``<measure>_total`` (the group total) for each group and ``bucket``.

    The window processes only one row per bucket, regardless of group size.
    """
    sums = rows.groupBy(*group_keys, "bucket").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    window = Window.partitionBy(*group_keys).orderBy("bucket")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sums.select(
        *group_keys,
        "bucket",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_offset")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in measures),
    )


def running_totals(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_before`` (the sum over preceding rows) and ``<measure>_total`` per group.

    ``bucket`` must split the sort order into a bounded number of ranges and be non-decreasing along
    ``order_by``. Rows are sorted only within their bucket, then offset by the sums of the preceding
    buckets. Group columns must not be null.
    """
    rows = rows.withColumn("bucket", bucket)
    keys = [*group_keys, "bucket"]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        f"{name}_before": zeroifnull(F.sum(name).over(window)) + col(f"{name}_offset")
        for name in measures
    }
    return (
        rows.join(bucket_offsets(rows, group_keys, measures), keys)
        .withColumns(prefix_sums)
        .drop("bucket", *(f"{name}_offset" for name in measures))
    )
