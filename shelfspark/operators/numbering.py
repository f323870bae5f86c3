"""Assign zero-based global row numbers without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shelfspark.functions.literals import constant
from shelfspark.storage import checkpoint_rows


def with_positions(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a zero-based row number following ``order_by``, which must have no ties.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the
    preceding ones. The partitions are checkpointed to shared storage first, so a retried task
    assigns the same numbers.
    """
    row_location = struct(
        spark_partition_id().alias("part"), monotonically_increasing_id().alias("row")
    )
    sorted_df = checkpoint_rows(
        df.orderBy(*order_by).withColumn(output_column, row_location)
    )
    partition_id = sorted_df[output_column]["part"]
    row_id = sorted_df[output_column]["row"]
    partition_stats = sorted(
        sorted_df.groupBy(partition_id).agg(F.min(row_id), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    preceding_rows = 0
    for partition_index, min_row_id, row_count in partition_stats:
        offsets[partition_index] = preceding_rows - min_row_id
        preceding_rows += row_count
    return sorted_df.withColumn(
        output_column, row_id + get(constant(offsets, "array<bigint>"), partition_id)
    )
