"""Assign consecutive global row numbers without a single-partition sort."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shelfspark.llm.corpus import unique_column_name
from shelfspark.storage import checkpoint_rows, stored


class NumberedRows(NamedTuple):
    """The numbered rows and the row count of each section."""

    rows: DataFrame
    section_sizes: Counter


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    section: Column | None = None,
) -> NumberedRows:
    """Add zero-based row numbers as ``output_col``, ordered by ``section`` and then ``order_by``.

    ``section`` must have low cardinality. Only the sort keys are range-partitioned and sorted, and
    each partition is offset by the row count of the preceding ones. Tied rows get consecutive
    numbers and may span partitions, so even a constant key causes no skew. Both the rows and their
    positions are materialized in shared storage, so a retried task assigns the same numbers.
    """
    row_id = unique_column_name(df, f"{output_col}_of")
    df = stored(df.withColumn(row_id, monotonically_increasing_id()), "numbered")
    section = lit(0) if section is None else section
    positions_df = checkpoint_rows(
        df.select(section.alias("section"), struct(*order_by).alias("key"), row_id)
        .orderBy("section", "key", row_id)
        .select(
            row_id,
            "section",
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("place"),
        )
    )
    # Collects only one row per partition, plus one per section boundary within a partition.
    partition_stats = sorted(
        positions_df.groupBy("part", "section")
        .agg(F.min("place"), count("*"))
        .collect()
    )
    offsets, section_sizes = {}, Counter()
    first_numbers = accumulate((size for *_, size in partition_stats), initial=0)
    for (partition_id, section_value, first_position, size), first_number in zip(
        partition_stats, first_numbers
    ):
        offsets[partition_id] = first_number - first_position
        section_sizes[section_value] += size
    offsets_table = pa.table(
        [list(offsets), list(offsets.values())],
        pa.schema({"part": pa.int32(), "shift": pa.int64()}),
    )
    numbers_df = positions_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets_table)), "part"
    ).select(row_id, (col("place") + col("shift")).alias(output_col))
    return NumberedRows(
        df.drop(output_col).join(numbers_df, row_id).drop(row_id), section_sizes
    )
