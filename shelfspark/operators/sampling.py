"""Exact-size random sampling that is deterministic for a given seed.

Rows are ordered by a seeded hash of their ID, so results do not depend on input order,
partitioning or task retries. The hash also spreads the largest group evenly across many buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from shelfspark.defaults import NUM_FOLDS, SEED, TEST_FRACTION
from shelfspark.operators.ranking import bucket_offsets, running_totals

# Each group is split into a few buckets per shuffle partition, from 2 ** 8 to 2 ** 16 in total.
_MIN_BUCKET_BITS = 8
_MAX_BUCKET_BITS = 16


def _with_hash_buckets(df: DataFrame, id_column: str, seed: int) -> DataFrame:
    """Add a seeded hash of the ID and its ``bucket``. The bucket count does not affect results."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min(
        max((4 * num_partitions).bit_length(), _MIN_BUCKET_BITS), _MAX_BUCKET_BITS
    )
    id_hash = xxhash64(lit(seed), id_column)
    bucket = shiftright(id_hash, 64 - bucket_bits)
    return df.withColumns({"ticket": id_hash, "bucket": bucket, "rows": lit(1)})


def _rank_by_hash(
    df: DataFrame, group_keys: Sequence[str], id_column: str, seed: int
) -> DataFrame:
    hashed_df = _with_hash_buckets(df, id_column, seed)
    return running_totals(
        hashed_df, group_keys, ["ticket", id_column], col("bucket"), ["rows"]
    )


def quota_sample(
    df: DataFrame, group_key: str, id_column: str, quotas: DataFrame, seed: int = SEED
) -> DataFrame:
    """Sample ``quota`` rows per group without replacement, or the whole group if it is smaller.

    ``quotas`` has one row per group; its other columns are passed through. ``draw_no`` starts at 1
    within each group. Only the buckets needed to fill the quota are sorted.
    """
    hashed_df = _with_hash_buckets(df, id_column, seed)
    offsets = bucket_offsets(hashed_df, [group_key], ["rows"])
    selected_buckets = offsets.join(quotas, group_key).filter("rows_offset < quota")
    rank_in_bucket = row_number().over(
        Window.partitionBy(group_key, "bucket").orderBy("ticket", id_column)
    )
    return (
        hashed_df.join(selected_buckets, [group_key, "bucket"])
        .withColumn("draw_no", rank_in_bucket + col("rows_offset"))
        .filter("draw_no <= quota")
        .drop("ticket", "bucket", "rows", "rows_offset", "rows_total", "quota")
    )


def number_in_random_order(
    df: DataFrame, id_column: str, output_column: str, offset: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``offset + 1``, in an order determined only by the IDs."""
    ranked = _rank_by_hash(df, [], id_column, SEED)
    return ranked.select(
        *df.columns, (col("rows_before") + offset + 1).alias(output_column)
    )


def stratified_split(
    df: DataFrame,
    strata: Sequence[str],
    id_column: str,
    test_share: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and, for training rows, ``fold``.

    Exactly ``test_share`` of each stratum is held out, rounded to the nearest row. The remaining
    rows are assigned round-robin to folds whose sizes differ by at most one.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    ranked = _rank_by_hash(df, strata, id_column, seed)
    train_index = col("rows_before") - floor(col("rows_total") * test_share + 0.5)
    is_train = train_index >= 0
    return ranked.select(
        *df.columns,
        when(is_train, "train").otherwise("test").alias("split"),
        when(is_train, train_index % num_folds).cast("int").alias("fold"),
    )
