"""Skew-resistant equi-joins. Null join keys never match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfspark.storage import checkpoint_rows

# Target output rows per salt, and the maximum number of salts per key per shuffle partition.
ROWS_PER_SALT = 20_000
SALTS_PER_PARTITION = 32

# Maximum number of keys to salt. Any remaining key produces less than 1/10,000 of the output.
MAX_SALTED_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to ``lookup_df``, which has one row per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides
    come directly from a shuffle and no later step relies on their partitioning. A lookup table that
    was just grouped by the key prevents this. Adding the key's hash to the join keys gives the join
    its own partitioning, so it can always be split. A small lookup table is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("key_hash", key_hash)
        .join(lookup_df.withColumn("key_hash", key_hash), ["key_hash", *keys], how)
        .drop("key_hash")
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ids: tuple[str, str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left join two DataFrames, salting keys that are skewed on either or both sides.

    AQE sees a join's input size but not its output row count, so output rows are counted per key
    first. For each skewed key, the larger side is salted by hashing its column in ``ids``, which
    must not be null, and the other side is replicated to every salt.
    """
    right = right.filter(isnotnull(key))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_keys = _find_skewed_keys(
        left, right, key, rows_per_salt, SALTS_PER_PARTITION * num_partitions
    )
    if skewed_keys.filter("multiplies").isEmpty():
        return left.join(right, key, "left")
    # An explicit partition count stops AQE from coalescing small inputs back into one task.
    sides = _add_salt_columns(left, right, key, ids, skewed_keys)
    return join_salted_sides(
        *(side.repartition(num_partitions, key, "salt") for side in sides), key
    )


def salt_join_sides(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ids: tuple[str, str],
    num_partitions: int,
    rows_per_salt: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides as in :func:`salted_left_join`, to persist partitioned by key and ``salt``."""
    right = right.filter(isnotnull(key))
    skewed_keys = _find_skewed_keys(
        left, right, key, rows_per_salt, SALTS_PER_PARTITION * num_partitions
    )
    return _add_salt_columns(left, right, key, ids, skewed_keys)


def join_salted_sides(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join the DataFrames returned by :func:`salt_join_sides`."""
    return (
        left.join(right.withColumn("has_partner", lit(True)), [key, "salt"], "left")
        # A replicated left row always matches in some salt, so drop its unmatched copies.
        .filter(~col("deal_left").eqNullSafe(False) | isnotnull("has_partner")).drop(
            "deal_left", "salt", "has_partner"
        )
    )


def _add_salt_columns(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ids: tuple[str, str],
    skewed_keys: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    def add_salt(df: DataFrame, id_column: str, is_split_side: Column) -> DataFrame:
        num_salts = coalesce("salts", lit(1))
        hashed_salt = when(is_split_side, array(pmod(xxhash64(id_column), num_salts)))
        return (
            df.join(
                broadcast(skewed_keys), col(key).eqNullSafe(col("salted_key")), "left"
            )
            .withColumn(
                "salt", explode(hashed_salt.otherwise(sequence(lit(0), num_salts - 1)))
            )
            .drop("salted_key", "salts", "multiplies")
        )

    (left_id, right_id), split_left = ids, col("deal_left")
    return add_salt(left, left_id, split_left), add_salt(
        right, right_id, ~split_left
    ).drop("deal_left")


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int, max_salts: int
) -> DataFrame:
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    counts = tagged_keys.groupBy(key).agg(
        count_if("is_left").alias("lefts"), count_if(~col("is_left")).alias("rights")
    )
    output_rows = col("lefts").cast("double") * greatest("rights", lit(1))
    num_salts = least(ceil(output_rows / rows_per_salt), greatest("lefts", "rights"))
    return checkpoint_rows(
        counts.filter(output_rows > rows_per_salt)
        .orderBy(output_rows.desc(), key)
        .limit(MAX_SALTED_KEYS)
        .select(
            col(key).alias("salted_key"),
            (col("rights") > 1).alias("multiplies"),
            least(num_salts, lit(max_salts)).alias("salts"),
            (col("lefts") >= col("rights")).alias("deal_left"),
        )
    )
