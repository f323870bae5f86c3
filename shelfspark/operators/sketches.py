"""Probabilistic sketches for tables too large to profile exactly every day."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

# Per-task sketches are first merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 1024

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# 24 bits per key, with 7 bits set in a single word, give a false positive rate of about 0.1%.
_BLOOM_BITS_PER_KEY = 24
_BLOOM_HASHES = 7


def estimate_distinct_counts(
    df: DataFrame, group_key: str, columns: Mapping[str, str], total_label: str
) -> DataFrame:
    """Compute ``row_count`` and approximate distinct non-null counts, per group and overall.

    ``columns`` maps output names to input columns. The ``total_label`` row merges the per-group
    HyperLogLog sketches, so each value is hashed only once.
    """

    def build_sketch(column: str) -> Column:
        # Hash first because the sketch would otherwise ignore empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_PRECISION)

    partial_sketches = (
        _with_merge_group(df)
        .groupBy(group_key, "lane")
        .agg(
            count("*").alias("row_count"),
            *(build_sketch(column).alias(name) for name, column in columns.items()),
        )
    )
    merge_exprs = [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in columns),
    ]
    group_sketches = partial_sketches.groupBy(group_key).agg(*merge_exprs)
    total_sketches = group_sketches.agg(lit(total_label).alias(group_key), *merge_exprs)
    estimates = {name: hll_sketch_estimate(name) for name in columns}
    return group_sketches.unionByName(total_sketches).withColumns(estimates)


def frequent_items(
    df: DataFrame, column: str, min_support: float, max_error: float
) -> DataFrame:
    """Return ``item, estimate, total`` for values making up at least ``min_support`` of a column.

    Estimates are within ``max_error * total`` of the true count, and no value with a frequency
    below ``min_support - max_error`` is reported. Each task emits one fixed-size sketch, regardless
    of cardinality.
    """
    # The error of a frequent-items sketch with m counters is at most 3.5 / m of the total.
    num_counters = math.ceil(3.5 / (max_error / 2))
    max_items = math.ceil(1 / (min_support - max_error))
    partial_sketches = (
        _with_merge_group(df.filter(isnotnull(column)))
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate({column}, {num_counters}) AS sketch"),
            count("*").alias("n"),
        )
    )
    merge_expr = f"approx_top_k_combine(sketch, {num_counters})"
    # Group by a constant because a global merge fails on empty input.
    top_items = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_estimate({merge_expr}, {max_items}) AS top"),
        F.sum("n").alias("total"),
    )
    items = top_items.select(inline("top").alias("item", "estimate"), "total")
    return items.filter(col("estimate") >= col("total") * (min_support - max_error / 2))


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _MERGE_GROUPS)


def flag_with_bloom_filter(
    probes: DataFrame, members: DataFrame, key: str, capacity: int, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true for all probe keys in ``members`` and for rare false positives.

    ``capacity`` is the expected number of distinct members. The Bloom filter is a table of 64-bit
    words, with each key mapped to a single word. Spark broadcasts a small filter and otherwise uses
    a shuffle join on the word index, so no node has to hold all of it. Probes should be distinct.
    """
    num_words = max(1, math.ceil(capacity * _BLOOM_BITS_PER_KEY / 64))
    word_index = pmod(xxhash64(key), lit(num_words)).alias("word")
    mask = _bloom_bits(key)
    bloom_filter = members.groupBy(word_index).agg(bit_or(mask).alias("set_bits"))
    joined_df = probes.select("*", word_index).join(bloom_filter, "word", "left")
    return joined_df.select(
        *probes.columns,
        mask.bitwiseAND(col("set_bits")).eqNullSafe(mask).alias(flag_column),
    )


def _bloom_bits(key: str) -> Column:
    digest = xxhash64(lit("bits"), key)
    mask = lit(0).cast("bigint")
    for i in range(_BLOOM_HASHES):
        bit_index = shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    return mask
