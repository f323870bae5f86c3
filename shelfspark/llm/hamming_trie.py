"""Link 64-bit fingerprints within a given Hamming distance using a self-join of binary tries.

The join traverses pairs of nodes, accumulates the Hamming distance between their paths, and prunes
a pair as soon as it exceeds the distance budget ``d``.

Spark handles the top levels of the tries. Two fingerprints within distance ``d`` agree on at least
one of ``d + 1`` disjoint bit blocks. Each block therefore gets a trie with its bits at the top, and
at those levels a node only needs to be paired with itself, which amounts to a shuffle by prefix. A
subtree that is still too large for one task, because of near-duplicates or corpus size, is split
recursively on the bits that vary within it. Tasks traverse the remaining levels. No step
introduces false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, count, explode, expr, isnull, lit

from shelfspark.llm.trie_walk import BITS, CompressedTries
from shelfspark.llm.workers import prepare_workers
from shelfspark.operators.joins import lookup_join
from shelfspark.storage import checkpoint_rows

# Subtrees with more leaves are split. This bounds the work per task without affecting results.
MAX_SUBTREE_LEAVES = 1 << 15

# A subtree contains the fingerprints where ``fingerprint & mask == prefix``.
_SUBTREE_KEY = ["mask", "prefix"]
_LEAVES_PER_BATCH = 8192


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, max_leaves: int = MAX_SUBTREE_LEAVES
) -> DataFrame:
    """Return edges ``a, b`` that cluster the distinct values of ``fingerprint``.

    The connected components are the same as if every pair within ``max_distance`` were linked.
    Each task returns a spanning forest of the pairs it finds, so the edge count of a dense cluster
    is roughly linear in its size rather than quadratic.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    prepare_workers(fingerprints_df.sparkSession)
    return (
        _partition_into_subtrees(fingerprints_df, max_distance, max_leaves)
        .repartition(*_SUBTREE_KEY)
        .sortWithinPartitions(*_SUBTREE_KEY, "fingerprint")
        .mapInArrow(partial(_join_subtrees, budget=max_distance), "a bigint, b bigint")
    )


def _partition_into_subtrees(
    fingerprints_df: DataFrame, budget: int, max_leaves: int
) -> DataFrame:
    num_tries = budget + 1
    block_masks = [
        sum(1 << bit for bit in range(offset, BITS, num_tries))
        for offset in range(num_tries)
    ]
    leaves_df = _explode_by_mask(
        fingerprints_df, lit(np.array(block_masks, np.uint64).view(np.int64))
    )
    completed_dfs = []
    while not (
        oversized_df := checkpoint_rows(
            _find_oversized_subtrees(leaves_df, budget, max_leaves)
        )
    ).isEmpty():
        joined_df = checkpoint_rows(lookup_join(leaves_df, oversized_df, _SUBTREE_KEY))
        completed_dfs.append(
            joined_df.filter(isnull("longer_masks")).select(leaves_df.columns)
        )
        leaves_df = _explode_by_mask(joined_df, col("longer_masks"))
    return reduce(DataFrame.union, completed_dfs, leaves_df)


def _explode_by_mask(fingerprints_df: DataFrame, masks: Column) -> DataFrame:
    return fingerprints_df.select(
        "fingerprint", explode(masks).alias("mask")
    ).selectExpr("mask", "fingerprint & mask AS prefix", "fingerprint")


def _find_oversized_subtrees(
    leaves_df: DataFrame, budget: int, max_leaves: int
) -> DataFrame:
    """Return the subtrees to split, each with one extended mask per block of its varying bits."""
    varying_mask = expr("bit_or(fingerprint) ^ bit_and(fingerprint)")
    varying_bits_sql = (
        f"filter(sequence(0, {BITS - 1}), bit -> getbit(varying, bit) = 1)"
    )
    extended_masks_sql = f"""
        transform(sequence(0, {budget}), block -> aggregate(
            filter({varying_bits_sql}, (bit, place) -> place % {budget + 1} = block),
            mask,
            (longer, bit) -> longer | shiftleft(1L, bit)))"""
    return (
        leaves_df.groupBy(*_SUBTREE_KEY)
        .agg(count("*").alias("leaves"), varying_mask.alias("varying"))
        .filter((col("leaves") > max_leaves) & (bit_count("varying") > budget))
        .select(*_SUBTREE_KEY, expr(extended_masks_sql).alias("longer_masks"))
    )


def _join_subtrees(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_subtree(batches):
        # Deduplicate, since splitting two oversized subtrees can produce the same smaller one.
        rows = rows[_differs_from_previous(rows)]
        leaves = rows[:, 2].copy()
        tries = CompressedTries(
            leaves.view(np.uint64), _differs_from_previous(rows[:, :2])
        )
        roots = leaves[tries.lowest_linked(budget)]
        is_linked = roots != leaves
        yield pa.record_batch({"a": roots[is_linked], "b": leaves[is_linked]})


def _rebatch_by_subtree(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted ``mask, prefix, fingerprint`` rows into small arrays of complete subtrees."""
    buffer = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.column_stack([column.to_numpy() for column in batch.columns])
        for start in range(0, len(rows), _LEAVES_PER_BATCH):
            buffer = np.concatenate([buffer, rows[start : start + _LEAVES_PER_BATCH]])
            if last_boundary := np.flatnonzero(_differs_from_previous(buffer[:, :2]))[
                -1
            ]:
                yield buffer[:last_boundary]
                buffer = buffer[last_boundary:]
    if len(buffer):
        yield buffer


def _differs_from_previous(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])
