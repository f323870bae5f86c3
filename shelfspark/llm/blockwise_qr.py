"""Compute the R factor of the centered QR factorization of any number of vectors in one pass.

Based on Demmel et al., "Communication-optimal parallel and sequential QR and LU factorizations"
(2012). Each block is centered on its own mean. When two blocks are merged, an extra row corrects
for the difference between their means, so no product is ever formed from uncentered values.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from shelfspark.llm.workers import prepare_workers

# Maximum number of R factors remaining after each level of the tree reduction.
_R_FACTORS_PER_LEVEL = (1024, 32, 1)

_R_FACTOR_SCHEMA = (
    "origin int, rows bigint, total array<double>, triangle array<double>"
)


class ScatterFactor(NamedTuple):
    """Row count, column sums and R factor. For the centered rows ``C``, ``C.T @ C = R.T @ R``."""

    rows: int
    total: np.ndarray
    triangle: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Self:
        """Factor a block of one or more rows."""
        # Subtract the first row so that constant columns are exactly zero, regardless of magnitude.
        offsets = block - block[0]
        centered = offsets - offsets.mean(axis=0)
        return cls(len(block), block.sum(axis=0), np.linalg.qr(centered, mode="r"))

    @property
    def mean(self) -> np.ndarray:
        """The mean of the rows."""
        return self.total / self.rows

    def merge(self, other: Self) -> Self:
        """Return the combined factorization of both sets of rows."""
        row_count = self.rows + other.rows
        mean_correction = math.sqrt(self.rows * other.rows / row_count) * (
            self.mean - other.mean
        )
        stacked = np.vstack([self.triangle, other.triangle, mean_correction])
        return ScatterFactor(
            row_count, self.total + other.total, np.linalg.qr(stacked, mode="r")
        )


def compute_scatter_factor(
    df: DataFrame, vector: Column, dimensions: int
) -> ScatterFactor | None:
    """Factor a column of finite vectors of length ``dimensions``; return None for empty input.

    Only R factors are shuffled. A task holds one block and two factors; one factor is collected.
    """
    prepare_workers(df.sparkSession)
    blocks = df.select(
        spark_partition_id().alias("origin"), vector.cast("array<double>")
    )
    factors = blocks.mapInArrow(partial(_factor_blocks, dimensions), _R_FACTOR_SCHEMA)
    for count in _R_FACTORS_PER_LEVEL:
        shuffled = factors.withColumn("origin", col("origin") % count).repartition(
            "origin"
        )
        factors = shuffled.sortWithinPartitions("origin").mapInArrow(
            _merge_r_factors, _R_FACTOR_SCHEMA
        )
    return next(
        (factor for _, factor in _decode_factors(factors.toArrow().to_batches())), None
    )


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert an Arrow array to a matrix with one row per non-null vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _factor_blocks(
    dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _merged(
        (batch[0][0].as_py(), ScatterFactor.of(as_matrix(batch[1], dimensions)))
        for batch in batches
        if len(batch)
    )


def _merge_r_factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merged(_decode_factors(batches))


def _merged(factors: Iterator[tuple[int, ScatterFactor]]) -> Iterator[pa.RecordBatch]:
    if (first := next(factors, None)) is None:
        return
    origin, initial = first
    row_count, total, r_factor = reduce(
        ScatterFactor.merge, (factor for _, factor in factors), initial
    )
    columns = [pa.array([origin], pa.int32()), [row_count], [total], [r_factor.ravel()]]
    yield pa.record_batch(columns, names=["origin", "rows", "total", "triangle"])


def _decode_factors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, ScatterFactor]]:
    for batch in batches:
        for origin, row_count, total, r_factor in zip(*batch.columns):
            matrix = r_factor.values.to_numpy().reshape(-1, len(total))
            yield origin.as_py(), ScatterFactor(
                row_count.as_py(), total.values.to_numpy(), matrix
            )
