"""PCA whitening: center embeddings, project onto their principal axes and scale to unit variance.

Spark reduces the centered vectors to a single triangular factor using blockwise QR. Its size
depends only on the number of dimensions, and it has the same singular values and right singular
vectors as the full matrix. Fitting never forms the covariance matrix, because that would lose half
the significant digits of its small eigenvalues.

A vector is *valid* if it is non-empty and has no null, infinite or NaN elements. Vectors whose
length differs from the fitted length are treated as invalid.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    size,
    transform,
    when,
)

from shelfspark import storage
from shelfspark.llm.bidiagonal import (
    EPSILON,
    bidiagonalize,
    right_singular_vectors,
    singular_values,
)
from shelfspark.llm.blockwise_qr import ScatterFactor, as_matrix, compute_scatter_factor
from shelfspark.llm.workers import prepare_workers


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``rows`` vectors whose sum is ``total``.

    ``directions`` has one unit column per component, with its largest-magnitude element positive.
    ``variances`` holds their eigenvalues in descending order, and ``total_variance`` is the trace
    of the covariance matrix. All variances are population variances (divided by ``rows``).
    """

    rows: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, scatter: ScatterFactor, num_components: int | None = None) -> Self:
        """Build a model from the top components, dropping any within rounding error of zero."""
        dimensions = len(scatter.total)
        r_factor = np.zeros((dimensions, dimensions))
        r_factor[: len(scatter.triangle)] = scatter.triangle / np.sqrt(scatter.rows)
        diagonal, superdiagonal, basis = bidiagonalize(r_factor)
        stddevs = singular_values(diagonal, superdiagonal)
        tolerance = (
            16 * dimensions * EPSILON * max(stddevs[0], np.abs(scatter.mean).max())
        )
        top_stddevs = stddevs[stddevs > tolerance][:num_components]
        directions = basis @ right_singular_vectors(
            diagonal, superdiagonal, top_stddevs
        )
        directions *= np.sign(
            directions[np.abs(directions).argmax(axis=0), np.arange(len(top_stddevs))]
        )
        return cls(
            scatter.rows,
            scatter.total,
            directions,
            top_stddevs**2,
            float(stddevs @ stddevs),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a JSON file that :meth:`load` restores at full precision."""
        storage.write_text(
            spark, path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        fields = json.loads(storage.read_text(spark, path))
        arrays = {
            name: np.array(fields[name])
            for name in ("total", "directions", "variances")
        }
        return cls(**fields | arrays)


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-empty with only finite elements. The result is never null."""
    # Spark orders NaN above all values. array_contains returns null on a miss if an element is null.
    is_finite = greatest(array_max(vector), -array_min(vector).cast("double")) < float(
        "inf"
    )
    has_no_null = ~array_contains(vector, lit(float("inf")).cast("float"))
    return coalesce(is_finite & has_no_null, lit(False))


def quantize_vector(vector: Column | str, steps: int) -> Column:
    """Floor each element to integer units of ``1 / steps``, so near-duplicate vectors are equal.

    Values outside the ``bigint`` range are clamped.
    """
    return transform(vector, lambda x: floor(x.cast("double") * steps))


def fit_whitening(
    df: DataFrame, column: str = "embedding", num_components: int | None = None
) -> WhiteningModel:
    """Fit up to ``num_components`` (default: all) on the valid vectors of the most common length.

    Duplicate vectors count every time, so deduplicate first if they should not. Zero-variance
    directions cannot be whitened and are dropped: empty input or a single vector yields no
    components. Components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    if num_components is not None and num_components < 1:
        raise ValueError("components must be positive")
    vectors_df = df.select(df[column].alias("vector")).filter(is_valid_vector("vector"))
    length_counts_df = vectors_df.groupBy(size("vector").alias("length")).count()
    if (
        most_common := length_counts_df.orderBy(desc("count"), desc("length")).first()
    ) is None:
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    valid_df = vectors_df.filter(size("vector") == most_common.length)
    return WhiteningModel.of(
        compute_scatter_factor(valid_df, col("vector"), most_common.length),
        num_components,
    )


def apply_whitening(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add each whitened vector as an array in ``output_column``, or null if the vector is invalid.

    Rows are transformed independently with no shuffle, and all other columns are unchanged.
    """
    dimensions = len(model.total)
    num_components = len(model.variances)
    is_valid = is_valid_vector(df[column]) & (size(df[column]) == dimensions)
    if not num_components:
        return df.withColumn(
            output_column, when(is_valid, array().cast("array<double>"))
        )
    prepare_workers(df.sparkSession)
    mean = model.total / model.rows
    projection = model.directions / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            values = (as_matrix(vectors, dimensions) - mean) @ projection
            ends = (
                np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
                * num_components
            )
            offsets = pa.array(np.r_[0, ends], pa.int32())
            yield pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=vectors.is_null()
            )

    return df.withColumn(
        output_column, whiten(when(is_valid, df[column].cast("array<double>")))
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the max absolute difference between the whitened covariance and the identity matrix.

    This measures numerical error on the training vectors, and drift on new ones. Returns 0 if there
    are no components or no valid vectors.
    """
    if not (num_components := len(model.variances)):
        return 0.0
    vectors_df = df.select(df[column].alias("vector"))
    valid_df = vectors_df.filter(
        is_valid_vector("vector") & (size("vector") == len(model.total))
    )
    scatter = compute_scatter_factor(
        apply_whitening(valid_df, model, "vector"), col("whitened"), num_components
    )
    if scatter is None:
        return 0.0
    covariance = scatter.triangle.T @ scatter.triangle / scatter.rows
    return float(np.abs(covariance - np.eye(num_components)).max())
