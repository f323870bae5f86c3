"""The fitted preprocessing stages fused into one step over Arrow batches.

Run separately, the stages pass each row through several interpreted array functions, a join per
categorical feature and JSON. At low cardinality, a task can use vectorized batch lookups instead.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfspark.ml.features import NAME_FEATURES, SUBJECT_FEATURE
from shelfspark.ml.stages.categories import OTHER
from shelfspark.ml.trees.scoring import BatchedTrees


@dataclass(frozen=True)
class BatchEncoder:
    """Encodes numeric features, categories and subjects, in that order, as a feature vector."""

    scaling: dict[str, dict[str, float]]
    categories: dict[str, list[bytes]]
    subjects: list[bytes]

    def size(self) -> int:
        """Return the length of the feature vector."""
        return (
            len(self.scaling)
            + sum(map(len, self.categories.values()))
            + len(self.subjects)
        )

    def vector(self, dense: bool = False) -> Column:
        """Encode each row's derived features as an MLlib vector."""
        feature_names = [*self.scaling, *self.categories, SUBJECT_FEATURE]
        to_vectors = _to_dense_vectors if dense else _to_sparse_vectors

        @arrow_udf(VectorUDT())
        def encode(*columns: pa.Array) -> pa.Array:
            return to_vectors(*self._inputs(dict(zip(feature_names, columns))))

        return encode(*feature_names)

    def probability(self, trees: BatchedTrees) -> Column:
        """Encode and score derived features in one UDF, so encoded vectors stay in the worker."""
        feature_names = [*self.scaling, *self.categories, SUBJECT_FEATURE]

        @arrow_udf("double")
        def score(*columns: pa.Array) -> pa.Array:
            numbers, is_held = self._inputs(dict(zip(feature_names, columns)))

            def get_input_column(index: int) -> np.ndarray:
                return (numbers if index < len(self.scaling) else is_held)[:, index]

            return pa.array(trees.probabilities(get_input_column, len(is_held)))

        return score(*feature_names)

    def _inputs(self, features: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's standardized numbers and a mask of its active slots (numeric or 1)."""
        subjects = features[SUBJECT_FEATURE]
        numbers = np.empty((len(self.scaling), len(subjects)))
        for scaled, (name, stats) in zip(numbers, self.scaling.items()):
            raw = (
                features[name]
                .cast(pa.float64(), safe=False)
                .to_numpy(zero_copy_only=False)
            )
            imputed = np.where(np.isnan(raw), stats["fill"], raw)
            scaled[:] = (imputed - stats["mean"]) / (stats["std"] or 1.0)

        is_held = np.zeros((len(subjects), self.size()), bool)
        offset = len(numbers)
        is_held[:, :offset] = True
        for name, values in self.categories.items():
            has_other = name in NAME_FEATURES and OTHER.encode() in values
            unseen_index = values.index(OTHER.encode()) if has_other else -1
            indices = _lookup_indices(features[name], values, unseen_index)
            is_held[indices >= 0, offset + indices[indices >= 0]] = True
            offset += len(values)
        indices = _lookup_indices(subjects.flatten(), self.subjects)
        row_idx = np.arange(len(subjects)).repeat(
            subjects.value_lengths().fill_null(0).to_numpy()
        )
        is_held[row_idx[indices >= 0], offset + indices[indices >= 0]] = True
        return numbers.T, is_held


def _lookup_indices(
    texts: pa.Array, values: list[bytes], unseen_index: int = -1
) -> np.ndarray:
    indices = pc.index_in(
        texts.cast(pa.large_binary()), pa.array(values, pa.large_binary())
    )
    return indices.fill_null(unseen_index).to_numpy()


def _to_sparse_vectors(numbers: np.ndarray, is_held: np.ndarray) -> pa.Array:
    num_rows, size = is_held.shape
    row_idx, col_idx = np.divmod(np.flatnonzero(is_held), size)
    offsets = np.searchsorted(row_idx, np.arange(num_rows + 1)).astype(np.int32)
    values = np.ones(len(col_idx))
    values[col_idx < numbers.shape[1]] = numbers.ravel()
    fields = {
        "type": np.zeros(num_rows, np.int8),
        "size": np.full(num_rows, size, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, col_idx.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.record_batch(fields).to_struct_array()


def _to_dense_vectors(numbers: np.ndarray, is_held: np.ndarray) -> pa.Array:
    num_rows, size = is_held.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * size
    values = is_held.astype(float)
    values[:, : numbers.shape[1]] = numbers
    fields = {
        "type": np.ones(num_rows, np.int8),
        "size": pa.nulls(num_rows, pa.int32()),
        "indices": pa.nulls(num_rows, pa.list_(pa.int32())),
        "values": pa.ListArray.from_arrays(offsets, values.ravel()),
    }
    return pa.record_batch(fields).to_struct_array()
