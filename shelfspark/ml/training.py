"""Train/test splitting, model fitting and evaluation for labeled books."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfspark.defaults import AS_OF_YEAR, NUM_FOLDS, SEED, TEST_FRACTION
from shelfspark.functions.subjects import LABEL_LEAKAGE_TERMS
from shelfspark.ml.features import LABEL, derive_features
from shelfspark.ml.learners import MIN_ROWS_PER_TASK, ClassSizes, Learner
from shelfspark.ml.metrics import METRICS, binary_metrics
from shelfspark.ml.model import BookModel
from shelfspark.ml.preprocessing import Preprocessor
from shelfspark.operators.sampling import stratified_split
from shelfspark.storage import checkpoint_rows, stored

# Above this many rows, a task's binned copy of the data puts pressure on executor memory.
MAX_ROWS_PER_TASK = 500_000


def fit_partitions(row_count: int, min_rows_per_task: int = MIN_ROWS_PER_TASK) -> int:
    """Return the number of partitions to use for training.

    Partition count and size both scale with the square root of the row count, up to the size cap.
    MLlib seeds its sampling per partition, so this must not depend on the cluster.
    """
    balanced_count = math.ceil(math.sqrt(row_count / min_rows_per_task))
    return max(balanced_count, math.ceil(row_count / MAX_ROWS_PER_TASK), 1)


def repartition_deterministically(
    df: DataFrame, num_partitions: int, id_columns: Sequence[str]
) -> DataFrame:
    """Hash-partition by the ID columns and sort each partition so that training is reproducible."""
    return df.repartition(num_partitions, *id_columns).sortWithinPartitions(*id_columns)


@dataclass(frozen=True)
class TrainingSet:
    """Training data, encoded once for all learners, and the preprocessor fitted on it."""

    preprocessor: Preprocessor
    encoded: DataFrame
    sizes: ClassSizes
    as_of_year: int
    leak_terms: Sequence[str]

    @classmethod
    def of_features(
        cls,
        features_df: DataFrame,
        id_column: str,
        as_of_year: int,
        leak_terms: Sequence[str],
    ) -> Self:
        """Build from materialized features derived with ``as_of_year`` and ``leak_terms``."""
        sizes = ClassSizes.of(features_df)
        preprocessor = Preprocessor.fit(features_df)
        encoded_df = preprocessor.encode(features_df).selectExpr(
            f"{id_column} AS id", LABEL, "inputs"
        )
        encoded_df = checkpoint_rows(
            repartition_deterministically(
                encoded_df, fit_partitions(sizes.rows), ["id", LABEL]
            )
        )
        return cls(preprocessor, encoded_df, sizes, as_of_year, leak_terms)

    @classmethod
    def of_books(
        cls,
        labeled: DataFrame,
        id_column: str = "row_id",
        as_of_year: int = AS_OF_YEAR,
        leak_terms: Sequence[str] = LABEL_LEAKAGE_TERMS,
    ) -> Self:
        """Build a training set from all labeled books, with no holdout."""
        features_df = derive_features(
            labeled, [id_column, LABEL], as_of_year, leak_terms
        )
        return cls.of_features(
            stored(features_df, "features"), id_column, as_of_year, leak_terms
        )

    def fit(self, learner: Learner) -> BookModel:
        """Fit one learner. The result is deterministic regardless of cluster size or load."""
        train_df = self.encoded
        num_partitions = fit_partitions(self.sizes.rows, learner.fewest_rows_per_task)
        if num_partitions != fit_partitions(self.sizes.rows):
            train_df = repartition_deterministically(
                train_df, num_partitions, ["id", LABEL]
            )
        return BookModel(
            self.preprocessor,
            learner.fit(train_df, self.sizes),
            learner.name,
            as_of_year=self.as_of_year,
            leak_terms=list(self.leak_terms),
            fit_partitions=num_partitions,
        )


@dataclass(frozen=True)
class Experiment:
    """Labeled books and their features, split into a test set and cross-validation folds."""

    features: DataFrame
    id_column: str
    folds: int
    as_of_year: int
    leak_terms: Sequence[str]
    labeled: DataFrame

    @classmethod
    def of(
        cls,
        labeled: DataFrame,
        id_column: str = "row_id",
        test_fraction: float = TEST_FRACTION,
        folds: int = NUM_FOLDS,
        seed: int = SEED,
        as_of_year: int = AS_OF_YEAR,
        leak_terms: Sequence[str] = LABEL_LEAKAGE_TERMS,
    ) -> Self:
        """Derive features and apply a stratified split. ``id_column`` must be unique per class."""
        features_df = derive_features(
            labeled, [id_column, LABEL], as_of_year, leak_terms
        )
        split_df = stratified_split(
            features_df, [LABEL], id_column, test_fraction, folds, seed
        )
        return cls(
            stored(split_df, "features"),
            id_column,
            folds,
            as_of_year,
            leak_terms,
            labeled,
        )

    def training_set(
        self, held_out_fold: int | None = None, condition: str = "true"
    ) -> TrainingSet:
        """Build a training set from training rows matching ``condition``, minus the held-out fold.

        Only these rows are used for fitting, including the preprocessor.
        """
        train_df = self.features.filter("split = 'train'").filter(condition)
        if held_out_fold is not None:
            train_df = train_df.filter(col("fold") != held_out_fold)
        return TrainingSet.of_features(
            train_df, self.id_column, self.as_of_year, self.leak_terms
        )

    def predictions(
        self, model: BookModel, condition: Column | None = None
    ) -> DataFrame:
        """Return the model's predictions for all rows, or for those matching ``condition``."""
        features_df = self._features_for(model)
        features_df = (
            features_df if condition is None else features_df.filter(condition)
        )
        probability = col("bestseller_probability")
        return model.probabilities(features_df).select(
            self.id_column,
            lit(model.model_name).alias("model"),
            "split",
            "fold",
            col(LABEL).alias("actual"),
            (probability >= model.threshold).cast("int").alias("predicted"),
            probability,
        )

    def evaluate(self, model: BookModel) -> dict[str, float | None]:
        """Return the train and test row counts, and the model's metrics on the test set."""
        split_counts = dict(self.features.groupBy("split").count().collect())
        predictions_df = self.predictions(model, col("split") == "test")
        scores = binary_metrics(checkpoint_rows(predictions_df)).first()
        return {
            "train_rows": split_counts.get("train", 0),
            "test_rows": split_counts.get("test", 0),
            **{metric: scores[metric] if scores else None for metric in METRICS},
        }

    def _features_for(self, model: BookModel) -> DataFrame:
        """Return features, recomputed if the model's ``as_of_year`` or ``leak_terms`` differ."""
        if (model.as_of_year, model.leak_terms) == (
            self.as_of_year,
            list(self.leak_terms),
        ):
            return self.features
        join_keys = [self.id_column, LABEL]
        split_df = self.features.select(*join_keys, "split", "fold")
        return model.features(self.labeled, join_keys).join(split_df, join_keys)
