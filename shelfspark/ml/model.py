"""Scoring and persistence for a trained classifier, its preprocessor and its metadata."""

import json
from dataclasses import dataclass, field, replace
from functools import cached_property
from posixpath import join
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct, zeroifnull

from shelfspark import storage
from shelfspark.defaults import AS_OF_YEAR, THRESHOLD
from shelfspark.errors import InputError
from shelfspark.functions.literals import create_literal_df
from shelfspark.functions.subjects import LABEL_LEAKAGE_TERMS
from shelfspark.ml.book_stages import Answer, BestsellerProbability, BookFeatures
from shelfspark.ml.features import FEATURE_COLUMNS, derive_features
from shelfspark.ml.preprocessing import Preprocessor
from shelfspark.ml.trees.scoring import BatchedTrees
from shelfspark.operators.numbering import with_positions
from shelfspark.sources.versions import Store, resolve_current_location

type Classifier = LogisticRegressionModel | RandomForestClassificationModel | GBTClassificationModel

_CLASSIFIERS = {
    model_class.__name__: model_class
    for model_class in (
        LogisticRegressionModel,
        RandomForestClassificationModel,
        GBTClassificationModel,
    )
}
_MANIFEST_FILE = "model.json"
_METADATA_FIELDS = (
    "model_name",
    "positive_class",
    "threshold",
    "feature_columns",
    "as_of_year",
    "leak_terms",
    "fit_partitions",
)


@dataclass(frozen=True)
class BookModel:
    """Predicts the probability that a book appears on a bestseller list."""

    preprocessor: Preprocessor
    classifier: Classifier
    model_name: str = "unknown"
    positive_class: str = "bestseller"
    threshold: float = THRESHOLD
    feature_columns: list[str] = field(default_factory=lambda: list(FEATURE_COLUMNS))
    as_of_year: int = AS_OF_YEAR
    leak_terms: list[str] = field(default_factory=lambda: list(LABEL_LEAKAGE_TERMS))
    fit_partitions: int | None = None
    calibration: IsotonicRegressionModel | None = None

    def features(self, books: DataFrame, kept: list[str]) -> DataFrame:
        """Derive features with the training-time settings, passing through the ``kept`` columns."""
        return derive_features(books, kept, self.as_of_year, self.leak_terms)

    def probabilities(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns with the unrounded ``bestseller_probability``."""
        if (probability := self.batched_probability()) is not None:
            return features.withColumn("bestseller_probability", probability).drop(
                *FEATURE_COLUMNS
            )
        is_linear = isinstance(self.classifier, LogisticRegressionModel)
        encode = (
            self.preprocessor.encode
            if is_linear
            else self.preprocessor.encode_for_trees
        )
        predictions = self.classifier.transform(encode(features))
        return BestsellerProbability().transform(predictions).drop("inputs")

    def batched_probability(self) -> Column | None:
        """Return a probability column that scores the features in batches, or None if unsupported."""
        trees = self._batched_trees
        return self.preprocessor.batch_encoder.probability(trees) if trees else None

    @cached_property
    def _batched_trees(self) -> BatchedTrees | None:
        if (
            isinstance(self.classifier, GBTClassificationModel)
            and self.preprocessor.batch_encoder
        ):
            spark = self.preprocessor.categories.entries.sparkSession
            return BatchedTrees.of(spark, self.classifier)
        return None

    def with_probability(self, books: DataFrame) -> DataFrame:
        """Add the unrounded ``bestseller_probability``, leaving the input columns unchanged."""
        nested_df = books.withColumn("record", struct("*"))
        predictions = self.probabilities(self.features(nested_df, ["record"]))
        return predictions.select("record.*", "bestseller_probability")

    def calibrated_on(self, holdout_df: DataFrame) -> Self:
        """Return a copy of this model calibrated against ``actual`` with isotonic regression.

        ``holdout_df`` must contain this model's predictions for books outside its training set.
        """
        isotonic = IsotonicRegression(
            featuresCol="bestseller_probability",
            labelCol="actual",
            predictionCol="calibrated_probability",
        )
        if holdout_df.isEmpty():
            raise InputError("there are no held-out books to calibrate on")
        return replace(self, calibration=isotonic.fit(holdout_df))

    def with_calibration(self, predictions: DataFrame) -> DataFrame:
        """Add ``calibrated_probability`` to unrounded predictions, if the model is calibrated."""
        return (
            predictions
            if self.calibration is None
            else self.calibration.transform(predictions)
        )

    def score(self, books: DataFrame) -> DataFrame:
        """Add the user-facing prediction columns. The threshold is applied before rounding."""
        return self._answer().transform(
            self.with_calibration(self.with_probability(books))
        )

    def as_pipeline(self) -> PipelineModel:
        """Return an MLlib pipeline that scores raw book records like :meth:`score`.

        Its output also includes the ``inputs`` vector and the preprocessed feature columns.
        """
        return PipelineModel(
            [
                BookFeatures(asOfYear=self.as_of_year, leakTerms=self.leak_terms),
                *self.preprocessor.fitted_stages(),
                self.classifier,
                BestsellerProbability(),
                *([self.calibration] if self.calibration else []),
                self._answer(),
            ]
        )

    def _answer(self) -> Answer:
        return Answer(threshold=self.threshold, modelName=self.model_name)

    def explain(self, spark: SparkSession) -> DataFrame:
        """Rank the inputs by absolute ``importance`` or ``coefficient``, largest first.

        Coefficients include the intercept. The weights are joined to the feature name table, which
        is ranked without being collected to the driver.
        """
        feature_names_df = self.preprocessor.named_inputs()
        if isinstance(self.classifier, LogisticRegressionModel):
            weight_column = "coefficient"
            weights = np.append(
                self.classifier.coefficients.toArray(), self.classifier.intercept
            )
            intercept_rows = [{"position": len(weights) - 1, "name": "intercept"}]
            feature_names_df = feature_names_df.union(
                create_literal_df(spark, intercept_rows, "position int, name string")
            )
        else:
            weight_column = "importance"
            weights = self.classifier.featureImportances.toArray()
        nonzero_indices = np.flatnonzero(weights).astype(np.int32)
        weights_df = spark.createDataFrame(
            pa.table({"position": nonzero_indices, "weight": weights[nonzero_indices]})
        )
        joined_df = feature_names_df.join(weights_df, "position", "left").select(
            "position",
            col("name").alias("feature"),
            lit(self.model_name).alias("model"),
            zeroifnull("weight").alias(weight_column),
            F.abs(zeroifnull("weight")).alias("absolute_value"),
        )
        ranked_df = with_positions(
            joined_df, [desc("absolute_value"), "feature", "position"], "place"
        )
        return ranked_df.withColumn("place", expr("int(place + 1)")).drop("position")

    def metadata(self) -> dict:
        """Return the model's metadata, including its name, feature settings and threshold."""
        return {name: getattr(self, name) for name in _METADATA_FIELDS}

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save to ``model_dir``. The manifest is written last and points to the classifier to load."""
        if Store(spark, model_dir).current():
            raise InputError(
                f"{model_dir} is a model store, which takes models only by promotion"
            )
        classifier_dir = storage.new_unique_dir(spark, "classifier", model_dir)
        self.classifier.save(classifier_dir)
        manifest = self.metadata() | {
            "classifier": {
                "kind": type(self.classifier).__name__,
                "folder": classifier_dir.rpartition("/")[2],
            },
            "preprocessor": self.preprocessor.save(spark, model_dir),
        }
        if self.calibration is not None:
            calibration_dir = storage.new_unique_dir(spark, "calibration", model_dir)
            self.calibration.save(calibration_dir)
            manifest["calibration"] = calibration_dir.rpartition("/")[2]
        storage.write_text(
            spark, join(model_dir, _MANIFEST_FILE), json.dumps(manifest, indent=2)
        )

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a complete model or is a store that serves one."""
        return (
            _read_manifest(spark, resolve_current_location(spark, model_dir))
            is not None
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model or a store's current version, using defaults for missing metadata."""
        model_dir = resolve_current_location(spark, model_dir)
        if (manifest := _read_manifest(spark, model_dir)) is None:
            raise InputError(f"there is no saved model in {model_dir}; train one first")
        classifier_metadata = manifest["classifier"]
        calibration_dir = manifest.get("calibration")
        return cls(
            Preprocessor.load(spark, model_dir, manifest["preprocessor"]),
            _CLASSIFIERS[classifier_metadata["kind"]].load(
                join(model_dir, classifier_metadata["folder"])
            ),
            calibration=calibration_dir
            and IsotonicRegressionModel.load(join(model_dir, calibration_dir)),
            **{
                name: manifest[name]
                for name in _METADATA_FIELDS
                if manifest.get(name) is not None
            },
        )


def _read_manifest(spark: SparkSession, model_dir: str) -> dict | None:
    """Read the manifest, returning None if it is missing or was only partially written."""
    manifest_path = join(model_dir, _MANIFEST_FILE)
    if not storage.exists(spark, manifest_path):
        return None
    try:
        return json.loads(storage.read_text(spark, manifest_path))
    except json.JSONDecodeError:
        return None
