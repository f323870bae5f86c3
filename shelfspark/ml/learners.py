"""The four candidate classifiers for model selection."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from shelfspark.defaults import SEED
from shelfspark.errors import InputError
from shelfspark.ml.features import LABEL
from shelfspark.ml.trees.blocks import NUM_CODES
from shelfspark.ml.trees.boosting import fit_boosting
from shelfspark.ml.trees.forest import fit_forest

# Fitting makes hundreds of cheap passes. Below this size, task scheduling overhead dominates.
MIN_ROWS_PER_TASK = 10_000

# Deeper trees did not improve cross-validation scores on 2,000 books. Retune for larger datasets.
FOREST_DEPTH = 8

# Packing has little benefit up to this row count, so tree models are fitted with MLlib.
MOST_UNPACKED_ROWS = 50_000

_PACKED_FIT_FUNCTIONS = {
    GBTClassifier: fit_boosting,
    RandomForestClassifier: fit_forest,
}


@dataclass(frozen=True)
class ClassSizes:
    """Training row counts per class, used to compute ``(negative, positive)`` class weights."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Count the rows per class, raising ``InputError`` if either class is missing."""
        sizes = cls(
            *rows.agg(*(count_if(col(LABEL) == label) for label in (0, 1))).first()
        )
        if not (sizes.negatives and sizes.positives):
            raise InputError(
                f"training needs both classes, but has {sizes.positives} listed books"
                f" and {sizes.negatives} negatives"
            )
        return sizes

    @property
    def rows(self) -> int:
        """The total row count across both classes."""
        return self.negatives + self.positives

    def equal_weights(self) -> tuple[float, float]:
        """Return a weight of 1 for both classes."""
        return 1.0, 1.0

    def ratio_weights(self) -> tuple[float, float]:
        """Return weights that scale the positives to match the total weight of the negatives."""
        return 1.0, self.negatives / self.positives

    def balanced_weights(self) -> tuple[float, float]:
        """Return weights that give each class a total weight of half the row count."""
        return self.rows / (2 * self.negatives), self.rows / (2 * self.positives)


@dataclass(frozen=True)
class Learner:
    """A named MLlib classifier with its hyperparameters and class weighting strategy.

    ``l2`` is the L2 regularization strength. The penalty, ``l2`` times half the sum of squared
    coefficients, is relative to the loss summed over all rows.
    """

    name: str
    classifier: type
    weights: Callable[[ClassSizes], tuple[float, float]]
    settings: dict[str, Any] = field(default_factory=dict)
    l2: float | None = None
    fewest_rows_per_task: int = MIN_ROWS_PER_TASK

    def tuned(self, **settings: Any) -> Self:
        """Return a copy with the given MLlib parameters overridden."""
        return replace(self, settings=self.settings | settings)

    def with_forest_depth(self, depth: int | None) -> Self:
        """Override ``maxDepth`` for a random forest if ``depth`` is set; otherwise return self."""
        is_forest = self.classifier is RandomForestClassifier
        return self.tuned(maxDepth=depth) if is_forest and depth is not None else self

    def fit(self, encoded: DataFrame, sizes: ClassSizes) -> Model:
        """Fit the classifier on a DataFrame with ``inputs`` and label columns."""
        neg_weight, pos_weight = self.weights(sizes)
        weighted_df = encoded.withColumn(
            "weight", when(col(LABEL) == 1, pos_weight).otherwise(neg_weight)
        )
        params = dict(self.settings)
        if self.l2 is not None:
            # MLlib's regParam is relative to the mean loss, so divide by the total weight.
            params["regParam"] = self.l2 / (
                neg_weight * sizes.negatives + pos_weight * sizes.positives
            )
        estimator = self.classifier(
            featuresCol="inputs", labelCol=LABEL, weightCol="weight", **params
        )
        if sizes.rows > MOST_UNPACKED_ROWS and _supports_packed_fit(estimator):
            return _PACKED_FIT_FUNCTIONS[type(estimator)](
                estimator, weighted_df, (neg_weight, pos_weight)
            )
        return estimator.fit(weighted_df)


def _supports_packed_fit(estimator: Estimator) -> bool:
    """Return whether :mod:`shelfspark.ml.trees` supports all of the estimator's parameters."""
    if type(estimator) is RandomForestClassifier and (
        estimator.getImpurity().lower() != "gini"
        or estimator.getFeatureSubsetStrategy().lower() == "auto"
    ):
        return False
    return (
        type(estimator) in _PACKED_FIT_FUNCTIONS
        and estimator.getMaxBins() <= NUM_CODES
        and estimator.getMaxDepth() > 0
        and not estimator.getMinWeightFractionPerNode()
        and "validationIndicatorCol"
        not in {param.name for param in estimator.extractParamMap()}
    )


LOGISTIC = Learner(
    "baseline_logistic_regression",
    LogisticRegression,
    ClassSizes.balanced_weights,
    {"maxIter": 1000, "tol": 1e-5, "standardization": False},
    l2=1.0,
)

RANDOM_FOREST = Learner(
    "random_forest",
    RandomForestClassifier,
    ClassSizes.ratio_weights,
    {
        "numTrees": 400,
        "maxDepth": FOREST_DEPTH,
        "minInstancesPerNode": 3,
        "featureSubsetStrategy": "sqrt",
        "cacheNodeIds": True,
        "seed": SEED,
    },
    # Use smaller tasks: a forest makes few passes, but each evaluates every tree for every row.
    fewest_rows_per_task=250,
)

GRADIENT_BOOSTING = Learner(
    "gradient_boosting",
    GBTClassifier,
    ClassSizes.equal_weights,
    {"maxIter": 250, "stepSize": 0.05, "maxDepth": 3, "seed": SEED},
)

WEIGHTED_BOOSTING = Learner(
    "weighted_boosting",
    GBTClassifier,
    ClassSizes.ratio_weights,
    {
        "maxIter": 300,
        "stepSize": 0.05,
        "maxDepth": 3,
        "subsamplingRate": 0.85,
        "featureSubsetStrategy": "0.85",
        "seed": SEED,
    },
)

LEARNERS = (LOGISTIC, RANDOM_FOREST, GRADIENT_BOOSTING, WEIGHTED_BOOSTING)
