"""Tune the depth and number of boosted trees on a validation fold, and measure overfitting.

Boosting is additive, so a smaller ensemble is a prefix of a larger one. Each depth is therefore
fitted once with the largest requested tree count, then truncated for the other counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    greatest,
    least,
    lit,
    log,
    row_number,
    when,
)

from shelfspark.errors import InputError
from shelfspark.ml.book_stages import BestsellerProbability
from shelfspark.ml.features import LABEL
from shelfspark.ml.learners import Learner
from shelfspark.ml.model import BookModel
from shelfspark.ml.selection import concurrent_fits
from shelfspark.ml.training import Experiment
from shelfspark.session import run_concurrently

VALIDATION_FOLD = 0

# Clip probabilities this far from 0 and 1 to keep the log loss finite.
_EPSILON = 1e-15


class Hyperparameters(NamedTuple):
    """The maximum depth and tree count of a boosted model."""

    max_depth: int
    trees: int


def fit_param_grid(
    experiment: Experiment,
    learner: Learner,
    depths: Sequence[int],
    tree_counts: Sequence[int],
) -> dict[Hyperparameters, BookModel]:
    """Return a model per grid point, fitted only on training rows outside the validation fold."""
    if learner.classifier is not GBTClassifier:
        raise InputError(f"{learner.name} is not a boosted model")
    if not depths or not tree_counts or min(*depths, *tree_counts) < 1:
        raise InputError(
            "give at least one depth and one number of trees, all of them positive"
        )
    spark, depths = experiment.features.sparkSession, sorted(set(depths), reverse=True)
    train_set = experiment.training_set(VALIDATION_FOLD)
    full_learner = learner.tuned(maxIter=max(tree_counts))
    fit_tasks = (
        partial(train_set.fit, full_learner.tuned(maxDepth=depth)) for depth in depths
    )
    models = run_concurrently(spark, *fit_tasks, limit=concurrent_fits(train_set))
    return {
        Hyperparameters(depth, num_trees): replace(
            model, classifier=truncate_ensemble(spark, model.classifier, num_trees)
        )
        for depth, model in zip(depths, models)
        for num_trees in tree_counts
    }


def truncate_ensemble(
    spark: SparkSession, model: GBTClassificationModel, num_trees: int
) -> GBTClassificationModel:
    """Return a model of the first ``num_trees`` trees, via the JVM as PySpark has no such API."""
    jvm, java_model = spark._jvm, model._java_obj
    mllib = jvm.org.apache.spark.ml

    def copy_prefix(array, element_type):
        prefix = spark.sparkContext._gateway.new_array(element_type, num_trees)
        jvm.System.arraycopy(array, 0, prefix, 0, num_trees)
        return prefix

    truncated = GBTClassificationModel(
        mllib.classification.GBTClassificationModel(
            model.uid,
            copy_prefix(
                java_model.trees(), mllib.regression.DecisionTreeRegressionModel
            ),
            copy_prefix(java_model.treeWeights(), jvm.double),
            model.numFeatures,
        )
    )
    return model._copyValues(truncated, {model.maxIter: num_trees})


def score_param_grid(
    experiment: Experiment, models: Mapping[Hyperparameters, BookModel]
) -> DataFrame:
    """Return each book's ``role``, ``actual`` and ``probability`` per grid point, in one pass.

    Each model uses its standalone scoring path, so a saved model reproduces its metrics exactly.
    """
    col_names = {
        (depth, num_trees): f"probability_{depth}_{num_trees}"
        for depth, num_trees in models
    }
    batched_cols = {
        col_names[params]: probability
        for params, model in models.items()
        if (probability := model.batched_probability()) is not None
    }
    preprocessor = next(iter(models.values())).preprocessor
    scored_df = preprocessor.encode(experiment.features.withColumns(batched_cols))
    stack_args = []
    for (depth, num_trees), model in models.items():
        if (col_name := col_names[depth, num_trees]) not in batched_cols:
            scored_df = BestsellerProbability().transform(
                model.classifier.transform(scored_df)
            )
            scored_df = scored_df.withColumnRenamed("bestseller_probability", col_name)
        stack_args.append(f"{depth:d}, {num_trees:d}, {col_name}")
    return scored_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (max_depth, trees, probability)",
        experiment.id_column,
        f"CASE WHEN split = 'test' THEN 'test' WHEN fold = {VALIDATION_FOLD} THEN 'validate'"
        " ELSE 'fit' END AS role",
        f"{LABEL} AS actual",
    ).select(
        *Hyperparameters._fields, experiment.id_column, "role", "actual", "probability"
    )


def losses(scored_df: DataFrame) -> DataFrame:
    """Compute the mean log loss by role and the generalization ``gap`` for each grid point.

    ``selected`` marks the lowest validation loss, with ties broken by fewest trees, then by
    lowest depth.
    """
    clipped = greatest(least("probability", lit(1 - _EPSILON)), lit(_EPSILON))
    loss = -log(when(col("actual") == 1, clipped).otherwise(1 - clipped))
    losses_df = scored_df.groupBy(*Hyperparameters._fields).agg(
        *(
            avg(when(col("role") == role, loss)).alias(f"{role}_loss")
            for role in ("fit", "validate", "test")
        )
    )
    rank_window = Window.orderBy(asc_nulls_last("validate_loss"), "trees", "max_depth")
    return losses_df.withColumns(
        {
            "gap": col("validate_loss") - col("fit_loss"),
            "selected": row_number().over(rank_window) == 1,
        }
    )
