"""Tests comparing boosted trees trained on packed rows with MLlib. All data is synthetic."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from shelfspark.ml import learners
from shelfspark.ml.features import LABEL
from shelfspark.ml.trees import blocks, boosting
from shelfspark.storage import checkpoint_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    numeric = rng.normal(size=(3000, 4))
    flags = rng.random((3000, 12)) < 0.2
    inputs = np.hstack([numeric, np.zeros((3000, 1)), flags])
    signal = numeric[:, 0] + numeric[:, 1] * flags[:, 0] + flags[:, 1]
    labels = signal + rng.normal(size=3000) > 1
    vectors = (Vectors.sparse(17, np.flatnonzero(row), row[row != 0]) for row in inputs)
    rdd = spark.sparkContext.parallelize(
        list(zip(labels.astype(int).tolist(), vectors)), 2
    )
    return checkpoint_rows(spark.createDataFrame(rdd, [LABEL, "inputs"]))


def fit_packed(learner, df, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(learners, "MOST_UNPACKED_ROWS", 0)
        patch.setattr(blocks, "MOST_BLOCK_ROWS", 1000)
        patch.setattr(learner.classifier, "fit", None)
        return learner.fit(df, learners.ClassSizes.of(df))


def probabilities(model, df) -> list[float]:
    return [
        row.probability[1]
        for row in model.transform(df).select("probability").collect()
    ]


def test_boosting_matches_mllib_without_sampling(rows, monkeypatch):
    learner = learners.WEIGHTED_BOOSTING.tuned(
        maxIter=7,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        minInstancesPerNode=20,
    )
    expected = learner.fit(rows, learners.ClassSizes.of(rows))
    actual = fit_packed(learner, rows, monkeypatch)
    assert probabilities(actual, rows) == pytest.approx(
        probabilities(expected, rows), abs=1e-9
    )
    assert list(actual.featureImportances) == pytest.approx(
        list(expected.featureImportances)
    )
    assert actual.totalNumNodes == expected.totalNumNodes
    assert actual.getMaxDepth() == expected.getMaxDepth()


def test_sampled_boosting_is_independent_of_task_count(rows, monkeypatch, tmp_path):
    learner = learners.WEIGHTED_BOOSTING.tuned(maxIter=3)
    models = []
    for num_tasks in (1, 2):
        monkeypatch.setattr(boosting, "_MOST_ROWS_PER_TASK", 3000 // num_tasks)
        models.append(fit_packed(learner, rows, monkeypatch))
    models[0].save(model_path := str(tmp_path / "model"))
    actual = probabilities(type(models[0]).load(model_path), rows)
    assert actual == probabilities(models[1], rows)
    assert np.corrcoef(actual, [row[LABEL] for row in rows.collect()])[0, 1] > 0.5
