"""Tests comparing random forests trained on packed rows with MLlib. All data is synthetic."""

import numpy as np
import pytest

from shelfspark.ml import learners
from shelfspark.ml.trees import forest
from tests import test_packed_trees
from tests.test_packed_trees import fit_packed, probabilities

rows = test_packed_trees.rows


def test_forest_matches_mllib_without_sampling(rows, monkeypatch):
    learner = learners.RANDOM_FOREST.tuned(
        numTrees=2,
        maxDepth=6,
        bootstrap=False,
        featureSubsetStrategy="all",
        minInstancesPerNode=40,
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


def test_sampled_forest_approximates_mllib_and_is_independent_of_task_count(
    rows, monkeypatch, tmp_path
):
    learner = learners.RANDOM_FOREST.tuned(numTrees=60, maxDepth=5)
    models = []
    for num_tasks in (1, 2):
        monkeypatch.setattr(forest, "_MOST_ROWS_PER_TASK", 3000 // num_tasks)
        models.append(fit_packed(learner, rows, monkeypatch))
    models[0].save(model_path := str(tmp_path / "model"))
    actual = probabilities(type(models[0]).load(model_path), rows)
    assert actual == probabilities(models[1], rows)
    expected = probabilities(learner.fit(rows, learners.ClassSizes.of(rows)), rows)
    assert np.corrcoef(actual, expected)[0, 1] > 0.97


def test_bootstrap_counts_are_poisson_with_unit_mean():
    sample_counts = forest._build_sampling_table(1.0, True)
    stats = sample_counts.mean(), sample_counts.var(), (sample_counts == 0).mean()
    assert stats == pytest.approx((1, 1, np.exp(-1)), abs=1e-3)
