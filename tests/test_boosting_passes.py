"""Tests for the cost of gradient boosting training passes. All rows are synthetic."""

import gc

import numpy as np
import pytest

from shelfspark.ml import learners
from shelfspark.ml.trees import boosting
from shelfspark.ml.trees.blocks import Block
from shelfspark.ml.trees.growth import SplitCriteria, Tree
from tests import test_packed_trees
from tests.test_packed_trees import fit_packed, probabilities

rows = test_packed_trees.rows


def test_training_pass_freezes_gc_on_workers(spark):
    rdd = spark.sparkContext.parallelize(range(2), 2)
    assert boosting._total(rdd.map(lambda _: gc.get_freeze_count() > 50_000)) == 2


@pytest.mark.parametrize(
    ("learner", "saved"),
    [(learners.GRADIENT_BOOSTING, 10), (learners.WEIGHTED_BOOSTING, 1)],
)
def test_speculative_splits_save_passes_without_changing_model(
    learner, saved, rows, monkeypatch
):
    learner = learner.tuned(maxIter=6)
    real_total = boosting._total
    passes = []
    monkeypatch.setattr(
        boosting, "_total", lambda arrays: passes.append(1) or real_total(arrays)
    )
    baseline = probabilities(fit_packed(learner, rows, monkeypatch), rows)
    assert len(passes) <= 3 * 6 + 1 - saved
    for setting, value in (("_FORECAST_ROWS", 20), ("_LEVELS_GUESSED", 0)):
        monkeypatch.setattr(boosting, setting, value)
        assert probabilities(fit_packed(learner, rows, monkeypatch), rows) == baseline


@pytest.mark.parametrize("share", [0.0, 0.3, 0.85])
def test_histograms_exclude_unsampled_rows_and_scan_large_samples_in_place(share):
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=999)
    bins = rng.integers(200, size=(1, 999), dtype=np.uint8)
    block = Block.of((0, 0), 0, labels, bins)
    trainer = boosting._BoostingTrainer(
        SplitCriteria((1.0, 3.0), 1, 0.0), np.array([200]), 0.05, share, 42, 1.0
    )
    sampled = trainer.sampled(0, block)
    expected = np.zeros((1, 200, 3), int)
    for label, bin_index in zip(labels[sampled], bins[0, sampled]):
        expected[0, bin_index] += (0, 1, 3) if label else (1, 0, -1)
    actual = trainer.histograms(0, Tree.of_leaves(), [0], (block, np.zeros(999)))
    assert np.array_equal(actual, expected)
    assert np.shares_memory(labels[boosting._select_rows_to_scan(sampled)], labels) == (
        share == 0.85
    )


def test_speculation_sample_size_scales_with_input_up_to_limit(rows, monkeypatch):
    learner = learners.GRADIENT_BOOSTING.tuned(maxIter=1)
    sample = boosting.sample_block
    sizes = []
    monkeypatch.setattr(
        boosting, "sample_block", lambda *args: sizes.append(args[-1]) or sample(*args)
    )
    for rows_per_task in (3000, 1000, 10):
        monkeypatch.setattr(boosting, "_FEWEST_ROWS_PER_TASK", rows_per_task)
        fit_packed(learner, rows, monkeypatch)
    assert sizes == [4_096, 12_288, 32_768]


def test_split_column_shared_by_trees_is_unpacked_once(monkeypatch):
    block = Block.of((0, 0), 0, np.array([0, 1]), np.array([[0, 1]], np.uint8))
    trainer = boosting._BoostingTrainer(
        SplitCriteria((1.0, 1.0), 1, 0.0), np.array([2]), 0.5, 1.0, 42, 1.0
    )
    [histogram] = trainer.histograms(0, Tree.of_leaves(), [0], (block, np.zeros(2)))
    tree = Tree.of_leaves().grown(
        histogram, np.array([[0]]), trainer.widths, trainer.rules, trainer.unit
    )
    unpack, unpacked = Block.column, []
    monkeypatch.setattr(
        Block, "column", lambda self, i: unpacked.append(i) or unpack(self, i)
    )
    _, margins = trainer.advanced(list(enumerate([tree] * 3)), (block, np.zeros(2)))
    assert margins.tolist() == [-2.0, 2.0] and unpacked == [0]
