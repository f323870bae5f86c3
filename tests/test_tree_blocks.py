"""Test how training rows are packed into blocks and partitioned, using synthetic data."""

import tracemalloc

import numpy as np
from pyspark.ml.classification import GBTClassifier

from shelfspark.ml import learners
from shelfspark.ml.features import LABEL
from shelfspark.ml.trees import blocks
from tests import test_packed_trees
from tests.test_packed_trees import fit_packed, probabilities

rows = test_packed_trees.rows


def test_non_adjacent_correlated_columns_are_bundled_into_one_byte():
    years, pages = np.random.default_rng(1).integers(32, size=(2, 5000), dtype=np.uint8)
    columns = np.array(
        [years, pages, 31 - years, pages // 2, np.arange(5000) % 256], np.uint8
    )
    block = blocks.Block.of((0, 0), 0, np.zeros(5000), columns)
    assert len(block.codes) == 3
    assert np.array_equal(list(map(block.column, range(5))), columns)


def test_task_count_is_multiple_of_core_count_for_large_inputs():
    sizes = (60_000, 1_600_000, 10_000_000, 26_000_000)
    assert [
        blocks.choose_task_count(size, 12, 100_000, 2_000_000) for size in sizes
    ] == [1, 12, 12, 24]


def test_blocks_are_evenly_distributed_when_partition_count_increases(
    rows, monkeypatch
):
    monkeypatch.setattr(blocks, "MOST_BLOCK_ROWS", 500)
    estimator = GBTClassifier(featuresCol="inputs", labelCol=LABEL)
    blocks_rdd = blocks.pack_into_blocks(
        estimator, rows.coalesce(1), blocks.Binning.of(estimator, rows), 3
    )
    assert (
        blocks_rdd.map(lambda block: len(block.labels)).glom().collect()
        == [[500, 500]] * 3
    )


def test_block_size_does_not_affect_sampling(rows, monkeypatch):
    learner = learners.WEIGHTED_BOOSTING.tuned(maxIter=3)
    expected = probabilities(fit_packed(learner, rows, monkeypatch), rows)
    monkeypatch.setattr(blocks, "_ROWS_PER_BLOCK", 300)
    assert probabilities(fit_packed(learner, rows, monkeypatch), rows) == expected


def test_bundling_sparse_feature_does_not_upcast_all_codes():
    dense_feature = (np.arange(100_000) % 5).astype(np.uint8)
    sparse_feature = np.zeros(100_000, np.uint8)
    sparse_feature[::999] = 1
    bundle = blocks._Bundle(dense_feature, np.bincount(dense_feature))
    tracemalloc.start()
    is_bundled = bundle.takes(sparse_feature, np.flatnonzero(sparse_feature))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert is_bundled and peak_bytes < 3 * len(sparse_feature)
    assert np.array_equal(bundle.codes, 2 * dense_feature + sparse_feature)
