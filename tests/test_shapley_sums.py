"""Tests for summing Shapley values across tree leaves, using synthetic leaves and rows."""

import numpy as np

from shelfspark.ml.explanation import Leaf, _SplitCondition, shapley_values


def test_shared_split_condition_is_evaluated_once():
    evaluated_thresholds = []

    class SpyArray(np.ndarray):
        def __gt__(self, threshold):
            evaluated_thresholds.append(threshold)
            return np.asarray(self) > threshold

    leaves = [Leaf.of(1.0, {7: _SplitCondition(low=0.5, share=0.25)})] * 40
    contributions = shapley_values(
        leaves, {7: 3}, np.array([[0.0, 1.0]]).view(SpyArray)
    )
    assert (
        contributions[3].tolist() == [-10.0, 30.0]
        and np.count_nonzero(contributions) == 2
    )
    assert evaluated_thresholds == [0.5]
