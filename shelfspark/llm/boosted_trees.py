"""Convert fitted MLlib gradient-boosted trees to NumPy arrays for scoring in Python workers."""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import GBTClassificationModel

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class BoostedTrees:
    """One row per tree, each padded to a perfect binary tree and stored in level order."""

    split_features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    @classmethod
    def of(cls, model: GBTClassificationModel) -> Self:
        """Extract the trees from a model. All features must be continuous."""
        trees = model.trees
        depth = max(tree.depth for tree in trees)
        shape = len(trees), 2**depth
        features = np.zeros(shape, np.intp)
        thresholds = np.zeros(shape)
        values = np.zeros(shape)
        for row, (tree, weight) in enumerate(zip(trees, model.treeWeights)):
            # Nodes are listed in preorder. The root has index 1, and the children of node p are 2p
            # and 2p + 1.
            stack = [1]
            for feature, threshold, value in _NODE_PATTERN.findall(tree.toDebugString):
                node = stack.pop()
                if value:
                    width = 2 ** (depth + 1 - node.bit_length())
                    first_leaf = node * width - 2**depth
                    values[row, first_leaf : first_leaf + width] = weight * float(value)
                else:
                    features[row, node], thresholds[row, node] = int(feature), float(
                        threshold
                    )
                    stack += [2 * node + 1, 2 * node]
        return cls(features, thresholds, values)

    def log_odds(self, examples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of a feature matrix."""
        leaf_count = self.leaf_values.shape[1]
        flattened = examples.ravel()
        row_offsets = np.arange(len(examples)) * examples.shape[1]
        margin = np.zeros(len(examples))
        for features, thresholds, values in zip(
            self.split_features, self.thresholds, self.leaf_values
        ):
            node = np.ones(len(examples), np.intp)
            for _ in range(leaf_count.bit_length() - 1):
                node = 2 * node + (
                    flattened[row_offsets + features[node]] > thresholds[node]
                )
            margin += values[node - leaf_count]
        return 2 * margin
