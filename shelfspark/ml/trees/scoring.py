"""Vectorized batch inference for gradient-boosted trees.

MLlib traverses every tree with a full feature vector for each row. Shallow trees share most split
conditions, so this module evaluates each once per batch and reads only the features used in splits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Row, SparkSession

from shelfspark.storage import Scratch

# Each batch visits every node, and the node count doubles per level. Indices must fit in a byte.
MAX_BATCHED_LEVELS = 6


def read_saved_nodes(
    spark: SparkSession, classifier: GBTClassificationModel
) -> dict[tuple[int, int], Row]:
    """Return the nodes in MLlib's saved format, keyed by tree ID and node ID. Roots have ID 0."""
    with Scratch(spark, "trees") as scratch:
        classifier.save(scratch.location)
        nodes_df = spark.read.parquet(f"{scratch.location}/data").select(
            "treeID", "nodeData.*"
        )
        return {(node.treeID, node.id): node for node in nodes_df.collect()}


class _Split(NamedTuple):
    """An internal node. Rows that satisfy the condition at index ``condition`` go to ``left``."""

    condition: int
    left: "_Split | np.int8"
    right: "_Split | np.int8"


@dataclass(frozen=True)
class BatchedTrees:
    """A tree ensemble for batch scoring, storing each tree's root and weighted leaf values.

    Each condition is a ``(feature index, threshold)`` pair that tests ``feature <= threshold``.
    """

    conditions: list[tuple[int, float]]
    trees: list[tuple[_Split | np.int8, np.ndarray]]

    @classmethod
    def of(cls, spark: SparkSession, classifier: GBTClassificationModel) -> Self | None:
        """Convert the classifier, or return None if it is too deep or has categorical splits."""
        if classifier.getMaxDepth() > MAX_BATCHED_LEVELS:
            return None
        nodes = read_saved_nodes(spark, classifier)
        conditions = {}
        trees = []
        if any(node.split.numCategories >= 0 for node in nodes.values()):
            return None

        def build_subtree(node: Row, leaf_values: list[float]) -> _Split | np.int8:
            if node.leftChild < 0:
                leaf_values.append(node.prediction)
                return np.int8(len(leaf_values) - 1)
            condition = node.split.featureIndex, *node.split.leftCategoriesOrThreshold
            return _Split(
                conditions.setdefault(condition, len(conditions)),
                build_subtree(nodes[node.treeID, node.leftChild], leaf_values),
                build_subtree(nodes[node.treeID, node.rightChild], leaf_values),
            )

        for tree_id, weight in enumerate(classifier.treeWeights):
            root = build_subtree(nodes[tree_id, 0], leaf_values := [])
            trees.append((root, np.array(leaf_values) * weight))
        return cls(list(conditions), trees)

    def probabilities(
        self, get_feature: Callable[[int], np.ndarray], num_rows: int
    ) -> np.ndarray:
        """Return each row's positive-class probability, looking up feature columns by index."""
        masks = [
            (get_feature(i) <= threshold).view(np.int8)
            for i, threshold in self.conditions
        ]
        margins = np.zeros(num_rows)
        for root, leaf_values in self.trees:
            margins += leaf_values.take(_find_leaf_indices(root, masks))
        with np.errstate(over="ignore"):
            return 1 - 1 / (1 + np.exp(2 * margins))


def _find_leaf_indices(
    node: _Split | np.int8, masks: list[np.ndarray]
) -> np.ndarray | np.int8:
    if not isinstance(node, _Split):
        return node
    left = _find_leaf_indices(node.left, masks)
    right = _find_leaf_indices(node.right, masks)
    return right + masks[node.condition] * (left - right)
