"""TreeSHAP for gradient-boosted trees: each feature's contribution to a book's log-odds.

Based on Lundberg et al., "From local explanations to global understanding with explainable AI for
trees" (2020). When a tree splits on an excluded input, both branches are weighted by their fraction
of the training rows. A leaf's contribution then depends only on which of the few conditions on its
path a book satisfies, so it is precomputed as a lookup table and applied to whole batches.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, lit, posexplode_outer

from shelfspark.errors import InputError
from shelfspark.functions.literals import constant
from shelfspark.ml.features import FEATURE_COLUMNS
from shelfspark.ml.model import BookModel
from shelfspark.ml.trees.scoring import read_saved_nodes
from shelfspark.session import ship_package

# A leaf's lookup table doubles in size with each condition on its path.
MAX_DEPTH = 6


class _SplitCondition(NamedTuple):
    """The condition ``low < input <= high``; ``share`` is the fraction of rows routed that way."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


@dataclass(frozen=True)
class Leaf:
    """``table[bitmask]`` holds the Shapley values of ``inputs`` given the satisfied conditions."""

    inputs: list[int]
    low: np.ndarray
    high: np.ndarray
    table: np.ndarray
    expected: float

    @classmethod
    def of(cls, value: float, path: Mapping[int, _SplitCondition]) -> Self:
        """Build a leaf's lookup table, with exact Shapley weights from Gauss-Legendre quadrature."""
        low, high, share = np.array(list(path.values())).reshape(-1, 3).T
        satisfied = np.arange(2 ** len(path))[:, None] >> np.arange(len(path)) & 1
        points, weights = np.polynomial.legendre.leggauss(len(path) // 2 + 1)
        factors = share + (points[:, None, None] + 1) / 2 * (satisfied - share)
        leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
        table = (
            value
            * (satisfied - share)
            * np.tensordot(weights / 2, leave_one_out_products, 1)
        )
        return cls(list(path), low, high, table, value * share.prod())


def extract_leaves(
    spark: SparkSession, classifier: GBTClassificationModel
) -> list[Leaf]:
    """Return all trees' leaves, in log-odds. MLlib exposes node row counts only in saved models."""
    nodes = read_saved_nodes(spark, classifier)

    def iter_leaves(
        node: Row, weight: float, path: dict[int, _SplitCondition]
    ) -> Iterator[Leaf]:
        if node.leftChild < 0:
            yield Leaf.of(2 * weight * node.prediction, path)
            return
        index, [threshold] = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, share = path.get(index, _SplitCondition())
        for child, *bounds in (
            (nodes[node.treeID, node.leftChild], low, min(high, threshold)),
            (nodes[node.treeID, node.rightChild], max(low, threshold), high),
        ):
            child_condition = _SplitCondition(
                *bounds, share * child.rawCount / node.rawCount
            )
            yield from iter_leaves(child, weight, path | {index: child_condition})

    tree_weights = enumerate(classifier.treeWeights)
    return [
        leaf
        for tree_id, weight in tree_weights
        for leaf in iter_leaves(nodes[tree_id, 0], weight, {})
    ]


def shapley_values(
    leaves: Sequence[Leaf], input_to_feature: Mapping[int, int], values: np.ndarray
) -> np.ndarray:
    """Compute Shapley values per feature and row by summing over the leaves' lookup tables.

    ``input_to_feature`` maps each used input to its feature, and ``values`` has one row per input.
    """
    values_by_input = dict(zip(input_to_feature, values))
    contributions = np.zeros((len(FEATURE_COLUMNS), values.shape[1]))

    # Cached because most conditions are shared by many leaf paths.
    @cache
    def evaluate_condition(index: int, low: float, high: float) -> np.ndarray:
        return ((values_by_input[index] > low) & (values_by_input[index] <= high)).view(
            np.uint8
        )

    for leaf in leaves:
        bitmask = np.zeros(values.shape[1], np.uint8)
        for bit, condition in enumerate(zip(leaf.inputs, leaf.low, leaf.high)):
            bitmask += evaluate_condition(*condition) * (1 << bit)
        table_idx = bitmask.astype(np.intp)
        for index, leaf_contributions in zip(leaf.inputs, leaf.table.T):
            contributions[input_to_feature[index]] += leaf_contributions.take(table_idx)
    return contributions


def explain_predictions(
    books_df: DataFrame, model: BookModel, id_column: str
) -> DataFrame:
    """Return one row per book and feature, with its ``contribution`` and magnitude rank ``place``.

    ``base_value`` is the mean log-odds of the training rows. A book's contributions sum to its
    log-odds minus ``base_value``.
    """
    classifier = model.classifier
    spark = books_df.sparkSession
    if (
        not isinstance(classifier, GBTClassificationModel)
        or classifier.getMaxDepth() > MAX_DEPTH
    ):
        raise InputError(
            f"only boosted trees of depth {MAX_DEPTH} or less can be explained"
        )
    leaves = extract_leaves(spark, classifier)
    used_indices = sorted({index for leaf in leaves for index in leaf.inputs}) or [0]
    feature_names = sorted(FEATURE_COLUMNS)
    input_to_feature = {
        index: feature_names.index(model.preprocessor.feature_at(index))
        for index in used_indices
    }
    ship_package(spark)

    @arrow_udf("array<struct<feature: int, contribution: double>>")
    def rank_contributions(inputs: pa.Array) -> pa.Array:
        values = (
            inputs.flatten().to_numpy().reshape(len(inputs), len(used_indices)).T.copy()
        )
        contributions = shapley_values(leaves, input_to_feature, values).T
        order = np.argsort(-np.abs(contributions), kind="stable").astype(np.int32)
        fields = [
            order.ravel(),
            np.take_along_axis(contributions, order, axis=1).ravel(),
        ]
        entries = pa.StructArray.from_arrays(fields, ["feature", "contribution"])
        offsets = np.arange(len(inputs) + 1, dtype=np.int32) * len(feature_names)
        return pa.ListArray.from_arrays(offsets, entries)

    features_df = model.features(books_df, [id_column])
    scored_df = classifier.transform(model.preprocessor.encode_for_trees(features_df))
    sliced_df = VectorSlicer(
        inputCol="inputs", outputCol="used", indices=used_indices
    ).transform(scored_df)
    explained_df = sliced_df.select(
        id_column,
        vector_to_array(col("probability"))[1].alias("bestseller_probability"),
        rank_contributions(vector_to_array(col("used"))).alias("ranked"),
    )
    # The arrays are never empty, but an inner explode's emptiness check would run the UDF twice.
    return explained_df.select(
        "*", posexplode_outer("ranked").alias("index", "entry")
    ).select(
        id_column,
        get(constant(feature_names, "array<string>"), col("entry.feature")).alias(
            "feature"
        ),
        "entry.contribution",
        (col("index") + 1).alias("place"),
        lit(float(sum(leaf.expected for leaf in leaves))).alias("base_value"),
        "bestseller_probability",
    )
