"""Hand grown trees to MLlib, through the form in which it saves and loads its own."""

import json
from collections.abc import Sequence
from posixpath import join

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from shelfspark.ml.trees.blocks import Binning
from shelfspark.ml.trees.growth import Tree
from shelfspark.storage import Scratch, write_text

# Each estimator's model, and the class of that model's trees.
_MODEL_CLASSES = {
    GBTClassifier: (GBTClassificationModel, "regression.DecisionTreeRegressionModel"),
    RandomForestClassifier: (
        RandomForestClassificationModel,
        "classification.DecisionTreeClassificationModel",
    ),
}

_NODE_STRUCT_SQL = """struct(
    int(id) AS id, prediction, impurity, impurityStats, bigint(rawCount) AS rawCount, gain,
    int(leftChild) AS leftChild, int(if(leftChild < 0, -1, leftChild + 1)) AS rightChild,
    struct(
        int(featureIndex) AS featureIndex,
        if(leftChild < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def build_node_table(
    tree: Tree,
    binning: Binning,
    prediction: np.ndarray,
    impurity: np.ndarray,
    statistics: np.ndarray,
) -> pa.Table:
    """A row for each node of a tree, with the figures given for it."""
    inner, gain = tree.inner_nodes(), tree.gain
    position = np.full(len(tree), -1)
    threshold = np.zeros(len(tree))
    position[inner] = binning.inputs[tree.column[inner]]
    threshold[inner] = [
        binning.thresholds[tree.column[node]][tree.cut[node]] for node in inner
    ]
    return pa.table(
        {
            "id": np.arange(len(tree)),
            "prediction": prediction,
            "impurity": impurity,
            "impurityStats": statistics.tolist(),
            "rawCount": tree.tallies[:, :2].sum(axis=1),
            "gain": np.where(gain > 0, gain, -1.0),
            "leftChild": np.where(gain > 0, tree.left, -1),
            "featureIndex": position,
            "threshold": threshold,
        }
    )


def to_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier | RandomForestClassifier,
    trees: Sequence[pa.Table],
    weights: Sequence[float],
    input_count: int,
) -> GBTClassificationModel | RandomForestClassificationModel:
    """The model with the estimator's settings and each tree's :func:`node_table`."""

    def metadata(name: str, settings: dict, **sizes: int) -> str:
        name = f"org.apache.spark.ml.{name}"
        about = {
            "class": name,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        return json.dumps(about | {"paramMap": settings, "defaultParamMap": {}} | sizes)

    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    model, tree_class = _MODEL_CLASSES[type(estimator)]
    sizes = {"numFeatures": input_count, "numClasses": 2, "numTrees": len(trees)}
    whole = metadata(f"classification.{model.__name__}", settings, **sizes)
    parts = [metadata(tree_class, {})] * len(trees)
    numbers = np.arange(len(trees), dtype=np.int32)
    each = pa.table({"treeID": numbers, "metadata": parts, "weights": weights})
    owners = pa.array(numbers.repeat([len(tree) for tree in trees]))
    nodes = pa.concat_tables(trees).append_column("treeID", owners).combine_chunks()
    with Scratch(spark, "grown-trees") as scratch:
        write_text(spark, join(scratch.location, "metadata", "part-00000"), whole)
        scratch.keep(spark.createDataFrame(each), "treesMetadata")
        scratch.keep(
            spark.createDataFrame(nodes).selectExpr("treeID", _NODE_STRUCT_SQL), "data"
        )
        return model.load(scratch.location)
