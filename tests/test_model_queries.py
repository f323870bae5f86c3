"""Tests for end-to-end training queries, learner hyperparameters and saved model artifacts."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col
from shelfspark.ml import learners, longevity
from shelfspark.ml.explanation import explain_predictions
from shelfspark.ml.features import FEATURE_COLUMNS, derive_features
from shelfspark.ml.preprocessing import Preprocessor
from shelfspark.ml.training import Experiment
from shelfspark.queries import modeling, scoring
from shelfspark.schemas import BOOK_RECORDS, LABELED_BOOKS
from shelfspark.sources.readers import load
from tests.support import make_df

PREDICTIONS_SCHEMA = (
    "row_id bigint, model string, split string, actual int, predicted int,"
    " bestseller_probability double"
)
FOLD_METRICS = ("precision", "recall", "f1", "roc_auc", "average_precision")
SCORE_COLUMNS_DDL = ", ".join(f"{name} double" for name in FOLD_METRICS)
CV_SCORE_COLUMNS_DDL = ", ".join(
    f"cv_{name}_{stat} double" for stat in ("mean", "std") for name in FOLD_METRICS
)

# Each query's output schema and the number of leading columns that form its unique key.
EXPECTED_OUTPUTS = {
    modeling.train_logistic: (PREDICTIONS_SCHEMA, 1),
    modeling.train_random_forest: (PREDICTIONS_SCHEMA, 1),
    modeling.train_weighted_boosting: (PREDICTIONS_SCHEMA, 1),
    modeling.feature_importance: (
        "feature string, model string, importance double, place int",
        1,
    ),
    modeling.save_and_reload_model: (
        "row_id bigint, probability_before double, probability_after double, model_name string,"
        " positive_class string, threshold double, feature_columns array<string>",
        1,
    ),
    modeling.calibrate_probabilities: (
        "row_id bigint, role string, actual int, raw_probability double,"
        " calibrated_probability double",
        1,
    ),
    modeling.cross_validate_models: (
        f"model string, fold int, fold_rows bigint, fold_positives bigint, {SCORE_COLUMNS_DDL}",
        2,
    ),
    modeling.train_and_select_model: (
        f"model string, train_rows bigint, test_rows bigint, accuracy double, {SCORE_COLUMNS_DDL},"
        f" {CV_SCORE_COLUMNS_DDL}, place int, selected boolean",
        1,
    ),
    scoring.sources_to_predictions: (
        "submission_id bigint, bestseller_probability double, prediction int, label string,"
        " train_rows bigint, test_rows bigint, test_roc_auc double",
        1,
    ),
}


@pytest.fixture(scope="module")
def experiment(spark, small):
    return Experiment.of(load(spark, small, LABELED_BOOKS), folds=2)


@pytest.mark.parametrize("query", EXPECTED_OUTPUTS, ids=lambda query: query.__name__)
def test_output_schema_and_key_uniqueness(spark, tiny, few_trees, monkeypatch, query):
    monkeypatch.setitem(learners.LOGISTIC.settings, "maxIter", 5)
    expected_schema, key_length = EXPECTED_OUTPUTS[query]
    result_df = query(spark, tiny)
    rows = result_df.collect()
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
    assert len({row[:key_length] for row in rows}) == len(rows) > 0
    assert not any(None in tuple(row) for row in rows)


@pytest.mark.parametrize(
    ("learner", "settings", "weights"),
    [
        (learners.LOGISTIC, {"maxIter": 1000, "regParam": 1 / 4}, [2 / 3, 2]),
        (
            learners.RANDOM_FOREST,
            {
                "numTrees": 400,
                "minInstancesPerNode": 3,
                "featureSubsetStrategy": "sqrt",
                "seed": 42,
            },
            [1, 3],
        ),
        (
            learners.GRADIENT_BOOSTING,
            {"maxIter": 250, "stepSize": 0.05, "maxDepth": 3},
            [1, 1],
        ),
        (
            learners.WEIGHTED_BOOSTING,
            {"maxIter": 300, "subsamplingRate": 0.85, "featureSubsetStrategy": "0.85"},
            [1, 3],
        ),
    ],
    ids=["logistic", "forest", "boosting", "weighted boosting"],
)
def test_fit_uses_hyperparameters_and_class_weights(
    spark, monkeypatch, learner, settings, weights
):
    monkeypatch.setattr(
        learner.classifier, "fit", lambda estimator, df: (estimator, df)
    )
    labels_df = spark.range(2).selectExpr("id AS is_bestseller")
    estimator, df = learner.fit(
        labels_df, learners.ClassSizes(negatives=3, positives=1)
    )
    assert {name: estimator.getOrDefault(name) for name in settings} == settings
    assert [row[estimator.getWeightCol()] for row in df.collect()] == pytest.approx(
        weights
    )


def test_contributions_match_brute_force_shapley_values(
    spark, small, experiment, tmp_path
):
    training_set = experiment.training_set()
    model = training_set.fit(learners.GRADIENT_BOOSTING.tuned(maxIter=3))
    model.classifier.save(str(tmp_path / "trees"))
    nodes_df = spark.read.parquet(str(tmp_path / "trees" / "data")).select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def expectation(node, known: dict) -> float:
        if node.leftChild < 0:
            return node.prediction
        left = nodes[node.treeID, node.leftChild]
        right = nodes[node.treeID, node.rightChild]
        if (value := known.get(node.split.featureIndex)) is not None:
            goes_left = value <= node.split.leftCategoriesOrThreshold[0]
            return expectation(left if goes_left else right, known)
        return (
            sum(child.rawCount * expectation(child, known) for child in (left, right))
            / node.rawCount
        )

    books = load(spark, small, LABELED_BOOKS).orderBy("row_id").limit(5)
    expected = {}
    for row_id, inputs in model.preprocessor.encode(
        model.features(books, ["row_id"])
    ).collect():
        expected |= {(row_id, feature): 0.0 for feature in FEATURE_COLUMNS}
        for tree_id, weight in enumerate(model.classifier.treeWeights):
            used = {
                node.split.featureIndex
                for node in nodes.values()
                if node.treeID == tree_id
            } - {-1}
            for index in used:
                for size in range(len(used)):
                    for coalition in combinations(used - {index}, size):
                        known, root = {i: inputs[i] for i in coalition}, nodes[
                            tree_id, 0
                        ]
                        marginal = expectation(
                            root, known | {index: inputs[index]}
                        ) - expectation(root, known)
                        term = (
                            2
                            * weight
                            * marginal
                            / len(used)
                            / math.comb(len(used) - 1, size)
                        )
                        expected[row_id, model.preprocessor.feature_at(index)] += term

    rows = explain_predictions(books, model, "row_id").collect()
    assert {
        (row.row_id, row.feature): row.contribution for row in rows
    } == pytest.approx(expected)
    train_probs = (
        experiment.predictions(model, col("split") == "train")
        .toPandas()
        .bestseller_probability
    )
    assert rows[0].base_value == pytest.approx(
        np.log(train_probs / (1 - train_probs)).mean()
    )


def test_high_cardinality_encoding_keeps_every_category(spark):
    blank_df = make_df(spark, BOOK_RECORDS, [{}]).drop("ol_ebook_access")
    books = blank_df.selectExpr(
        "*",
        "explode(transform(sequence(0, 10000), n -> 'code' || n)) AS ol_ebook_access",
    )
    features_df = derive_features(books, [])
    encoded = Preprocessor.fit(features_df).encode(features_df).collect()
    assert len({tuple(row.inputs.indices) for row in encoded}) == 10_001


def test_rare_list_name_affects_longevity_predictions(spark):
    merged = spark.range(6020).selectExpr(
        "id AS record_id",
        "id AS library_record_id",
        "if(id < 6000, 'list ' || id % 200, 'rare') AS list_name",
        "int(if(id < 6000 AND id % 7 > 0, 2, 80)) AS weeks_on_list",
        *(
            f"string(NULL) AS {column}"
            for column in longevity.CATEGORICAL_FEATURES
            if column != "list_name"
        ),
        *(f"1 AS {column}" for column in longevity.COUNT_FEATURES),
    )
    for predict in (longevity.predict_long_run, longevity.predict_weeks_on_list):
        rows = predict(merged).collect()
        common, rare = (
            [row[-1] for row in rows if (row.record_id < 6000) == is_common]
            for is_common in (True, False)
        )
        assert min(rare) > 1.5 * max(common)
