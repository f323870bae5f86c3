"""Tests for metrics, training, model selection and model persistence.

The tree ensembles are tested with fewer trees than they have by default, to keep the suite short.
"""

import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from shelfspark.errors import InputError
from shelfspark.ml import learners, longevity, metrics
from shelfspark.ml.features import NUMERIC_FEATURES, derive_features
from shelfspark.ml.preprocessing import Preprocessor
from shelfspark.ml.training import Experiment, TrainingSet
from shelfspark.queries import analysis, modeling, modeling_sql
from shelfspark.schemas import LABELED_BOOKS
from shelfspark.sources.readers import load, read_csv
from shelfspark.storage import write_text
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    roc_auc,
    query_duckdb,
)

FAST_LEARNERS = (
    learners.LOGISTIC,
    learners.RANDOM_FOREST.tuned(numTrees=30),
    learners.GRADIENT_BOOSTING.tuned(maxIter=8),
    learners.WEIGHTED_BOOSTING.tuned(maxIter=8),
)


def input_names(preprocessor: Preprocessor) -> list[str]:
    return [row.name for row in preprocessor.named_inputs().collect()]


@pytest.fixture(scope="module")
def labeled(spark, roughened):
    return load(spark, roughened, LABELED_BOOKS)


@pytest.fixture(scope="module")
def experiment(labeled):
    return Experiment.of(labeled)


@pytest.fixture(scope="module")
def training_set(experiment):
    return experiment.training_set()


def test_metrics_match_their_definitions(spark):
    rng = np.random.default_rng(1)
    score = np.concatenate(
        [rng.random(300).round(1), rng.random(300) ** 40, 1 - rng.random(300) ** 40]
    )
    actual = (rng.random(900) < 0.2 + score / 2).astype(int)
    rows = [
        {"model": "m", "actual": int(y), "bestseller_probability": p}
        for y, p in zip(actual, score)
    ]
    rows.append({"model": "one class", "actual": 0, "bestseller_probability": 0.1})
    scored_df = make_df(
        spark, "model string, actual int, bestseller_probability double", rows
    )
    metrics_df = metrics.binary_metrics(scored_df).select("model", *metrics.METRICS)
    two_class_metrics, single_class_metrics = sorted(metrics_df.collect())
    predicted = score >= 0.5
    precision = actual[predicted].mean()
    recall = predicted[actual == 1].mean()
    average_precision = np.mean(
        [actual[score >= cutoff].mean() for cutoff in score[actual == 1]]
    )
    f1 = 2 / (1 / precision + 1 / recall)
    assert two_class_metrics[1:] == pytest.approx(
        (
            (predicted == actual).mean(),
            precision,
            recall,
            f1,
            roc_auc(actual, score),
            average_precision,
        ),
        abs=1e-12,
    )
    assert single_class_metrics[1:] == (1.0, 0.0, 0.0, 0.0, None, None)


def test_classification_report(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1)]
    predictions_df = make_df(
        spark,
        "actual int, predicted int",
        ({"actual": y, "predicted": p} for y, p in pairs),
    )
    report = {
        row[0]: row[1:]
        for row in metrics.classification_report(predictions_df).collect()
    }
    assert report["not_bestseller"] == pytest.approx((3, 2, 1, 1, 2 / 3, 0.8, 0.75))
    assert report["bestseller"] == pytest.approx((1, 0, 1, 0.5, 1, 2 / 3, 0.75))
    assert report["macro_avg"][:5] == pytest.approx((4, 2, 2, 0.75, 5 / 6))
    assert report["weighted_avg"][:5] == pytest.approx((4, 2, 2, 0.875, 0.75))


def test_preprocessing_handles_unseen_values(spark):
    books = [
        {
            "row_id": 1,
            "publish_year": 2020,
            "ol_edition_count": 1,
            "publisher": "A",
            "ol_subjects": "['Cats', 'cats', 'cats']",
        },
        {
            "row_id": 2,
            "publish_year": 2020,
            "ol_edition_count": 3,
            "ol_subjects": "['list:x']",
        },
    ]
    fitted = Preprocessor.fit(derive_features(make_df(spark, LABELED_BOOKS, books), []))
    unseen = {
        "publish_year": 2023,
        "page_count": 9,
        "publisher": "B",
        "ol_subjects": "['Dogs', 'Cats', 'cats', 'Cats']",
        "ol_languages": "['fre']",
    }
    row = fitted.design_matrix(
        derive_features(make_df(spark, LABELED_BOOKS, [unseen]), [])
    ).first()
    assert (row.publish_year, row.page_count, row.ol_edition_count) == (3.0, None, 0.0)
    assert row.indicators == [
        "author_grouped_Unknown",
        "ol_ebook_access_unknown",
        "subject_cats",
        "subject_cats__2",
    ]
    assert "page_count" not in input_names(fitted)


def test_training_requires_both_classes_but_allows_null_features(spark):
    books = make_df(
        spark, LABELED_BOOKS, ({"row_id": n, "is_bestseller": n % 2} for n in range(6))
    )
    model = TrainingSet.of_books(books).fit(learners.LOGISTIC)
    assert {row.bestseller_probability for row in model.score(books).collect()} == {0.5}
    with pytest.raises(InputError, match="0 listed books and 3 negatives"):
        TrainingSet.of_books(books.where("is_bestseller = 0"))


def test_logistic_coefficients_converge_to_optimum(spark, roughened):
    labeled_design_sql = f"""SELECT * FROM ({modeling_sql.TRAINING_DESIGN_MATRIX})
        JOIN (SELECT row_id, is_bestseller FROM labeled_books) USING (row_id)"""
    design = pd.DataFrame(query_duckdb(roughened, labeled_design_sql))
    indicators = pd.get_dummies(design.indicators.explode()).groupby(level=0).max()
    inputs = (
        design[list(NUMERIC_FEATURES)]
        .join(indicators)
        .assign(intercept=1)
        .astype(float)
    )
    x = inputs.to_numpy()
    y = design.is_bestseller.to_numpy()
    weights = len(y) / (2 * np.bincount(y))[y]
    l2_mask = (inputs.columns != "intercept").astype(float)

    def objective(beta):
        return (
            weights @ (np.logaddexp(0, x @ beta) - y * (x @ beta))
            + l2_mask @ beta**2 / 2
        )

    optimal_beta = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ optimal_beta))
        optimal_beta -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + np.diag(l2_mask),
            x.T @ (weights * (p - y)) + l2_mask * optimal_beta,
        )
    coefficients_pdf = modeling.logistic_coefficients(spark, roughened).toPandas()
    fitted_beta = coefficients_pdf.set_index("feature").coefficient
    assert sorted(fitted_beta.index) == sorted(inputs.columns)
    assert objective(fitted_beta[inputs.columns].to_numpy()) < 1.0002 * objective(
        optimal_beta
    )


def test_fit_ignores_test_rows_leaky_tags_and_partitioning(
    labeled, experiment, training_set
):
    test_ids = experiment.features.where("split = 'test'").selectExpr(
        "row_id", "true AS tested"
    )
    leak = when(col("is_bestseller") == 1, "['list:x', 'A Best Seller']").otherwise(
        "[]"
    )
    altered_df = labeled.join(test_ids, "row_id", "left").withColumns(
        {
            "page_count": when(col("tested"), 9999).otherwise(col("page_count")),
            "publisher": expr("if(tested, 'Seen only in tests', publisher)"),
            "ol_subjects": when(labeled.ol_subjects == "[]", leak).otherwise(
                labeled.ol_subjects
            ),
        }
    )
    altered_training_set = Experiment.of(altered_df.repartition(5)).training_set()
    assert input_names(altered_training_set.preprocessor) == input_names(
        training_set.preprocessor
    )
    subsampling_learner = FAST_LEARNERS[-1]
    assert_same_rows(
        experiment.predictions(altered_training_set.fit(subsampling_learner)),
        experiment.predictions(training_set.fit(subsampling_learner)),
    )


def test_feature_importances_are_named_and_normalized(spark, training_set):
    importances_pdf = training_set.fit(FAST_LEARNERS[2]).explain(spark).toPandas()
    assert sorted(importances_pdf.feature) == sorted(
        input_names(training_set.preprocessor)
    )
    assert importances_pdf.importance.sum() == pytest.approx(1)
    sorted_pdf = importances_pdf.sort_values(
        ["importance", "feature"], ascending=[False, True]
    )
    assert sorted_pdf.place.is_monotonic_increasing
    assert "edition_count" in importances_pdf.feature[0]


def test_long_run_classifier_generalizes_to_held_out_books(spark, medium):
    pdf = modeling.predict_long_run(spark, medium).toPandas()
    test_pdf = pdf[pdf.split == "test"]
    assert pdf.groupby("record_id").split.nunique().max() == 1
    assert test_pdf.record_id.nunique() == round(pdf.record_id.nunique() / 5)
    assert roc_auc(test_pdf.actual, test_pdf.probability) > 0.7


def test_weeks_on_list_regressor_outperforms_mean_baseline(spark, medium):
    pdf = modeling.predict_weeks_on_list(spark, medium).toPandas()
    actual = np.log1p(pdf.weeks_on_list.clip(lower=0))
    is_test = pdf.split == "test"
    squared_error = (np.log1p(pdf.predicted_weeks) - actual)[is_test] ** 2
    assert (pdf.predicted_weeks >= 0).all()
    assert (
        squared_error.mean()
        < 0.87 * ((actual[~is_test].mean() - actual[is_test]) ** 2).mean()
    )


@pytest.mark.parametrize("weeks", [0, 30])
def test_longevity_models_handle_constant_target(spark, tiny, weeks):
    merged = analysis.build_merged_features(spark, tiny).withColumn(
        "weeks_on_list", lit(weeks)
    )
    assert {
        row["probability"] for row in collect_dicts(longevity.predict_long_run(merged))
    } == {float(weeks > 0)}
    assert all(
        math.isclose(row["predicted_weeks"], weeks)
        for row in collect_dicts(longevity.predict_weeks_on_list(merged))
    )
