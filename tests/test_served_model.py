"""Tests for the full-size gradient boosting model and the scoring queries that load it."""

import numpy as np
import pytest

from shelfspark.ml.model import BookModel
from shelfspark.queries import modeling, negatives_sql, scoring, scoring_sql, streams
from shelfspark.queries.serving import get_serving_model_dir
from tests.support import assert_same_rows, roc_auc, query_duckdb


@pytest.fixture(scope="module", autouse=True)
def predictions(spark, small):
    return modeling.train_gradient_boosting(spark, small).toPandas()


@pytest.fixture(scope="module")
def log(spark, small):
    return scoring.score_submissions(spark, small)


def test_holdout_roc_auc_exceeds_threshold(spark, small, predictions):
    holdout = predictions[predictions.split == "test"]
    assert roc_auc(holdout.actual, holdout.bestseller_probability) > 0.8
    assert (predictions.predicted == (predictions.bestseller_probability >= 0.5)).all()
    assert (
        BookModel.load(
            spark, get_serving_model_dir(spark, small)
        ).classifier.getNumTrees
        == 250
    )


def test_serving_model_dir_differs_by_training_dataset(spark, small, tiny):
    assert get_serving_model_dir(spark, small) != get_serving_model_dir(spark, tiny)


def test_prediction_log_contains_all_valid_submissions(small, log):
    expected = query_duckdb(
        small,
        f"""SELECT submission_id, submitted_at AS timestamp_utc, title, author, publisher,
                   ol_first_publish_year AS original_publication_year,
                   publish_year AS edition_publication_year, page_count,
                   ol_edition_count AS number_of_editions, ol_ebook_access AS digital_availability,
                   coalesce(array_to_string(ol_subjects, '; '), '') AS genres_or_subjects,
                   coalesce(array_to_string(ol_languages, '; '), '') AS language,
                   'gradient_boosting' AS model_name
            FROM ({scoring_sql.NORMALIZED_SUBMISSIONS})""",
    )
    assert_same_rows(log.select(*expected[0]), expected)


def test_streaming_scores_match_batch_scores(spark, small, log):
    streamed = streams.stream_score_submissions(spark, small)
    assert_same_rows(streamed, log.select(streamed.columns))


def test_recent_predictions_match_latest_log_entries(spark, small, log):
    columns = ["timestamp_utc", "submission_id", "bestseller_probability"]
    recent = scoring.recent_predictions(spark, small).orderBy("place").select(columns)
    assert recent.collect() == sorted(log.select(columns).collect())[-10:]


def test_scores_all_valid_catalog_candidates(spark, small):
    expected_sql = f"""SELECT candidate_id, primary_isbn13 FROM ({negatives_sql.CANDIDATES})
                WHERE publish_year BETWEEN 1400 AND 2100
                  AND coalesce(page_count, 0) BETWEEN 0 AND 10000
                  AND coalesce(ol_edition_count, 0) BETWEEN 0 AND 10000"""
    scored = scoring.score_catalog_batch(spark, small)
    scored = scored.where("bestseller_probability BETWEEN 0 AND 1")
    assert_same_rows(
        scored.select("candidate_id", "primary_isbn13"),
        query_duckdb(small, expected_sql),
    )


def test_feature_contributions_sum_to_predicted_log_odds(spark, small, log):
    explanations = scoring.explain_predictions(spark, small)
    assert explanations.schema.simpleString() == (
        "struct<submission_id:bigint,feature:string,contribution:double,place:int,"
        "base_value:double,bestseller_probability:double>"
    )
    contributions = explanations.toPandas().assign(
        size=lambda pdf: -pdf.contribution.abs()
    )
    ranked = contributions.sort_values(["submission_id", "size", "feature"])
    assert ranked.place.tolist() == list(range(1, 23)) * log.count()
    by_submission = contributions.groupby("submission_id")
    log_odds = by_submission.contribution.sum() + by_submission.base_value.first()
    assert np.allclose(
        1 / (1 + np.exp(-log_odds)),
        by_submission.bestseller_probability.first(),
        0,
        1e-9,
    )
