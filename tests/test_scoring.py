"""Tests for validation, scoring, the prediction log and the end-to-end job, on synthetic forms."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest

from shelfspark.errors import InputError
from shelfspark.jobs import end_to_end
from shelfspark.jobs import scoring as jobs
from shelfspark.ml.learners import GRADIENT_BOOSTING
from shelfspark.plans import submissions
from shelfspark.queries import scoring_sql
from shelfspark.schemas import PREDICTION_LOG, SUBMISSIONS
from tests.support import make_df, save, query_duckdb


def form(submission_id: int, **fields) -> dict:
    return {
        "submission_id": submission_id,
        "submitted_at": datetime(2026, 4, 1, tzinfo=UTC),
        **fields,
    }


def test_validation_reports_all_errors_per_submission(spark):
    forms = [
        form(1),
        form(
            2,
            edition_year="+2100",
            original_year=" 1400 ",
            page_count="-0",
            edition_count="\xa0",
        ),
        form(
            3,
            edition_year="1399",
            original_year="20x3",
            page_count="12.0",
            edition_count="1" * 22,
        ),
        form(4, page_count="0" * 22 + "7"),
    ]
    validated = submissions.validate_forms(make_df(spark, SUBMISSIONS, forms))
    assert dict(
        submissions.get_invalid_rows(validated)
        .select("submission_id", "errors")
        .collect()
    ) == {
        3: [
            "edition_year:out_of_range",
            "page_count:not_whole",
            "original_year:not_whole",
            "edition_count:out_of_range",
        ]
    }


def test_scoring_raises_without_saved_model(spark, tmp_path):
    with pytest.raises(InputError, match="no saved model"):
        jobs.score_submissions(spark, "unread", str(tmp_path), "unwritten", "unwritten")


def test_recent_predictions_are_formatted_and_sorted_oldest_first(spark):
    log = [
        {
            "submission_id": n,
            "timestamp_utc": datetime(2026, 4, day, tzinfo=UTC),
            "bestseller_probability": 0.9684,
            "label": "likely_bestseller",
        }
        for n, day in enumerate([9, 1, 1, 1])
    ]
    recent = sorted(
        submissions.get_recent_predictions(
            make_df(spark, PREDICTION_LOG, log), 3
        ).collect()
    )
    assert [(row.place, row.submission_id) for row in recent] == [
        (1, 2),
        (2, 3),
        (3, 0),
    ]
    assert (recent[0].probability_text, recent[0].label_text) == (
        "96.8%",
        "Likely Bestseller",
    )


def test_rerun_skips_completed_stages_and_logs_no_duplicates(spark, small, tmp_path):
    def run_pipeline() -> tuple[dict, set]:
        metrics = end_to_end.sources_to_predictions(
            spark, small, str(tmp_path), GRADIENT_BOOSTING.tuned(maxIter=8)
        )
        return metrics, {
            path
            for path in tmp_path.rglob("*")
            if path.parent.name not in ("prediction_log", "quarantine")
        }

    metrics, files = run_pipeline()
    assert run_pipeline() == (metrics, files)
    labeled_count = metrics["positives"] + metrics["negatives"]
    assert metrics["train_rows"] + metrics["test_rows"] == labeled_count
    assert metrics["roc_auc"] > 0.8
    valid_ids = [
        row["submission_id"]
        for row in query_duckdb(small, scoring_sql.NORMALIZED_SUBMISSIONS)
    ]
    log_df = spark.read.parquet(str(tmp_path / "prediction_log"))
    assert sorted(row.submission_id for row in log_df.collect()) == sorted(valid_ids)
