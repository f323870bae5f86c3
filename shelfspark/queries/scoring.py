"""Queries that validate and score new books."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfspark import storage
from shelfspark.jobs import end_to_end
from shelfspark.jobs import scoring as jobs
from shelfspark.ml.drift import monthly_drift
from shelfspark.ml.features import derive_features
from shelfspark.ml.preprocessing import Preprocessor
from shelfspark.plans import submissions
from shelfspark.plans.screening import extract_candidates
from shelfspark.queries.serving import ensure_serving_model
from shelfspark.schemas import LABELED_BOOKS, PREDICTION_LOG, SEARCH_DOCS, SUBMISSIONS
from shelfspark.sources.readers import load, read_or_empty, table_path
from shelfspark.sources.writers import write_table


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate numeric fields and return every submission with its errors.

    Valid and invalid submissions are written to separate tables.
    """
    output_dir = storage.new_unique_dir(spark, "validate-submissions")
    jobs.validate_submissions(spark, table_path(data_dir, SUBMISSIONS), output_dir)
    validated_df = spark.read.parquet(
        join(output_dir, "valid"), join(output_dir, "quarantine")
    )
    return validated_df.select("submission_id", "is_valid", "errors")


def normalize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid submissions to typed, deduplicated scoring records."""
    validated_df = submissions.validate_forms(load(spark, data_dir, SUBMISSIONS))
    return submissions.deduplicate_submissions(
        submissions.normalize_forms(submissions.valid(validated_df))
    )


def scoring_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid submissions with a preprocessor fitted only on the training table."""
    train_df = storage.stored(
        derive_features(load(spark, data_dir, LABELED_BOOKS), []), "features"
    )
    scoring_df = derive_features(
        normalize_submissions(spark, data_dir), ["submission_id"]
    )
    return Preprocessor.fit(train_df).design_matrix(scoring_df)


def _write_prediction_log(spark: SparkSession, data_dir: str) -> str:
    output_dir = storage.new_unique_dir(spark, "score-submissions")
    log_path = join(output_dir, "prediction_log")
    quarantine_path = join(output_dir, "quarantine")
    jobs.score_submissions(
        spark,
        table_path(data_dir, SUBMISSIONS),
        ensure_serving_model(spark, data_dir),
        log_path,
        quarantine_path,
    )
    return log_path


def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid submissions and return the prediction log."""
    return read_or_empty(spark, _write_prediction_log(spark, data_dir), PREDICTION_LOG)


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest prediction log entries, formatted for display."""
    return jobs.recent_predictions(spark, _write_prediction_log(spark, data_dir))


def score_catalog_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid search catalog candidate with the saved model."""
    output_dir = storage.new_unique_dir(spark, "score-catalog")
    candidates_path = join(output_dir, "candidates")
    write_table(extract_candidates(load(spark, data_dir, SEARCH_DOCS)), candidates_path)
    jobs.score_records(
        spark, candidates_path, ensure_serving_model(spark, data_dir), output_dir
    )
    return spark.read.parquet(join(output_dir, "scored")).select(
        "candidate_id",
        "primary_isbn13",
        "bestseller_probability",
        "prediction",
        "label",
        "threshold",
        "model_name",
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the saved model's log-odds per valid submission."""
    output_dir = storage.new_unique_dir(spark, "explanations")
    model_dir = ensure_serving_model(spark, data_dir)
    jobs.explain_submissions(
        spark, table_path(data_dir, SUBMISSIONS), model_dir, output_dir
    )
    return spark.read.parquet(output_dir)


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly feature drift of valid submissions relative to the training table."""
    labeled_df = load(spark, data_dir, LABELED_BOOKS)
    return monthly_drift(labeled_df, normalize_submissions(spark, data_dir))


def training_set_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labeled training table using only the raw sources."""
    output_dir = storage.new_unique_dir(spark, "training-set")
    end_to_end.training_set_from_sources(spark, data_dir, output_dir)
    return spark.read.parquet(join(output_dir, "labeled_books"))


def sources_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model from the raw sources, score valid submissions and attach its test metrics."""
    output_dir = storage.new_unique_dir(spark, "sources-to-predictions")
    metrics = end_to_end.sources_to_predictions(spark, data_dir, output_dir)
    return read_or_empty(
        spark, join(output_dir, "prediction_log"), PREDICTION_LOG
    ).select(
        "submission_id",
        "bestseller_probability",
        "prediction",
        "label",
        lit(metrics["train_rows"]).cast("bigint").alias("train_rows"),
        lit(metrics["test_rows"]).cast("bigint").alias("test_rows"),
        lit(metrics["roc_auc"]).cast("double").alias("test_roc_auc"),
    )
