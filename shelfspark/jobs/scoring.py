"""Jobs that validate new books and score them with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.errors import InputError
from shelfspark.functions.dates import utc_day
from shelfspark.jobs.reporting import Figures, report, validate_outcome_counts
from shelfspark.ml.explanation import explain_predictions
from shelfspark.ml.model import BookModel
from shelfspark.plans import requests as batches
from shelfspark.plans import submissions as forms
from shelfspark.plans.records import parse_json_records, validate_records
from shelfspark.schemas import BOOK_RECORDS, PREDICTION_LOG, SUBMISSIONS
from shelfspark.session import run_concurrently
from shelfspark.sources.folders import FileListing
from shelfspark.sources.observed import Observed
from shelfspark.sources.readers import (
    JSON_EXTENSIONS,
    infer_file_format,
    json_documents,
    read_or_empty,
    read_with_stored_schema,
    read_table,
)
from shelfspark.sources.versions import resolve_current_location
from shelfspark.sources.writers import (
    append_new_by_day,
    require_no_path_overlap,
    write_table,
    write_tables,
)
from shelfspark.storage import Scratch


def validate_submissions(
    spark: SparkSession, submissions: str, output_dir: str
) -> Figures:
    """Validate form submissions. Writes ``valid`` and ``quarantine``, both with the list of errors."""
    deduped_df = forms.deduplicate_submissions(
        read_table(spark, submissions, SUBMISSIONS)
    )
    with Scratch(spark, "validate-submissions") as scratch:
        validated_df = scratch.keep(forms.validate_forms(deduped_df), "checked")
        tables = {
            "valid": validated_df.filter("is_valid"),
            "quarantine": validated_df.filter("NOT is_valid"),
        }
        return report("submissions", write_tables(spark, tables, output_dir))


def score_submissions(
    spark: SparkSession, submissions: str, model_dir: str, log: str, quarantine: str
) -> None:
    """Score valid submissions with the saved model, log each once, and quarantine invalid ones."""
    model = BookModel.load(spark, model_dir)
    log_submissions(
        read_table(spark, submissions, SUBMISSIONS), model, model_dir, log, quarantine
    )


def log_submissions(
    submissions: DataFrame, model: BookModel, model_path: str, log: str, quarantine: str
) -> None:
    """Idempotently append new submissions to the prediction log, or to quarantine if invalid.

    Both tables are partitioned by UTC submission date, and only the affected partitions are read.
    """
    spark = submissions.sparkSession
    day_col = utc_day("submitted_at")
    with Scratch(spark, "log-submissions") as scratch:
        validated_df = scratch.keep(
            forms.validate_forms(forms.deduplicate_submissions(submissions)), "checked"
        )
        days = [day for (day,) in validated_df.select(day_col).distinct().collect()]
        scored_df = model.score(forms.normalize_forms(forms.valid(validated_df)))
        log_entries_df = forms.build_log_entries(scored_df, model_path)
        dedup_key = "submission_id"
        run_concurrently(
            spark,
            lambda: append_new_by_day(
                log_entries_df, log, dedup_key, utc_day("timestamp_utc"), days
            ),
            lambda: append_new_by_day(
                forms.get_invalid_rows(validated_df),
                quarantine,
                dedup_key,
                day_col,
                days,
            ),
        )


def score_records(
    spark: SparkSession,
    records: str,
    model_dir: str,
    output_dir: str,
    id_column: str = "id",
    records_format: str | None = None,
) -> Figures:
    """Validate and score a table of book records. Writes ``scored`` and ``quarantine``.

    All fields are optional, and subjects and languages may be arrays or stringified lists. Extra
    Parquet or CSV columns pass through, as does the ``id_column`` of JSON records, as a string.
    Invalid records and malformed JSON are quarantined with their raw content and source file name.
    ``records_format`` is required when the format cannot be inferred from the path's extension.
    """
    model = BookModel.load(spark, model_dir)
    file_format = records_format or infer_file_format(records)
    if file_format not in ("parquet", "csv", "json", "jsonl"):
        raise InputError(
            f"records must be parquet, csv, json or jsonl, not {file_format}"
        )
    with Scratch(spark, "score-records") as scratch:
        if is_json := file_format.startswith("json"):
            listing = FileListing.complete(
                spark,
                resolve_current_location(spark, records),
                JSON_EXTENSIONS,
                scratch,
            )
            input_df = parse_json_records(
                json_documents(listing, lines=file_format == "jsonl"), id_column
            )
        else:
            input_df = read_with_stored_schema(
                spark, records, BOOK_RECORDS, file_format
            )
        observed = Observed(validate_records(input_df))
        validated_df = scratch.keep(observed.rows, "checked")
        valid_df = forms.valid(validated_df).drop(
            "raw", *(("unreadable", "file_name") if is_json else ())
        )
        tables = {
            "scored": model.score(valid_df),
            "quarantine": forms.get_invalid_rows(validated_df),
        }
        counts = write_tables(spark, tables, output_dir)
    validate_outcome_counts("records", observed.count(), counts)
    return report("records", counts)


def validate_batch_requests(
    spark: SparkSession,
    requests: str,
    output_dir: str,
    max_books: int = batches.MAX_BOOKS,
) -> Figures:
    """Validate batch scoring requests, accepting or rejecting each ``body`` as a whole.

    Writes the ``accepted`` requests and their ``books``, which ``score-records`` can read directly.
    Rejected bodies are written unchanged to ``quarantine`` with their status and errors.
    """
    validated_df = batches.validate_requests(
        read_table(spark, requests, batches.REQUESTS), max_books
    )
    with Scratch(spark, "batch-requests") as scratch:
        observed = Observed(validated_df)
        validated_df = scratch.keep(observed.rows, "judged")
        is_accepted = validated_df.status == batches.ACCEPTED
        tables = {
            "accepted": validated_df.filter(is_accepted).drop("body", "books"),
            "quarantine": validated_df.filter(~is_accepted).drop("books"),
            "books": batches.extract_accepted_books(validated_df),
        }
        counts = write_tables(spark, tables, output_dir)
    book_count = counts.pop("books")
    validate_outcome_counts("requests", observed.count(), counts)
    return report("batch requests", counts | {"books": book_count})


def explain_submissions(
    spark: SparkSession, submissions: str, model_dir: str, output: str
) -> None:
    """Write the feature contributions to the saved model's prediction for each valid submission."""
    require_no_path_overlap(spark, output, submissions, model_dir)
    model = BookModel.load(spark, model_dir)
    validated_df = forms.validate_forms(
        forms.deduplicate_submissions(read_table(spark, submissions, SUBMISSIONS))
    )
    books_df = forms.normalize_forms(forms.valid(validated_df))
    write_table(explain_predictions(books_df, model, "submission_id"), output)


def recent_predictions(spark: SparkSession, log: str, entries: int = 10) -> DataFrame:
    """Return the latest prediction log entries, or an empty DataFrame if the log does not exist."""
    return forms.get_recent_predictions(
        read_or_empty(spark, log, PREDICTION_LOG), entries
    )
