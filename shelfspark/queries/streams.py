"""Queries that process an entire table as a stream and return the final state."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from shelfspark.jobs.inputs import load_library, load_screen
from shelfspark.queries.serving import ensure_serving_model
from shelfspark.schemas import (
    LIST_ENTRIES,
    PREDICTION_LOG,
    SEARCH_DOCS,
    SUBMISSIONS,
    VOLUME_RECORDS,
    WEEKLY_PAYLOADS,
)
from shelfspark.sources.readers import read_or_empty, table_path
from shelfspark.storage import new_unique_dir
from shelfspark.streaming import catalogs, lists, submissions
from shelfspark.streaming.feed import Feed


def stream_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries from the latest version of each weekly list."""
    source = Feed(table_path(data_dir, WEEKLY_PAYLOADS))
    output_dir = new_unique_dir(spark, "list-stream")
    lists.ingest_lists(spark, source, output_dir).awaitTermination()
    return lists.current_entries(spark, output_dir)


def stream_unique_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate list entries to one row per book."""
    source = Feed(table_path(data_dir, LIST_ENTRIES))
    output_dir = new_unique_dir(spark, "book-stream")
    lists.track_unique_books(spark, source, output_dir).awaitTermination()
    return lists.read_current_books(spark, output_dir)


def stream_blocklist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest list appearance for each ISBN."""
    source = Feed(table_path(data_dir, LIST_ENTRIES))
    output_dir = new_unique_dir(spark, "blocklist-stream")
    lists.grow_blocklist(spark, source, output_dir).awaitTermination()
    return lists.read_current_blocklist(spark, output_dir)


def stream_library_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the library record for each enriched book's ISBN."""
    source = Feed(table_path(data_dir, VOLUME_RECORDS))
    output_dir = new_unique_dir(spark, "library-stream")
    catalogs.enrich_arrivals(
        spark, source, load_library(spark, data_dir), output_dir
    ).awaitTermination()
    return catalogs.read_current_library_records(spark, output_dir)


def stream_candidate_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pool of candidates accepted as negative examples."""
    source = Feed(table_path(data_dir, SEARCH_DOCS))
    output_dir = new_unique_dir(spark, "screening-stream")
    catalogs.screen_arrivals(
        spark, source, load_screen(spark, data_dir), output_dir
    ).awaitTermination()
    return catalogs.read_current_pool(spark, output_dir)


def stream_score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged predictions for all valid submissions."""
    source = Feed(table_path(data_dir, SUBMISSIONS))
    output_dir = new_unique_dir(spark, "scoring-stream")
    model_dir = ensure_serving_model(spark, data_dir)
    submissions.score_arrivals(spark, source, model_dir, output_dir).awaitTermination()
    return read_or_empty(
        spark, join(output_dir, "prediction_log"), PREDICTION_LOG
    ).select(
        "submission_id",
        "timestamp_utc",
        "title",
        "bestseller_probability",
        "prediction",
        "label",
        "model_name",
    )


def stream_submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of valid and invalid submissions."""
    source = Feed(table_path(data_dir, SUBMISSIONS))
    output_dir = new_unique_dir(spark, "count-stream")
    submissions.count_arrivals(spark, source, output_dir).awaitTermination()
    return submissions.read_current_counts(spark, output_dir)
