"""Streaming results match batch results regardless of arrival order or micro-batch replay."""

import os
import time
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from shelfspark.jobs.inputs import load_library, load_screen
from shelfspark.queries import enrichment_sql, lists_sql, negatives_sql, streams_sql
from shelfspark.queries.sql_fragments import usable_isbn
from shelfspark.schemas import SUBMISSIONS, VOLUME_RECORDS
from shelfspark.streaming import catalogs, lists, submissions
from shelfspark.streaming.feed import Feed
from tests.support import assert_same_rows, save, query_duckdb


class FailingFeed(Feed):
    """Stream source that fails after writing the second micro-batch, before Spark commits it."""

    def start(self, df, output_dir, on_batch):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")

        return super().start(df, output_dir, write_then_fail)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def run_with_restart(roughened):
    def run(table: str, start_query: Callable[[Feed], StreamingQuery]) -> None:
        input_path = str(Path(roughened) / f"{table}.parquet")
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_query(FailingFeed(input_path, files_per_batch=1)).awaitTermination()
        restarted = start_query(Feed(input_path, files_per_batch=1))
        restarted.awaitTermination()
        # A query with expiring state ends with a no-data micro-batch that only evicts state.
        sources = {
            progress.batchId: progress.sources[0]
            for progress in restarted.recentProgress
        }
        assert [
            n for n, src in sources.items() if src.startOffset != src.endOffset
        ] == [1, 2]

    return run


def test_list_ingest(spark, roughened, output, run_with_restart):
    run_with_restart(
        "weekly_payloads", lambda source: lists.ingest_lists(spark, source, output)
    )
    assert_same_rows(
        lists.current_entries(spark, output),
        query_duckdb(roughened, lists_sql.LATEST_ENTRIES),
    )
    quarantine_sql = f"SELECT fetch_id, status FROM ({lists_sql.PAYLOAD_AUDIT}) WHERE status <> 'usable'"
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("fetch_id", "status"),
        query_duckdb(roughened, quarantine_sql),
    )


def test_unique_books(spark, roughened, output, run_with_restart):
    run_with_restart(
        "list_entries", lambda source: lists.track_unique_books(spark, source, output)
    )
    assert_same_rows(
        lists.read_current_books(spark, output),
        query_duckdb(roughened, streams_sql.CURRENT_BOOKS),
    )


def test_blocklist(spark, roughened, output, run_with_restart):
    run_with_restart(
        "list_entries", lambda source: lists.grow_blocklist(spark, source, output)
    )
    assert_same_rows(
        lists.read_current_blocklist(spark, output),
        query_duckdb(roughened, streams_sql.BLOCKLIST_OF_ARCHIVE),
    )


def test_library_enrichment(spark, roughened, output, run_with_restart):
    library = load_library(spark, roughened)
    run_with_restart(
        "volume_records",
        lambda source: catalogs.enrich_arrivals(spark, source, library, output),
    )
    assert_same_rows(
        catalogs.read_current_library_records(spark, output),
        query_duckdb(roughened, enrichment_sql.RECORDS_OF_ENRICHED_BOOKS),
    )
    not_found_sql = f"""SELECT {usable_isbn("primary_isbn13")} AS primary_isbn13 FROM volume_records
                  EXCEPT SELECT isbn13 FROM library_editions EXCEPT SELECT NULL"""
    assert_same_rows(
        spark.read.parquet(f"{output}/not_found").drop("batch"),
        query_duckdb(roughened, not_found_sql),
    )


def test_enrichment_deduplicates_isbns_without_streaming_state(spark, tiny, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "enriched")
    for batch in range(4):
        # Each file has ten new ISBNs plus all earlier ones, each twice. None are in the library.
        records = [{"primary_isbn13": str(isbn)} for isbn in range(10 * batch + 10)] * 2
        os.utime(
            save(input_dir / f"{batch}.parquet", VOLUME_RECORDS, records),
            (batch, batch),
        )
    source = Feed(str(input_dir), files_per_batch=1)
    query = catalogs.enrich_arrivals(
        spark, source, load_library(spark, tiny), output_dir
    )
    query.awaitTermination()
    assert not any(progress.stateOperators for progress in query.recentProgress)
    not_found_df = spark.read.parquet(f"{output_dir}/not_found").selectExpr(
        "int(primary_isbn13)", "batch"
    )
    assert sorted(not_found_df.collect()) == [(isbn, isbn // 10) for isbn in range(40)]


def test_candidate_screening(spark, roughened, output, run_with_restart):
    screen = load_screen(spark, roughened)
    run_with_restart(
        "search_docs",
        lambda source: catalogs.screen_arrivals(spark, source, screen, output),
    )
    assert_same_rows(
        catalogs.read_current_pool(spark, output),
        query_duckdb(roughened, streams_sql.CANDIDATE_POOL),
    )
    rejected_sql = f"""SELECT candidate_id, verdict AS reason FROM ({negatives_sql.VERDICTS})
                   WHERE verdict NOT IN ('accepted', 'repeat')"""
    assert_same_rows(
        spark.read.parquet(f"{output}/rejected").select("candidate_id", "reason"),
        query_duckdb(roughened, rejected_sql),
    )


def test_daily_counts(spark, roughened, output, run_with_restart):
    run_with_restart(
        "submissions", lambda source: submissions.count_arrivals(spark, source, output)
    )
    assert_same_rows(
        submissions.read_current_counts(spark, output),
        query_duckdb(roughened, streams_sql.DAILY_SUBMISSION_COUNTS),
    )


def test_daily_counts_ignore_late_duplicates_after_state_eviction(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "counts")
    ttl_seconds = 1
    state_row_counts = []
    for batch in range(5):
        # Each file has 50 new submissions (the first five days late) and ten duplicates from file 0.
        ids = [*range(50 * batch, 50 * batch + 50), *range(10)]
        timestamps = {
            i: datetime(2026, 3, 1 + (i % 50 >= 5) * (i // 50), tzinfo=UTC) for i in ids
        }
        records = [{"submission_id": i, "submitted_at": timestamps[i]} for i in ids]
        save(input_dir / f"{batch}.parquet", SUBMISSIONS, records)
        query = submissions.count_arrivals(
            spark, Feed(str(input_dir)), output_dir, f"{ttl_seconds} second"
        )
        query.awaitTermination()
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
        time.sleep(2 * ttl_seconds)
    assert max(state_row_counts) <= 60
    counts_df = submissions.read_current_counts(spark, output_dir).orderBy(
        "submitted_day"
    )
    assert [row.submission_count for row in counts_df.collect()] == [70, 45, 45, 45, 45]
