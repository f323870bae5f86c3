"""Streaming jobs that score and count form submissions."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfspark.jobs.scoring import log_submissions
from shelfspark.ml.model import BookModel
from shelfspark.plans.submissions import daily_counts, get_validation_outcomes
from shelfspark.schemas import SUBMISSIONS
from shelfspark.sources.upserts import UpsertTable
from shelfspark.storage import Scratch
from shelfspark.streaming.feed import Feed
from shelfspark.streaming.state import StreamDeduplicator


def score_arrivals(
    spark: SparkSession, feed: Feed, model_dir: str, output_dir: str
) -> StreamingQuery:
    """Score incoming submissions, appending to ``prediction_log`` and ``quarantine``.

    The log tracks which submissions have been scored, so the streaming and batch jobs can share
    it when run one at a time.
    """
    model = BookModel.load(spark, model_dir)
    log_path = join(output_dir, "prediction_log")
    quarantine_path = join(output_dir, "quarantine")
    return feed.start(
        feed.read(spark, SUBMISSIONS),
        output_dir,
        lambda batch_df, _: log_submissions(
            batch_df, model, model_dir, log_path, quarantine_path
        ),
    )


def count_arrivals(
    spark: SparkSession, feed: Feed, output_dir: str, remember: str = "1 hour"
) -> StreamingQuery:
    """Maintain daily counts of valid and invalid submissions in ``daily_counts``.

    Each submission is counted once, under its submission date, however late it or its duplicates
    arrive. The state store retains IDs for at most two windows of length ``remember``; older IDs
    are looked up in the ``counted`` table.
    """
    deduplicator = StreamDeduplicator(
        join(output_dir, "counted"), "submission_id", "submitted_day", remember
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "count-arrivals") as scratch:
            new_submissions_df = deduplicator.first_arrivals(batch_df, scratch)
            _counts_table(spark, output_dir).upsert(
                daily_counts(new_submissions_df), batch_id
            )

    stream_df = get_validation_outcomes(feed.read(spark, SUBMISSIONS))
    return feed.start(deduplicator.new_in_period(stream_df), output_dir, process_batch)


def read_current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily counts maintained by :func:`count_arrivals`."""
    return _counts_table(spark, output_dir).read()


def _counts_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    count_cols = ["submission_count", "valid_count", "invalid_count"]
    return UpsertTable(
        spark, join(output_dir, "daily_counts"), ["submitted_day"], summed=count_cols
    )
