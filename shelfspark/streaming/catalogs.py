"""Streams that join incoming rows against static lookup tables.

The lookup tables are materialized once at startup rather than for every micro-batch.
"""

from dataclasses import replace
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from shelfspark.operators.dedup import lowest
from shelfspark.plans import library, screening
from shelfspark.schemas import DECODED_LIBRARY_RECORDS, SEARCH_DOCS, VOLUME_RECORDS
from shelfspark.sources.readers import read_or_empty
from shelfspark.sources.upserts import UpsertTable
from shelfspark.sources.writers import write_parquet
from shelfspark.storage import Scratch, persisted
from shelfspark.streaming.feed import Feed, write_batch
from shelfspark.streaming.state import first_arrivals


def enrich_arrivals(
    spark: SparkSession, feed: Feed, catalog: library.Library, output_dir: str
) -> StreamingQuery:
    """Append library metadata to ``library_records`` for each previously unseen ISBN.

    ISBNs with no matching edition are written to ``not_found``. The query is stateless: processed
    ISBNs are tracked in the ``seen`` table.
    """
    lookup_df = write_parquet(
        library.library_records(catalog), join(output_dir, "prepared")
    )

    def process_batch(isbns_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "enrich-arrivals") as scratch:
            isbns_df = first_arrivals(
                isbns_df, batch_id, join(output_dir, "seen"), scratch
            )
            matched_df = lookup_df.join(isbns_df, "primary_isbn13", "left_semi")
            matched_df = write_batch(
                matched_df, join(output_dir, "library_records"), batch_id
            )
            unmatched_df = isbns_df.join(matched_df, "primary_isbn13", "left_anti")
            write_batch(unmatched_df, join(output_dir, "not_found"), batch_id)

    stream_df = library.select_valid_isbns(feed.read(spark, VOLUME_RECORDS))
    return feed.start(stream_df, output_dir, process_batch)


def read_current_library_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the library records written by :func:`enrich_arrivals`."""
    return read_or_empty(
        spark, join(output_dir, "library_records"), DECODED_LIBRARY_RECORDS
    )


def screen_arrivals(
    spark: SparkSession, feed: Feed, screen: screening.Screen, output_dir: str
) -> StreamingQuery:
    """Upsert each ISBN's first accepted document into ``pool`` and log rejects to ``rejected``."""
    screen = replace(
        screen, keys=write_parquet(screen.keys, join(output_dir, "prepared"))
    )

    def process_batch(documents_df: DataFrame, batch_id: int) -> None:
        screened_df = screening.screen_documents(
            documents_df, screen, ("title", "author")
        )
        with persisted(screened_df):
            write_batch(
                screened_df.filter(isnotnull("reason")),
                join(output_dir, "rejected"),
                batch_id,
            )
            accepted_df = screened_df.filter(isnull("reason"))
            _pool_table(spark, output_dir).upsert(
                accepted_df.select(
                    "primary_isbn13", "candidate_id", "title", "author", "publish_year"
                ),
                batch_id,
            )

    return feed.start(feed.read(spark, SEARCH_DOCS), output_dir, process_batch)


def read_current_pool(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the pool of eligible negative examples maintained by :func:`screen_arrivals`."""
    return _pool_table(spark, output_dir).read()


def _pool_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, join(output_dir, "pool"), ["primary_isbn13"], [lowest("candidate_id")]
    )
