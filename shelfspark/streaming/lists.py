"""Streaming ingestion of list responses and list entries."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfspark.operators.dedup import deduplicate_by_key
from shelfspark.plans import archive, payloads
from shelfspark.schemas import BLOCKLIST, LIST_ENTRIES, WEEKLY_PAYLOADS
from shelfspark.sources.responses import as_payloads, assign_ids
from shelfspark.sources.upserts import UpsertTable
from shelfspark.storage import persisted
from shelfspark.streaming.feed import Feed, write_batch
from shelfspark.streaming.state import is_new, with_batch_time

_BOOK_COLUMNS = (
    "book_id",
    "entry_id",
    "title",
    "author",
    "list_name",
    "list_rank",
    "weeks_on_list",
)
_POSITION_COLUMNS = ("entry_id",)


def ingest_lists(
    spark: SparkSession, feed: Feed, output_dir: str, response_files: bool = False
) -> StreamingQuery:
    """Upsert each list's latest version into ``lists`` and send invalid payloads to ``quarantine``.

    Each list is stored as one row, so a correction replaces all its books, even if it is empty. If
    ``response_files`` is set, the source contains one raw response per file instead of a payload
    table. IDs are assigned as in the ``ingest-response-files`` job and recorded in ``files``.
    """

    def process_batch(responses_df: DataFrame, batch_id: int) -> None:
        if response_files:
            file_ids = assign_ids(responses_df, join(output_dir, "files"))
            responses_df = as_payloads(responses_df, file_ids).select(
                *WEEKLY_PAYLOADS.types
            )
        with persisted(
            payloads.without_usable_text(payloads.parse(responses_df))
        ) as parsed_df:
            write_batch(
                payloads.unusable(parsed_df), join(output_dir, "quarantine"), batch_id
            )
            _lists_table(spark, output_dir).upsert(
                payloads.list_versions(parsed_df), batch_id
            )

    stream_df = (
        feed.read_json_files(spark)
        if response_files
        else feed.read(spark, WEEKLY_PAYLOADS)
    )
    return feed.start(stream_df, output_dir, process_batch)


def current_entries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the entries of the lists maintained by :func:`ingest_lists`."""
    return payloads.entries_of(_lists_table(spark, output_dir).read())


def _lists_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, join(output_dir, "lists"), payloads.LIST_KEY, payloads.LATEST_FETCH
    )


def track_unique_books(
    spark: SparkSession, feed: Feed, output_dir: str
) -> StreamingQuery:
    """Maintain one row per book in ``books`` from a stream of list entries.

    State is keyed by (book, list), so no state value grows with a book's number of lists. Each
    micro-batch upserts the affected books and increments their counts for newly seen lists.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_delta = "bigint(is_new AND list_name IS NOT NULL) AS num_lists_appeared"
        _books_table(spark, output_dir).upsert(
            batch_df.selectExpr(*_BOOK_COLUMNS, count_delta), batch_id
        )

    entries_df = archive.with_book_id(feed.read(spark, LIST_ENTRIES)).select(
        *_BOOK_COLUMNS
    )
    deduplicated_df = deduplicate_by_key(
        with_batch_time(entries_df),
        ["book_id", "list_name"],
        archive.longest_run_precedence(),
        is_new=is_new(),
    )
    return feed.start(deduplicated_df, output_dir, process_batch)


def read_current_books(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the books table maintained by :func:`track_unique_books`."""
    return _books_table(spark, output_dir).read()


def _books_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    location = join(output_dir, "books")
    return UpsertTable(
        spark,
        location,
        ["book_id"],
        archive.longest_run_precedence(),
        ["num_lists_appeared"],
    )


def grow_blocklist(spark: SparkSession, feed: Feed, output_dir: str) -> StreamingQuery:
    """Upsert each listed ISBN's latest appearance into ``blocklist`` as entries arrive."""
    appearances_df = archive.appearances(
        feed.read(spark, LIST_ENTRIES), _POSITION_COLUMNS
    )
    return feed.start(
        appearances_df, output_dir, _blocklist_table(spark, output_dir).upsert
    )


def read_current_blocklist(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the blocklist maintained by :func:`grow_blocklist`."""
    return _blocklist_table(spark, output_dir).read().select(*BLOCKLIST.types)


def _blocklist_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    precedence = archive.latest_appearance_precedence(_POSITION_COLUMNS)
    return UpsertTable(
        spark, join(output_dir, "blocklist"), ["primary_isbn13"], precedence
    )
