"""Jobs that enrich listed books from the volume catalog and the library."""

from functools import partial
from posixpath import join

from pyspark.sql import SparkSession

from shelfspark import storage
from shelfspark.jobs.inputs import read_library
from shelfspark.jobs.reporting import Figures, report, validate_match_counts
from shelfspark.plans import archive, library, volumes
from shelfspark.schemas import (
    CATALOG_VOLUMES,
    DECODED_VOLUME_RECORDS,
    LIBRARY_RECORDS,
    LIST_ENTRIES,
    VOLUME_RECORDS,
    TableSchema,
)
from shelfspark.session import run_concurrently
from shelfspark.sources.observed import Observed
from shelfspark.sources.readers import (
    conform_to_schema,
    get_max_id,
    assign_row_ids,
    read_json,
    read_or_empty,
    read_table,
)
from shelfspark.sources.upserts import UpsertTable
from shelfspark.sources.writers import (
    append_new,
    append_table,
    require_no_path_overlap,
    write_table,
    write_tables,
)

_ENRICHED_ISBNS_LAYOUT = TableSchema(VOLUME_RECORDS.name, {"primary_isbn13": "string"})


def enrich_from_volumes(
    spark: SparkSession,
    entries: str,
    catalog: str,
    output_dir: str,
    saved_records: str | None = None,
    trial_limit: int | None = None,
) -> Figures:
    """Match each book in the list archive to a catalog volume, reusing trusted cached matches.

    Writes ``enriched``, ``not_found.csv`` and ``without_pages.csv``. The first run seeds ``cache``
    from ``saved_records``; every run reads the cache and upserts its new matches into it.
    ``trial_limit`` restricts a trial run to the first books by ID.
    """
    books_df = archive.select_book_columns(
        read_table(spark, entries, LIST_ENTRIES), "publisher", "list_rank"
    )
    if trial_limit is not None:
        books_df = books_df.orderBy("book_id").limit(trial_limit)
    cache = UpsertTable(spark, join(output_dir, "cache"), ["cache_key"])

    def seed_cache() -> None:
        if cache.next_batch() == 0:
            saved_df = read_or_empty(spark, saved_records, VOLUME_RECORDS)
            cache.upsert(volumes.build_cache(saved_df).drop("record_id"), 0)

    with storage.Scratch(spark, "enrich-from-volumes") as scratch:
        observed_books = Observed(books_df)
        materialize_books = partial(scratch.keep, observed_books.rows, "books")
        books_df, _ = run_concurrently(spark, materialize_books, seed_cache)
        enriched_df = volumes.enrich(
            books_df, cache.read(), read_table(spark, catalog, CATALOG_VOLUMES)
        )
        observed_outcomes = Observed(enriched_df, **volumes.outcome_count_aggregates())
        enriched_df = scratch.keep(observed_outcomes.rows, "enriched")
        if (counts := _reconcile_counts(observed_books, observed_outcomes)) is None:
            counts = dict(volumes.reconcile(books_df, enriched_df).collect())
        validate_match_counts(counts["expected"], counts["found"], counts["not_found"])
        tables = {
            "enriched": volumes.found(enriched_df),
            "not_found.csv": volumes.not_found(enriched_df),
            "without_pages.csv": volumes.without_pages(enriched_df),
        }
        run_concurrently(
            spark,
            lambda: write_tables(spark, tables, output_dir),
            lambda: cache.upsert(
                volumes.get_cache_updates(enriched_df), cache.next_batch()
            ),
        )
    return report("volume enrichment", counts)


def _reconcile_counts(expected: Observed, outcomes: Observed) -> Figures | None:
    """Return the counts observed on write, or None if a saved record has an unknown match method."""
    counts = {name: n for name, n in outcomes.figures().items() if name != "rows"}
    method_counts = {
        name: counts.pop(name) for name in list(counts) if name.startswith("method:")
    }
    if sum(method_counts.values()) != counts["found"]:
        return None
    return (
        {"expected": expected.count()}
        | counts
        | {name: n for name, n in method_counts.items() if n}
    )


def rebuild_volume_table(
    spark: SparkSession, json_dir: str, output: str, json_lines: bool = False
) -> None:
    """Rebuild the enriched table from a directory of saved JSON records.

    Files are read whole unless ``json_lines`` is set, which requires one record per line.
    """
    require_no_path_overlap(spark, output, json_dir)
    write_table(read_json(spark, json_dir, DECODED_VOLUME_RECORDS, json_lines), output)


def enrich_from_library(
    spark: SparkSession,
    volume_records: str,
    editions: str,
    works: str,
    authors: str,
    search_docs: str,
    output_dir: str,
    earlier_records: str | None = None,
) -> Figures:
    """Incrementally add library metadata for enriched books that do not have it yet.

    ``library_records`` is seeded from ``earlier_records`` and is append-only, so it also serves as
    a checkpoint for interrupted runs. New records are also appended to ``new_records.jsonl``. ISBNs
    with no matching edition are written to ``not_found.csv`` and retried on the next run.
    """
    table_path = join(output_dir, "library_records")
    if not storage.is_complete(spark, table_path):
        require_no_path_overlap(spark, table_path, *filter(None, [earlier_records]))
        write_table(read_or_empty(spark, earlier_records, LIBRARY_RECORDS), table_path)
    existing_df = spark.read.schema(LIBRARY_RECORDS.ddl).parquet(table_path)
    isbns_df = library.distinct_isbns(
        read_table(spark, volume_records, _ENRICHED_ISBNS_LAYOUT)
    )
    catalog = read_library(spark, editions, works, authors, search_docs)

    with storage.Scratch(spark, "enrich-from-library") as scratch:
        pending_df = isbns_df.join(
            library.distinct_isbns(existing_df), "primary_isbn13", "left_anti"
        )
        pending_df = scratch.keep(pending_df, "pending")
        new_records_df = scratch.keep(
            library.library_records(catalog.restricted_to(pending_df)), "added"
        )
        unmatched_df = pending_df.join(new_records_df, "primary_isbn13", "left_anti")
        pending_count, added_count, max_id, *_ = run_concurrently(
            spark,
            pending_df.count,
            new_records_df.count,
            lambda: get_max_id(existing_df, "library_record_id"),
            lambda: write_table(unmatched_df, join(output_dir, "not_found.csv")),
            lambda: append_new(
                new_records_df, join(output_dir, "new_records.jsonl"), "primary_isbn13"
            ),
        )
        # Write this table last, because the append marks the ISBNs as processed.
        with_ids_df = assign_row_ids(new_records_df, "library_record_id", max_id)
        append_table(conform_to_schema(with_ids_df, LIBRARY_RECORDS), table_path)
    metrics = {
        "pending": pending_count,
        "added": added_count,
        "not_found": pending_count - added_count,
    }
    return report("library enrichment", metrics)
