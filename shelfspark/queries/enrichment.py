"""Queries that match listed books to the volume catalog and the library."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.literals import create_literal_df
from shelfspark.jobs import enrichment as jobs
from shelfspark.jobs.inputs import load_library
from shelfspark.jobs.reporting import warn_if_unreconciled
from shelfspark.plans import archive, library, relevance, volumes
from shelfspark.schemas import (
    CATALOG_VOLUMES,
    DECODED_LIBRARY_RECORDS,
    LIBRARY_AUTHORS,
    LIBRARY_EDITIONS,
    LIBRARY_RECORDS,
    LIBRARY_WORKS,
    LIST_ENTRIES,
    SEARCH_DOCS,
    TITLE_LOOKUPS,
    VARIANT_VOLUMES,
    VOLUME_RECORDS,
)
from shelfspark.sources.readers import load, read_or_empty, table_path
from shelfspark.storage import new_unique_dir


def _load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.select_book_columns(load(spark, data_dir, LIST_ENTRIES))


def _load_books_with_cache_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    saved_df = load(spark, data_dir, VOLUME_RECORDS).select(
        "record_id", "primary_isbn13", "list_title", "match_method", "page_count"
    )
    return volumes.assign_cache_actions(
        _load_books(spark, data_dir), volumes.build_cache(saved_df)
    )


def extract_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested volume catalog into typed rows."""
    return volumes.extract_volumes(load(spark, data_dir, CATALOG_VOLUMES))


def match_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listed book to a volume by ISBN, falling back to title and author."""
    matches_df = volumes.match_volumes(
        _load_books(spark, data_dir), load(spark, data_dir, CATALOG_VOLUMES)
    )
    return matches_df.select("book_id", "match_method", "volume_id", "page_count")


def relevance_title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most relevant volume by title and author for each book without an ISBN match."""
    return relevance.search_by_title(
        _load_books(spark, data_dir), load(spark, data_dir, CATALOG_VOLUMES)
    )


def match_title_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match books without an ISBN against the union of catalog and variant volumes."""
    catalog_df = load(spark, data_dir, CATALOG_VOLUMES).union(
        load(spark, data_dir, VARIANT_VOLUMES)
    )
    return relevance.find_volumes(
        load(spark, data_dir, TITLE_LOOKUPS), catalog_df, "lookup_id"
    )


def triage_volume_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each book's cached volume record can be reused."""
    return _load_books_with_cache_actions(spark, data_dir).select(
        "book_id", "cache_key", "saved.record_id", "action"
    )


def reconcile_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliation counts to verify that volume enrichment accounts for every book."""
    outcomes_df = volumes.get_match_outcomes(
        _load_books_with_cache_actions(spark, data_dir),
        load(spark, data_dir, CATALOG_VOLUMES),
    )
    return warn_if_unreconciled(
        volumes.reconcile(_load_books(spark, data_dir), outcomes_df)
    )


def enrich_from_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed book that has a volume, from a valid cached record or a new match."""
    output_dir = new_unique_dir(spark, "enrich-from-volumes")
    entries_path = table_path(data_dir, LIST_ENTRIES)
    catalog_path = table_path(data_dir, CATALOG_VOLUMES)
    jobs.enrich_from_volumes(
        spark,
        entries_path,
        catalog_path,
        output_dir,
        table_path(data_dir, VOLUME_RECORDS),
    )
    return spark.read.parquet(join(output_dir, "enriched")).drop("record_id")


def observe_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation metrics observed while the volume enrichment job writes."""
    output_dir = new_unique_dir(spark, "enrich-from-volumes")
    entries_path = table_path(data_dir, LIST_ENTRIES)
    catalog_path = table_path(data_dir, CATALOG_VOLUMES)
    cache_path = table_path(data_dir, VOLUME_RECORDS)
    metrics = jobs.enrich_from_volumes(
        spark, entries_path, catalog_path, output_dir, cache_path
    )
    rows = [
        {"measure": measure, "row_count": count} for measure, count in metrics.items()
    ]
    return create_literal_df(spark, rows, "measure string, row_count bigint")


def enrichment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books that need manual review because they have no volume match or no page count."""
    books_df = archive.select_book_columns(
        load(spark, data_dir, LIST_ENTRIES), "publisher", "list_rank"
    )
    cache_df = volumes.build_cache(load(spark, data_dir, VOLUME_RECORDS))
    return volumes.get_rejected_books(
        volumes.enrich(books_df, cache_df, load(spark, data_dir, CATALOG_VOLUMES))
    )


def detect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each library work belongs to a series."""
    return library.detect_series(load(spark, data_dir, LIBRARY_WORKS))


def resolve_library_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each edition's work, author, author work count and search hit."""
    return library.resolve_links(load_library(spark, data_dir))


def extract_library_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a library record for each edition."""
    return library.library_records(load_library(spark, data_dir))


def enrich_from_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incremental library enrichment and return only the new records."""
    output_dir = new_unique_dir(spark, "enrich-from-library")
    input_tables = (
        VOLUME_RECORDS,
        LIBRARY_EDITIONS,
        LIBRARY_WORKS,
        LIBRARY_AUTHORS,
        SEARCH_DOCS,
    )
    jobs.enrich_from_library(
        spark,
        *(table_path(data_dir, table) for table in input_tables),
        output_dir,
        table_path(data_dir, LIBRARY_RECORDS),
    )
    return read_or_empty(
        spark, join(output_dir, "new_records.jsonl"), DECODED_LIBRARY_RECORDS
    )
