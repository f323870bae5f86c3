"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from shelfspark.errors import InputError
from shelfspark.functions.isbn import lenient_isbn
from shelfspark.jobs.reporting import log
from shelfspark.plans.library import Library
from shelfspark.plans.screening import ISBN_COLUMNS, Screen, build_match_keys
from shelfspark.schemas import (
    LABELED_BOOKS,
    LIBRARY_AUTHORS,
    LIBRARY_EDITIONS,
    LIBRARY_WORKS,
    LIST_ENTRIES,
    SCREEN_PHRASES,
    SEARCH_DOCS,
    TableSchema,
)
from shelfspark.sources.readers import (
    conform_to_schema,
    infer_file_format,
    load,
    read_with_stored_schema,
    read_table,
)

_LIBRARY_LAYOUTS = (LIBRARY_EDITIONS, LIBRARY_WORKS, LIBRARY_AUTHORS, SEARCH_DOCS)

# Accepted names for a blocklist's title and author columns, in order of precedence.
_BLOCKLIST_COLUMN_ALIASES = {
    "title": ("title", "book_title", "name", "list_title"),
    "author": ("author", "book_author", "contributor", "list_author"),
}
_BLOCKLIST_COLUMNS = (
    *ISBN_COLUMNS,
    *_BLOCKLIST_COLUMN_ALIASES["title"],
    *_BLOCKLIST_COLUMN_ALIASES["author"],
)
_BLOCKLIST_LAYOUT = TableSchema(
    "blocklist", dict.fromkeys(_BLOCKLIST_COLUMNS, "string")
)

# Sampled negatives store the raw ISBN, while training tables store the normalized one.
_NEGATIVES_LAYOUT = TableSchema(
    "negatives", LABELED_BOOKS.types | {"primary_isbn13": "string"}, "row_id"
)


def read_blocklist_books(spark: SparkSession, path: str) -> DataFrame:
    """Read the books to exclude from the negatives, from a blocklist or the list archive.

    Only ``primary_isbn13`` is required. Uses all ISBN columns and the first title and author
    aliases present in the table. JSON fields can vary by record, so the aliases are coalesced.
    """
    raw_df = read_with_stored_schema(spark, path, _BLOCKLIST_LAYOUT)
    text_cols = []
    for field, aliases in _BLOCKLIST_COLUMN_ALIASES.items():
        if not (
            present_aliases := [alias for alias in aliases if alias in raw_df.columns]
        ):
            log.warning(
                "the blocklist %s has no %s column, so it bars less", path, field
            )
        is_json = infer_file_format(path).startswith("json")
        text_cols.append(
            coalesce(*(aliases if is_json else present_aliases[:1] or [field])).alias(
                field
            )
        )
    return conform_to_schema(raw_df, _BLOCKLIST_LAYOUT, _BLOCKLIST_COLUMNS[1:]).select(
        *ISBN_COLUMNS, *text_cols
    )


def read_labeled_books(spark: SparkSession, path: str) -> DataFrame:
    """Read the training table, raising ``InputError`` unless every label is 0 or 1."""
    books_df = read_table(spark, path, LABELED_BOOKS)
    invalid_df = books_df.filter("is_bestseller IS NULL OR is_bestseller NOT IN (0, 1)")
    invalid_count, example_id = invalid_df.agg(count("*"), F.min("row_id")).first()
    if invalid_count:
        raise InputError(
            f"is_bestseller is not 0 or 1 in {invalid_count} rows, such as row_id {example_id}"
        )
    return books_df


def read_negatives(spark: SparkSession, path: str) -> DataFrame:
    """Read negatives from a sample or a training table. Missing columns are filled with nulls."""
    raw_df = read_with_stored_schema(spark, path, _NEGATIVES_LAYOUT)
    if "row_id" not in raw_df.columns:
        raw_df = raw_df.withColumnRenamed("candidate_id", "row_id")
    conformed_df = conform_to_schema(
        raw_df, _NEGATIVES_LAYOUT, optional=_NEGATIVES_LAYOUT.data_columns
    )
    isbn = coalesce("isbn13_clean", lenient_isbn("primary_isbn13"))
    return conformed_df.filter("is_bestseller IS DISTINCT FROM 1").withColumn(
        "isbn13_clean", isbn
    )


def read_screen(spark: SparkSession, blocklist_path: str, phrases_path: str) -> Screen:
    """Build screening rules from blocked phrases and a blocklist, its imported keys, or the archive."""
    match_keys_df = read_with_stored_schema(spark, blocklist_path, _BLOCKLIST_LAYOUT)
    if "match_key" not in match_keys_df.columns:
        match_keys_df = build_match_keys(read_blocklist_books(spark, blocklist_path))
    return Screen.of(match_keys_df, read_table(spark, phrases_path, SCREEN_PHRASES))


def load_screen(spark: SparkSession, data_dir: str) -> Screen:
    """Build screening rules from the list archive and blocked phrases in ``data_dir``."""
    match_keys_df = build_match_keys(load(spark, data_dir, LIST_ENTRIES))
    return Screen.of(match_keys_df, load(spark, data_dir, SCREEN_PHRASES))


def read_library(spark: SparkSession, *paths: str) -> Library:
    """Read the library's editions, works, authors and search documents, in that order."""
    return Library(
        *(
            read_table(spark, *table_spec)
            for table_spec in zip(paths, _LIBRARY_LAYOUTS, strict=True)
        )
    )


def load_library(spark: SparkSession, data_dir: str) -> Library:
    """Load the library tables from ``data_dir``."""
    return Library(*(load(spark, data_dir, schema) for schema in _LIBRARY_LAYOUTS))
