"""Explicit schemas for the jobs' input tables. Types are never inferred from data."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A table name and a mapping of its columns to Spark types.

    ``row_id`` names the column that records write order. If the input files lack this column, IDs
    are generated on read.
    """

    name: str
    types: dict[str, str]
    row_id: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    @property
    def data_columns(self) -> list[str]:
        """All column names except the row ID."""
        return [column for column in self.types if column != self.row_id]


WEEKLY_PAYLOADS = TableSchema(
    "weekly_payloads",
    {"fetch_id": "bigint", "fetched_at": "timestamp", "payload": "string"},
)

LIST_ENTRIES = TableSchema(
    "list_entries",
    {
        "entry_id": "bigint",
        "published_date": "date",
        "bestsellers_date": "date",
        "list_name": "string",
        "display_name": "string",
        "list_name_encoded": "string",
        "list_rank": "int",
        "rank_last_week": "int",
        "weeks_on_list": "int",
        "title": "string",
        "author": "string",
        "publisher": "string",
        "description": "string",
        "primary_isbn10": "string",
        "primary_isbn13": "string",
        "product_url": "string",
    },
    row_id="entry_id",
)

UNIQUE_BOOKS = TableSchema(
    "unique_books",
    {"book_id": "string", **LIST_ENTRIES.types, "num_lists_appeared": "bigint"},
)

BLOCKLIST = TableSchema(
    "blocklist",
    {
        "primary_isbn13": "string",
        "list_title": "string",
        "list_author": "string",
        "published_date": "date",
    },
)

CATALOG_VOLUMES = TableSchema(
    "catalog_volumes",
    {
        "volume_id": "string",
        "hit_rank": "int",
        "volume_info": (
            "struct<title:string,subtitle:string,authors:array<string>,publisher:string,"
            "published_date:string,description:string,page_count:string,"
            "categories:array<string>,average_rating:double,ratings_count:int,language:string,"
            "maturity_rating:string,preview_link:string,info_link:string,"
            "industry_identifiers:array<struct<scheme:string,identifier:string>>>"
        ),
    },
)

VOLUME_RECORDS = TableSchema(
    "volume_records",
    {
        "record_id": "bigint",
        "primary_isbn13": "string",
        "list_title": "string",
        "list_author": "string",
        "list_publisher": "string",
        "weeks_on_list": "int",
        "list_rank": "int",
        "list_name": "string",
        "num_lists_appeared": "bigint",
        "match_method": "string",
        "volume_id": "string",
        "volume_title": "string",
        "volume_subtitle": "string",
        "volume_authors": "string",
        "volume_publisher": "string",
        "volume_published_date": "string",
        "volume_description": "string",
        "page_count": "int",
        "categories": "string",
        "average_rating": "double",
        "ratings_count": "int",
        "volume_language": "string",
        "maturity_rating": "string",
        "preview_link": "string",
        "info_link": "string",
    },
    row_id="record_id",
)

DECODED_VOLUME_RECORDS = TableSchema(
    "decoded_volume_records",
    VOLUME_RECORDS.types
    | {"volume_authors": "array<string>", "categories": "array<string>"},
    row_id="record_id",
)

LIBRARY_EDITIONS = TableSchema(
    "library_editions",
    {
        "isbn13": "string",
        "number_of_pages": "string",
        "publishers": "array<string>",
        "languages": "array<struct<key:string>>",
        "works": "array<struct<key:string>>",
        "authors": "array<struct<key:string>>",
    },
)

LIBRARY_WORKS = TableSchema(
    "library_works",
    {
        "work_key": "string",
        "series": "array<string>",
        "subjects": "array<string>",
        "first_publish_year": "int",
        "first_publish_date": "string",
        "authors": "array<struct<author:struct<key:string>>>",
    },
)

LIBRARY_AUTHORS = TableSchema(
    "library_authors",
    {
        "author_key": "string",
        "author_name": "string",
        "personal_name": "string",
        "birth_date": "string",
    },
)

SEARCH_DOCS = TableSchema(
    "search_docs",
    {
        "candidate_id": "bigint",
        "isbns": "array<string>",
        "title": "string",
        "author_names": "array<string>",
        "first_publish_year": "int",
        "number_of_pages_median": "int",
        "publishers": "array<string>",
        "subjects": "array<string>",
        "edition_count": "int",
        "ebook_access": "string",
        "languages": "array<string>",
        "has_fulltext": "boolean",
        "public_scan": "boolean",
        "archive_ids": "array<string>",
    },
    row_id="candidate_id",
)

LIBRARY_RECORDS = TableSchema(
    "library_records",
    {
        "library_record_id": "bigint",
        "primary_isbn13": "string",
        "ol_author_name": "string",
        "ol_publisher": "string",
        "ol_languages": "string",
        "ol_ebook_access": "string",
        "ol_has_fulltext": "string",
        "ol_public_scan": "string",
        "ol_archive_ids": "string",
        "ol_edition_count": "int",
        "ol_number_of_pages": "int",
        "is_series": "string",
        "series_name": "string",
        "author_total_works": "int",
        "author_birth_date": "string",
        "ol_subjects": "string",
        "ol_first_publish_year": "string",
    },
    row_id="library_record_id",
)

DECODED_LIBRARY_RECORDS = TableSchema(
    "decoded_library_records",
    {column: LIBRARY_RECORDS.types[column] for column in LIBRARY_RECORDS.data_columns}
    | {
        "ol_languages": "array<string>",
        "ol_has_fulltext": "boolean",
        "ol_public_scan": "boolean",
        "ol_archive_ids": "array<string>",
        "is_series": "boolean",
        "ol_subjects": "array<string>",
        "ol_first_publish_year": "int",
    },
)

LABELED_BOOKS = TableSchema(
    "labeled_books",
    {
        "row_id": "bigint",
        "isbn13_clean": "string",
        "title": "string",
        "author": "string",
        "publisher": "string",
        "publish_year": "int",
        "page_count": "int",
        "ol_edition_count": "int",
        "ol_subjects": "string",
        "ol_ebook_access": "string",
        "ol_languages": "string",
        "ol_first_publish_year": "int",
        "is_bestseller": "int",
    },
    row_id="row_id",
)

BOOK_RECORDS = TableSchema(
    "book_records",
    {
        "title": "string",
        "author": "string",
        "publisher": "string",
        "publish_year": "int",
        "page_count": "int",
        "ol_edition_count": "int",
        "ol_subjects": "array<string>",
        "ol_ebook_access": "string",
        "ol_languages": "array<string>",
        "ol_first_publish_year": "int",
    },
)

SUBMISSIONS = TableSchema(
    "submissions",
    {
        "submission_id": "bigint",
        "submitted_at": "timestamp",
        "title": "string",
        "author": "string",
        "publisher": "string",
        "original_year": "string",
        "edition_year": "string",
        "page_count": "string",
        "edition_count": "string",
        "subjects": "string",
        "languages": "string",
        "availability": "string",
    },
)

PREDICTION_LOG = TableSchema(
    "prediction_log",
    {
        "submission_id": "bigint",
        "timestamp_utc": "timestamp",
        "title": "string",
        "author": "string",
        "publisher": "string",
        "original_publication_year": "int",
        "edition_publication_year": "int",
        "page_count": "int",
        "number_of_editions": "int",
        "genres_or_subjects": "string",
        "language": "string",
        "digital_availability": "string",
        "bestseller_probability": "double",
        "prediction": "int",
        "label": "string",
        "model_name": "string",
        "origin": "string",
    },
)

SCREEN_PHRASES = TableSchema(
    "screen_phrases", {"phrase": "string", "applies_to": "string"}
)

TITLE_LOOKUPS = TableSchema(
    "title_lookups",
    {"lookup_id": "bigint", "title": "string", "author": "string"},
    "lookup_id",
)

VARIANT_VOLUMES = TableSchema("variant_volumes", CATALOG_VOLUMES.types)
