"""Library enrichment: join editions, works, authors and search hits into one record per edition."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    nullifzero,
    size,
    transform,
    when,
)

from shelfspark.functions.dates import first_year
from shelfspark.functions.isbn import usable_isbn
from shelfspark.functions.lists import empty_array_if_null
from shelfspark.functions.numbers import page_count
from shelfspark.functions.subjects import series_names
from shelfspark.functions.text import null_if_empty
from shelfspark.operators.joins import lookup_join

# Cap on an author's work count, which keeps new records comparable with saved ones.
MAX_WORKS_COUNTED = 100

# Maximum number of subjects per record.
MAX_SUBJECTS = 10


@dataclass(frozen=True)
class Library:
    """The four library catalog tables, with an optional ISBN filter in ``wanted``."""

    editions: DataFrame
    works: DataFrame
    authors: DataFrame
    search_docs: DataFrame
    wanted: DataFrame | None = None

    def restricted_to(self, isbns: DataFrame) -> Self:
        """Return a copy limited to editions with the given distinct ``primary_isbn13`` values."""
        return replace(self, wanted=isbns.selectExpr("primary_isbn13 AS isbn13"))


def detect_series(works: DataFrame) -> DataFrame:
    """Return each work's series flag and name, derived from its series entries or subjects."""
    return _extract_work_attributes(works).select(
        "work_key", "is_series", "series_name"
    )


def resolve_links(
    library: Library, works_counted: int = MAX_WORKS_COUNTED
) -> DataFrame:
    """Resolve each edition's work, author, author work count and search hit."""
    return _join_edition_details(library, works_counted).select(
        "isbn13",
        "work_key",
        "work_found",
        "author_key",
        "author_found",
        "author_total_works",
        "candidate_id",
    )


def library_records(
    library: Library, works_counted: int = MAX_WORKS_COUNTED
) -> DataFrame:
    """Build one record per edition. Fields from unmatched lookups are left empty."""
    search_hits = library.search_docs.selectExpr(
        "candidate_id",
        "languages AS hit_languages",
        "first_publish_year AS hit_year",
        "ebook_access",
        "has_fulltext",
        "public_scan",
        "archive_ids",
        "edition_count",
    )
    languages = when(size("language_codes") > 0, col("language_codes"))
    return lookup_join(
        _join_edition_details(library, works_counted), search_hits, "candidate_id"
    ).select(
        col("isbn13").alias("primary_isbn13"),
        coalesce(null_if_empty("author_name"), "personal_name").alias("ol_author_name"),
        "ol_publisher",
        languages.otherwise(empty_array_if_null("hit_languages")).alias("ol_languages"),
        col("ebook_access").alias("ol_ebook_access"),
        col("has_fulltext").alias("ol_has_fulltext"),
        col("public_scan").alias("ol_public_scan"),
        empty_array_if_null("archive_ids").alias("ol_archive_ids"),
        col("edition_count").alias("ol_edition_count"),
        "ol_number_of_pages",
        coalesce("is_series", lit(False)).alias("is_series"),
        "series_name",
        "author_total_works",
        col("birth_date").alias("author_birth_date"),
        empty_array_if_null("kept_subjects").alias("ol_subjects"),
        coalesce(nullifzero("hit_year"), "work_year").alias("ol_first_publish_year"),
    )


def select_valid_isbns(records: DataFrame) -> DataFrame:
    """Select ``primary_isbn13`` from the records that have a usable one."""
    return records.select(
        usable_isbn("primary_isbn13").alias("primary_isbn13")
    ).dropna()


def distinct_isbns(records: DataFrame) -> DataFrame:
    """Return the deduplicated result of :func:`select_valid_isbns`."""
    return select_valid_isbns(records).distinct()


def _join_edition_details(library: Library, works_counted: int) -> DataFrame:
    """Join editions to the other tables, first reducing each to its needed fields and unique keys."""
    codes = transform(
        empty_array_if_null("languages.key"),
        lambda key: F.replace(key, lit("/languages/")),
    )
    editions = library.editions.select(
        "isbn13",
        get("works.key", 0).alias("work_key"),
        (size("authors.key") > 0).alias("names_author"),
        _parse_author_key(get("authors.key", 0)).alias("edition_author"),
        get("publishers", 0).alias("ol_publisher"),
        F.filter(codes, lambda code: code != "").alias("language_codes"),
        page_count("number_of_pages").alias("ol_number_of_pages"),
    ).dropDuplicates(["isbn13"])
    if library.wanted is not None:
        editions = editions.join(library.wanted, "isbn13", "left_semi")
    works = _extract_work_attributes(library.works).withColumn("work_found", lit(True))
    authors = library.authors.dropDuplicates(["author_key"]).withColumn(
        "author_found", lit(True)
    )

    author_key = expr("if(names_author, edition_author, work_author)")
    joined = lookup_join(
        editions, _first_search_hit_per_isbn(library.search_docs), "isbn13"
    )
    joined = lookup_join(joined, works, "work_key").withColumn("author_key", author_key)
    return lookup_join(
        joined, _with_work_count(authors, library.works), "author_key"
    ).withColumns(
        {
            "work_found": isnotnull("work_found"),
            "author_found": isnotnull("author_found"),
            "author_total_works": expr(
                f"int(least(zeroifnull(work_count), {works_counted:d}))"
            ),
        }
    )


def _extract_work_attributes(works: DataFrame) -> DataFrame:
    works_with_series = works.withColumn(
        "series_names", series_names("series", "subjects")
    )
    year = coalesce(
        nullifzero("first_publish_year"), nullifzero(first_year("first_publish_date"))
    )
    return works_with_series.select(
        "work_key",
        (size("series_names") > 0).alias("is_series"),
        get("series_names", 0).alias("series_name"),
        F.slice("subjects", 1, MAX_SUBJECTS).alias("kept_subjects"),
        year.alias("work_year"),
        _parse_author_key(get("authors.author.key", 0)).alias("work_author"),
    ).dropDuplicates(["work_key"])


def _with_work_count(authors: DataFrame, works: DataFrame) -> DataFrame:
    """Add ``work_count``, including authors referenced in ``works`` but missing from ``authors``."""
    work_authors = works.select("work_key", explode("authors.author.key").alias("key"))
    work_counts = work_authors.groupBy(
        _parse_author_key("key").alias("author_key")
    ).agg(count_distinct("work_key").alias("work_count"))
    return authors.join(work_counts, "author_key", "full")


def _first_search_hit_per_isbn(search_docs: DataFrame) -> DataFrame:
    candidate_isbns = search_docs.select("candidate_id", explode("isbns").alias("isbn"))
    return candidate_isbns.groupBy(F.replace("isbn", lit("-")).alias("isbn13")).agg(
        F.min("candidate_id").alias("candidate_id")
    )


def _parse_author_key(author_path: Column | str) -> Column:
    return null_if_empty(F.replace(author_path, lit("/authors/")))
