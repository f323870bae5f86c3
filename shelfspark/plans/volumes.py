"""Enrichment of listed books from the volume catalog, with a cache of previous matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    lower,
    struct,
    substring,
    transform,
    translate,
    when,
    zeroifnull,
)

from shelfspark.functions.isbn import catalog_isbn, usable_isbn
from shelfspark.functions.lists import (
    decode_list_text,
    encode_list_text,
    empty_array_if_null,
)
from shelfspark.functions.numbers import page_count
from shelfspark.functions.text import normalize, strip
from shelfspark.operators.dedup import deduplicate_by_key
from shelfspark.operators.joins import lookup_join
from shelfspark.schemas import VOLUME_RECORDS

# Values of the match_method column.
MATCH_BY_ISBN = "isbn"
MATCH_BY_TITLE = "title_author"
MATCH_PAGE_COUNT_FALLBACK = "title_author_same_isbn_page_count_fallback"
NOT_FOUND = "not_found"

# Matches not confirmed by an ISBN may be a different edition, so they are never reused.
UNCONFIRMED_METHODS = (MATCH_BY_TITLE, "title_author_page_count_fallback")

# In a cache key, space, slash and backslash become "_", "-" and "-"; the rest are removed.
_KEY_TRANSLATION = (' /\\:*?"<>|', "_--")
_KEY_TITLE_LENGTH = 50

_LIST_COLUMNS = ("volume_authors", "categories")


def extract_volumes(catalog: DataFrame) -> DataFrame:
    """Flatten the catalog to one typed row per volume."""
    info = col("volume_info")
    return catalog.select(
        "volume_id",
        info["title"].alias("volume_title"),
        info["subtitle"].alias("volume_subtitle"),
        empty_array_if_null(info["authors"]).alias("volume_authors"),
        info["publisher"].alias("volume_publisher"),
        info["published_date"].alias("volume_published_date"),
        info["description"].alias("volume_description"),
        page_count(info["page_count"]).alias("page_count"),
        empty_array_if_null(info["categories"]).alias("categories"),
        "volume_info.average_rating",
        "volume_info.ratings_count",
        info["language"].alias("volume_language"),
        "volume_info.maturity_rating",
        "volume_info.preview_link",
        "volume_info.info_link",
    ).dropDuplicates(["volume_id"])


def volume_isbns() -> Column:
    """Return a catalog row's identifiers, normalized for use as ISBN join keys."""
    return transform("volume_info.industry_identifiers.identifier", catalog_isbn)


def match_volumes(books: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``match_method``, ``volume_id`` and ``page_count`` to each book.

    Use the top-ranked ISBN hit, falling back to the top-ranked title and author hit. If the ISBN
    hit has no page count, prefer a title hit that has one and lists the same ISBN. The catalog is
    pre-aggregated to one hit per join key, so titles with many volumes do not fan out the join.
    """
    pages = page_count("volume_info.page_count").alias("page_count")
    hits_by_isbn = (
        catalog.select(
            explode(volume_isbns()).alias("isbn_key"), "hit_rank", "volume_id", pages
        )
        .groupBy("isbn_key")
        .agg(F.min(struct("hit_rank", "volume_id", "page_count")).alias("isbn_hit"))
    )
    title_keys = _title_keys("volume_info.title", get("volume_info.authors", 0))
    hit = struct("hit_rank", "volume_id", pages, volume_isbns().alias("isbns"))
    hits_by_title = catalog.groupBy(title_keys).agg(F.min(hit).alias("title_hit"))
    keyed = books.select(
        "*",
        catalog_isbn("primary_isbn13").alias("isbn_key"),
        *_title_keys("title", "author"),
    )
    hits = lookup_join(keyed, hits_by_isbn, "isbn_key")
    hits = lookup_join(hits, hits_by_title, ["title_key", "author_key"])

    isbn_hit = col("isbn_hit")
    title_hit = when(
        (col("title_key") != "") & (col("author_key") != ""), col("title_hit")
    )
    use_page_count_fallback = (
        isbn_hit["page_count"].isNull()
        & title_hit["page_count"].isNotNull()
        & array_contains(title_hit["isbns"], col("isbn_key"))
    )
    method = (
        when(use_page_count_fallback, MATCH_PAGE_COUNT_FALLBACK)
        .when(isbn_hit.isNotNull(), MATCH_BY_ISBN)
        .when(title_hit.isNotNull(), MATCH_BY_TITLE)
        .otherwise(NOT_FOUND)
    )
    is_isbn_match = col("match_method") == MATCH_BY_ISBN
    best_hit = when(is_isbn_match, isbn_hit).otherwise(title_hit.dropFields("isbns"))
    return hits.withColumn("match_method", method).select(
        *books.columns,
        "match_method",
        best_hit["volume_id"].alias("volume_id"),
        best_hit["page_count"].alias("page_count"),
    )


def _title_keys(title: Column | str, author: Column | str) -> list[Column]:
    return [normalize(title).alias("title_key"), normalize(author).alias("author_key")]


def cache_key(isbn: Column | str, title: Column | str) -> Column:
    """Build a book's cache key from its ISBN, falling back to its title."""
    title_slug = translate(lower(strip(title)), *_KEY_TRANSLATION)
    return concat(
        lit("book_"),
        coalesce(
            usable_isbn(isbn), substring(title_slug, 1, _KEY_TITLE_LENGTH), lit("")
        ),
    )


def build_cache(records: DataFrame) -> DataFrame:
    """Build the cache from saved volume records, keeping the latest per ``cache_key``."""
    keyed = records.withColumn("cache_key", cache_key("primary_isbn13", "list_title"))
    return deduplicate_by_key(keyed, ["cache_key"], ["record_id"])


def assign_cache_actions(books: DataFrame, cache: DataFrame) -> DataFrame:
    """Add each book's ``cache_key``, its cached record (``saved``) and an ``action``.

    The action is ``reuse`` if the cached record has a page count and was confirmed by ISBN,
    ``refetch`` for any other cached record, and ``new`` on a cache miss.
    """
    record_columns = [column for column in cache.columns if column != "cache_key"]
    cached_records = cache.select("cache_key", struct(*record_columns).alias("saved"))
    is_confirmed = ~coalesce("saved.match_method", lit("")).isin(*UNCONFIRMED_METHODS)
    action = (
        when(isnull("saved"), "new")
        .when((col("saved.page_count") > 0) & is_confirmed, "reuse")
        .otherwise("refetch")
    )
    keyed = books.withColumn("cache_key", cache_key("primary_isbn13", "title"))
    return lookup_join(keyed, cached_records, "cache_key").withColumn("action", action)


def fetch_volume_records(books: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one volume record per unique book; ``source`` is ``catalog`` or ``not_found``."""
    matched = match_volumes(books, catalog).drop("page_count")
    records = lookup_join(matched, extract_volumes(catalog), "volume_id").withColumns(
        {
            "source": when(isnull("volume_id"), NOT_FOUND).otherwise("catalog"),
            "list_title": strip("title"),
            "list_author": strip("author"),
            "list_publisher": col("publisher"),
        }
    )
    return _to_volume_records(records)


def _to_volume_records(enriched: DataFrame) -> DataFrame:
    """Select the record columns, using the unique, deterministic ``entry_id`` as ``record_id``."""
    columns = VOLUME_RECORDS.data_columns
    return enriched.selectExpr("entry_id AS record_id", "book_id", "source", *columns)


def enrich(books: DataFrame, cache: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one volume record per unique book, reusing cached records where possible.

    ``source`` is ``cache``, ``catalog`` or ``not_found``.
    """
    is_reusable = col("action") == "reuse"
    cached_records = (
        assign_cache_actions(books, cache)
        .filter(is_reusable)
        .select("entry_id", "book_id", lit("cache").alias("source"), "saved.*")
        .withColumns({column: decode_list_text(column) for column in _LIST_COLUMNS})
    )
    books_to_fetch = assign_cache_actions(
        books, cache.select("cache_key", "match_method", "page_count")
    ).filter(~is_reusable)
    return _to_volume_records(cached_records).unionByName(
        fetch_volume_records(books_to_fetch, catalog)
    )


def get_match_outcomes(books_with_actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return only ``source``, ``match_method`` and ``page_count``; cheaper than :func:`enrich`."""
    is_reusable = col("action") == "reuse"
    source = (
        when(is_reusable, "cache")
        .when(isnull("volume_id"), NOT_FOUND)
        .otherwise("catalog")
    )
    return match_volumes(books_with_actions, catalog).select(
        source.alias("source"),
        *(
            when(is_reusable, col(f"saved.{column}"))
            .otherwise(col(column))
            .alias(column)
            for column in ("match_method", "page_count")
        ),
    )


def found(enriched: DataFrame) -> DataFrame:
    """Return the books that matched a volume."""
    return enriched.filter(col("source") != NOT_FOUND)


def get_rejected_books(enriched: DataFrame) -> DataFrame:
    """Return books that need a manual lookup; ``problem`` is ``not_found`` or ``without_pages``."""
    return enriched.filter("page_count IS NULL OR page_count <= 0").selectExpr(
        "book_id",
        f"if(source = '{NOT_FOUND}', source, 'without_pages') AS problem",
        "list_title AS title",
        "list_author AS author",
        "primary_isbn13",
        "volume_id",
        "volume_title",
        "match_method",
    )


def not_found(enriched: DataFrame) -> DataFrame:
    """Return the ID, title, author and ISBN of unmatched books from :func:`get_rejected_books`."""
    unmatched = get_rejected_books(enriched).filter(col("problem") == NOT_FOUND)
    return unmatched.select("book_id", "title", "author", "primary_isbn13")


def without_pages(enriched: DataFrame) -> DataFrame:
    """Return books from :func:`get_rejected_books` that matched a volume but have no page count."""
    return get_rejected_books(found(enriched)).drop("problem")


def get_cache_updates(enriched: DataFrame) -> DataFrame:
    """Return new catalog matches as cache rows, keeping the highest ``book_id`` per cache key."""
    new_matches = enriched.filter("source = 'catalog'").withColumns(
        {
            "cache_key": cache_key("primary_isbn13", "list_title"),
            **{column: encode_list_text(column) for column in _LIST_COLUMNS},
        }
    )
    deduplicated = deduplicate_by_key(new_matches, ["cache_key"], ["book_id"])
    return deduplicated.select(*VOLUME_RECORDS.data_columns, "cache_key")


def outcome_count_aggregates() -> dict[str, Column]:
    """Return the :func:`reconcile` measures as aggregate expressions, for known match methods."""
    is_found = col("source") != NOT_FOUND
    has_pages = zeroifnull("page_count") > 0
    method = coalesce("match_method", lit(""))
    conditions = {
        "found": is_found,
        NOT_FOUND: ~is_found,
        "with_pages": is_found & has_pages,
        "without_pages": is_found & ~has_pages,
    }
    for known_method in (MATCH_BY_ISBN, MATCH_BY_TITLE, MATCH_PAGE_COUNT_FALLBACK, ""):
        conditions[f"method:{known_method}"] = is_found & (method == known_method)
    return {measure: count_if(condition) for measure, condition in conditions.items()}


def reconcile(books: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return ``measure, row_count`` rows for expected, found and not-found books.

    Found books are also broken down by page count availability and match method. Input books are
    counted independently of the output so that dropped or duplicated rows can be detected.
    """
    is_found = col("source") != NOT_FOUND
    page_status = when(col("page_count") > 0, "with_pages").otherwise("without_pages")
    method = concat_ws("", lit("method:"), "match_method")
    found_measures = array(lit("found"), page_status, method)
    measures = when(is_found, found_measures).otherwise(array(lit(NOT_FOUND)))
    outcome_counts = enriched.select(
        explode(measures).alias("measure"), lit(1).alias("row_count")
    )
    baseline_counts = books.agg(
        count("*").alias("expected"),
        *(
            lit(0).alias(name)
            for name in ("found", NOT_FOUND, "with_pages", "without_pages")
        ),
    ).unpivot([], None, "measure", "row_count")
    return (
        outcome_counts.unionByName(baseline_counts)
        .groupBy("measure")
        .agg(F.sum("row_count").alias("row_count"))
    )
