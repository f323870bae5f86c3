"""DuckDB reference SQL for the enrichment queries."""

from shelfspark.queries.lists_sql import UNIQUE_BOOKS
from shelfspark.queries.sql_fragments import (
    parse_list_items,
    normalize,
    pages,
    strip,
    usable_isbn,
    year,
)


def _normalize_identifier(expr: str) -> str:
    return "nullif(" + strip(f"replace({expr}, '-', '')") + ", '')"


def _cache_key(isbn: str, title: str) -> str:
    normalized_title = rf"translate(lower({strip(title)}), ' /\', '_--')"
    title_slug = f"""regexp_replace({normalized_title}, '[:*?"<>|]', '', 'g')"""
    return f"'book_' || coalesce({usable_isbn(isbn)}, left({title_slug}, 50), '')"


FLAT_VOLUMES = f"""
SELECT DISTINCT volume_id, v.title AS volume_title, v.subtitle AS volume_subtitle,
       coalesce(v.authors, []) AS volume_authors, v.publisher AS volume_publisher,
       v.published_date AS volume_published_date, v.description AS volume_description,
       {pages("v.page_count")} AS page_count, coalesce(v.categories, []) AS categories,
       v.average_rating AS average_rating, v.ratings_count AS ratings_count,
       v.language AS volume_language, v.maturity_rating AS maturity_rating,
       v.preview_link AS preview_link, v.info_link AS info_link
FROM (SELECT volume_id, volume_info AS v FROM catalog_volumes)
"""

VOLUME_MATCHES = f"""
WITH books AS MATERIALIZED (
    SELECT book_id, {_normalize_identifier("primary_isbn13")} AS isbn,
           nullif({normalize("title")}, '') AS t, nullif({normalize("author")}, '') AS a
    FROM ({UNIQUE_BOOKS})
), volumes AS MATERIALIZED (
    SELECT volume_id, hit_rank, {pages("volume_info.page_count")} AS pages,
           list_transform(volume_info.industry_identifiers,
                          lambda entry: {_normalize_identifier("entry.identifier")}) AS isbns,
           {normalize("volume_info.title")} AS t, {normalize("volume_info.authors[1]")} AS a
    FROM catalog_volumes
), by_isbn AS (
    SELECT book_id, volume_id, pages
    FROM books JOIN (SELECT *, unnest(isbns) AS isbn FROM volumes) USING (isbn)
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY hit_rank, volume_id) = 1
), by_title AS (
    SELECT book_id, volume_id, pages, list_contains(isbns, isbn) AS same_isbn
    FROM books JOIN volumes USING (t, a)
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY hit_rank, volume_id) = 1
)
SELECT book_id,
       CASE WHEN i.volume_id IS NULL THEN if(n.volume_id IS NULL, 'not_found', 'title_author')
            WHEN i.pages IS NULL AND n.pages IS NOT NULL AND same_isbn
                THEN 'title_author_same_isbn_page_count_fallback'
            ELSE 'isbn' END AS match_method,
       if(match_method = 'isbn', i.volume_id, n.volume_id) AS volume_id,
       if(match_method = 'isbn', i.pages, n.pages) AS page_count
FROM books LEFT JOIN by_isbn i USING (book_id) LEFT JOIN by_title n USING (book_id)
"""

CACHE_TRIAGE = f"""
SELECT book_id, cache_key, record_id,
       CASE WHEN record_id IS NULL THEN 'new'
            WHEN match_method IN ('title_author', 'title_author_page_count_fallback') THEN 'refetch'
            WHEN page_count > 0 THEN 'reuse' ELSE 'refetch' END AS action
FROM (SELECT book_id, {_cache_key("primary_isbn13", "title")} AS cache_key FROM ({UNIQUE_BOOKS}))
LEFT JOIN (
    SELECT *
    FROM (SELECT *, {_cache_key("primary_isbn13", "list_title")} AS cache_key FROM volume_records)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY cache_key)
) USING (cache_key)
"""

ENRICHED_BOOKS = f"""
WITH triage AS MATERIALIZED ({CACHE_TRIAGE})
SELECT book_id, 'cache' AS source,
       saved.* EXCLUDE (record_id) REPLACE ({parse_list_items("volume_authors")} AS volume_authors,
                                            {parse_list_items("categories")} AS categories)
FROM triage JOIN volume_records saved USING (record_id) WHERE action = 'reuse'
UNION ALL
SELECT book_id, 'catalog', primary_isbn13, {strip("title")}, {strip("author")}, publisher,
       weeks_on_list, list_rank, list_name, num_lists_appeared, match_method, volumes.*
FROM triage JOIN ({UNIQUE_BOOKS}) USING (book_id) JOIN ({VOLUME_MATCHES}) USING (book_id)
JOIN ({FLAT_VOLUMES}) volumes USING (volume_id)
WHERE action <> 'reuse'
"""

ENRICHMENT_RECONCILIATION = f"""
WITH enriched AS MATERIALIZED ({ENRICHED_BOOKS})
SELECT 'expected' AS measure, count(*) AS row_count FROM ({UNIQUE_BOOKS})
UNION ALL SELECT 'found', count(*) FROM enriched
UNION ALL SELECT 'not_found', count(*) FROM ({CACHE_TRIAGE}) JOIN ({VOLUME_MATCHES}) USING (book_id)
          WHERE action <> 'reuse' AND match_method = 'not_found'
UNION ALL SELECT 'with_pages', count(*) FROM enriched WHERE page_count > 0
UNION ALL SELECT 'without_pages', count(*) FROM enriched WHERE coalesce(page_count, 0) <= 0
UNION ALL SELECT 'method:' || coalesce(match_method, ''), count(*) FROM enriched GROUP BY 1
"""

ENRICHMENT_REJECTS = f"""
SELECT book_id, if(source IS NULL, 'not_found', 'without_pages') AS problem,
       {strip("title")} AS title, {strip("author")} AS author, books.primary_isbn13,
       volume_id, volume_title, coalesce(match_method, 'not_found') AS match_method
FROM ({UNIQUE_BOOKS}) books LEFT JOIN ({ENRICHED_BOOKS}) USING (book_id)
WHERE coalesce(page_count, 0) <= 0
"""

SERIES_OF_WORKS = """
SELECT DISTINCT work_key, coalesce(len(series) > 0 OR hint IS NOT NULL, false) AS is_series,
       if(len(series) > 0, series[1], hint) AS series_name
FROM (
    SELECT *, list_filter(subjects, lambda tag: NOT starts_with(lower(tag), 'list:')
              AND regexp_matches(lower(tag), 'series|book [12]|volume|trilogy'))[1] AS hint
    FROM library_works
)
"""

LIBRARY_LINKS = """
WITH linked AS (
    SELECT DISTINCT isbn13, e.works[1].key AS work_key, w.work_key IS NOT NULL AS work_found,
           nullif(replace(if(len(e.authors) > 0, e.authors[1].key, w.authors[1].author.key),
                          '/authors/', ''), '') AS author_key
    FROM library_editions e LEFT JOIN library_works w ON e.works[1].key = w.work_key
), credits AS (
    SELECT work_key, replace(unnest(authors).author.key, '/authors/', '') AS author_key
    FROM library_works
), hits AS (
    SELECT candidate_id, replace(unnest(isbns), '-', '') AS isbn13 FROM search_docs
)
SELECT *, coalesce(author_key IN (SELECT author_key FROM library_authors), false) AS author_found,
       (SELECT least(count(DISTINCT work_key), 100) FROM credits
        WHERE credits.author_key = linked.author_key)::INT AS author_total_works,
       (SELECT min(candidate_id) FROM hits WHERE hits.isbn13 = linked.isbn13) AS candidate_id
FROM linked
"""

RECORDS_OF_EDITIONS = f"""
SELECT isbn13 AS primary_isbn13,
       coalesce(nullif(author_name, ''), personal_name) AS ol_author_name,
       e.publishers[1] AS ol_publisher,
       if(len(codes) > 0, codes, coalesce(hit.languages, [])) AS ol_languages,
       ebook_access AS ol_ebook_access, has_fulltext AS ol_has_fulltext,
       public_scan AS ol_public_scan, coalesce(archive_ids, []) AS ol_archive_ids,
       edition_count AS ol_edition_count, {pages("number_of_pages")} AS ol_number_of_pages,
       coalesce(is_series, false) AS is_series, series_name, author_total_works,
       birth_date AS author_birth_date, coalesce(w.subjects[1:10], []) AS ol_subjects,
       coalesce(nullif(hit.first_publish_year, 0), nullif(w.first_publish_year, 0),
                nullif({year("first_publish_date")}, 0)) AS ol_first_publish_year
FROM ({LIBRARY_LINKS})
JOIN (SELECT DISTINCT *, list_filter(
          list_transform(languages, lambda link: replace(link.key, '/languages/', '')),
          lambda code: code <> '') AS codes
      FROM library_editions) e USING (isbn13)
LEFT JOIN (SELECT DISTINCT * FROM library_works) w USING (work_key)
LEFT JOIN ({SERIES_OF_WORKS}) USING (work_key)
LEFT JOIN (SELECT DISTINCT * FROM library_authors) USING (author_key)
LEFT JOIN search_docs hit USING (candidate_id)
"""

RECORDS_OF_ENRICHED_BOOKS = f"""
SELECT * FROM ({RECORDS_OF_EDITIONS})
WHERE primary_isbn13 IN (SELECT {usable_isbn("primary_isbn13")} FROM volume_records)
"""

NEW_LIBRARY_RECORDS = f"""
SELECT * FROM ({RECORDS_OF_ENRICHED_BOOKS})
ANTI JOIN (SELECT {strip("primary_isbn13")} AS primary_isbn13 FROM library_records)
USING (primary_isbn13)
"""
