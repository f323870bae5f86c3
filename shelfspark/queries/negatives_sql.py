"""DuckDB reference SQL for the screening queries."""

from shelfspark.queries.sql_fragments import normalize, valid_isbns

BLOCKED_KEYS = f"""
WITH listed AS MATERIALIZED (
    SELECT {valid_isbns("[primary_isbn13, primary_isbn10]")} AS isbns,
           {normalize("title")} AS t, {normalize("author")} AS a
    FROM list_entries
)
SELECT 'isbn' AS kind, unnest(isbns) AS match_key FROM listed
UNION SELECT 'author', a FROM listed WHERE a <> ''
UNION SELECT 'book', t || '|' || a FROM listed WHERE t <> '' AND a <> ''
"""

# First matching rejection reason for each row of "books", which must have the columns
# id, valid (valid ISBNs), t (normalized title) and a (normalized author).
_REASON = """
    CASE WHEN id IN (SELECT id FROM (SELECT id, unnest(valid) AS match_key FROM books)
                     JOIN blocked USING (match_key) WHERE kind = 'isbn') THEN 'listed_isbn'
         WHEN t || '|' || a IN (SELECT match_key FROM blocked WHERE kind = 'book')
             THEN 'listed_book'
         WHEN a IN (SELECT match_key FROM blocked WHERE kind = 'author') THEN 'listed_author'
         WHEN EXISTS (SELECT 1 FROM screen_phrases WHERE applies_to = 'title' AND phrase <> ''
                      AND contains(t, phrase)) THEN 'title_phrase'
         WHEN EXISTS (SELECT 1 FROM screen_phrases WHERE applies_to = 'author' AND phrase <> ''
                      AND contains(a, phrase)) THEN 'author_phrase' END
"""

CANDIDATES = f"""
SELECT candidate_id, {valid_isbns("isbns")}[1] AS primary_isbn13, title, author_names[1] AS author,
       publishers[1] AS publisher, first_publish_year AS publish_year,
       number_of_pages_median AS page_count, edition_count AS ol_edition_count,
       coalesce(subjects[1:10], []) AS ol_subjects, ebook_access AS ol_ebook_access,
       languages AS ol_languages, first_publish_year AS ol_first_publish_year, 0 AS is_bestseller
FROM search_docs
WHERE list_contains(languages, 'eng') AND first_publish_year IS NOT NULL
  AND primary_isbn13 IS NOT NULL
"""

VERDICTS = f"""
WITH blocked AS MATERIALIZED ({BLOCKED_KEYS}), books AS MATERIALIZED (
    SELECT *, candidate_id AS id, {valid_isbns("isbns")} AS valid,
           {normalize("title")} AS t, {normalize("author_names[1]")} AS a
    FROM search_docs
), tested AS (
    SELECT candidate_id, valid[1] AS primary_isbn13,
           CASE WHEN list_contains(languages, 'eng') IS NOT TRUE THEN 'not_english'
                WHEN first_publish_year IS NULL THEN 'no_year'
                WHEN len(valid) = 0 THEN 'no_isbn' ELSE {_REASON} END AS reason
    FROM books
)
SELECT candidate_id, primary_isbn13,
       coalesce(reason, if(candidate_id = min(candidate_id)
                               OVER (PARTITION BY primary_isbn13, reason),
                           'accepted', 'repeat')) AS verdict
FROM tested
"""

ACCEPTED_CANDIDATES = f"""
SELECT * FROM ({CANDIDATES})
WHERE candidate_id IN (SELECT candidate_id FROM ({VERDICTS}) WHERE verdict = 'accepted')
"""

BARRED_NEGATIVES = f"""
WITH blocked AS MATERIALIZED ({BLOCKED_KEYS}), books AS MATERIALIZED (
    SELECT *, row_id AS id, {valid_isbns("[isbn13_clean]")} AS valid,
           {normalize("title")} AS t, {normalize("author")} AS a
    FROM labeled_books WHERE is_bestseller = 0
)
SELECT * FROM (SELECT row_id, isbn13_clean, title, author, {_REASON} AS reason FROM books)
WHERE reason IS NOT NULL
"""
