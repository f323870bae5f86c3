"""DuckDB reference SQL for the weekly bestseller list queries."""

from shelfspark.queries.sql_fragments import (
    digits,
    parse_full_date,
    lenient_isbn,
    strip,
    usable_isbn,
)


def _extract_date(field: str) -> str:
    return parse_full_date(f"(doc ->> '$.results.{field}')")


def _clean_isbn10(column: str) -> str:
    cleaned = rf"regexp_replace({column}, '\.0$', '')"
    return f"CASE WHEN {cleaned} NOT IN ('nan', 'None', '0') THEN {cleaned} END"


_LANDED_CTE = f"""
WITH RECURSIVE documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM weekly_payloads
), usable AS MATERIALIZED (
    SELECT fetch_id, fetched_at, {_extract_date("published_date")} AS published_date,
           {_extract_date("bestsellers_date")} AS bestsellers_date,
           {_extract_date("previous_published_date")} AS previous_published_date,
           json_extract(doc, '$.results.lists[*]') AS lists
    FROM documents WHERE published_date IS NOT NULL
), lists AS MATERIALIZED (
    SELECT *, one ->> 'list_name_encoded' AS list_name_encoded,
           json_extract(one, '$.books[*]') AS books
    FROM (SELECT * EXCLUDE (lists), unnest(lists) AS one, generate_subscripts(lists, 1) AS list_pos
          FROM usable)
), entries AS MATERIALIZED (
    SELECT fetch_id, list_pos::INT AS list_pos, book_pos::INT AS book_pos, published_date,
           bestsellers_date, list_name, display_name, list_name_encoded,
           (book ->> 'rank')::INT AS list_rank, (book ->> 'rank_last_week')::INT AS rank_last_week,
           (book ->> 'weeks_on_list')::INT AS weeks_on_list, book ->> 'title' AS title,
           book ->> 'author' AS author, book ->> 'publisher' AS publisher,
           book ->> 'description' AS description, book ->> 'primary_isbn10' AS primary_isbn10,
           book ->> 'primary_isbn13' AS primary_isbn13, book ->> 'product_url' AS product_url
    FROM (SELECT * EXCLUDE (one, books), one ->> 'list_name' AS list_name,
                 one ->> 'display_name' AS display_name,
                 unnest(books) AS book, generate_subscripts(books, 1) AS book_pos
          FROM lists)
), latest_entries AS (
    SELECT * FROM entries SEMI JOIN (
        SELECT fetch_id, list_pos FROM lists
        QUALIFY rank() OVER (PARTITION BY published_date, list_name_encoded
                             ORDER BY fetched_at DESC, fetch_id DESC) = 1
    ) USING (fetch_id, list_pos)
), weeks AS MATERIALIZED (
    SELECT published_date, previous_published_date,
           count(*) OVER (PARTITION BY published_date) AS payload_count
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY published_date
                               ORDER BY fetched_at DESC, fetch_id DESC) = 1
), walk AS (
    SELECT 1 AS week_no, * FROM weeks WHERE published_date = (SELECT max(published_date) FROM weeks)
    UNION ALL
    SELECT week_no + 1, weeks.* FROM walk JOIN weeks
      ON weeks.published_date = walk.previous_published_date
     AND weeks.published_date < walk.published_date
)"""

FLAT_ENTRIES = f"{_LANDED_CTE} SELECT * FROM entries"

LATEST_ENTRIES = f"{_LANDED_CTE} SELECT * FROM latest_entries"

WEEK_CHAIN = f"{_LANDED_CTE} SELECT * FROM walk"

ENTRIES_OF_NEWEST_WEEKS = f"""{_LANDED_CTE}
SELECT * FROM latest_entries
WHERE published_date IN (SELECT published_date FROM walk WHERE week_no <= 52)
"""

PAYLOAD_AUDIT = f"""{_LANDED_CTE}
SELECT fetch_id,
       CASE WHEN coalesce({strip("payload")}, '') = '' THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN published_date IS NULL THEN 'no_date' ELSE 'usable' END AS status,
       published_date,
       if(status = 'usable', len(usable.lists), NULL)::INT AS list_count,
       if(status = 'usable', coalesce(books, 0), NULL)::INT AS book_count
FROM documents LEFT JOIN usable USING (fetch_id)
LEFT JOIN (SELECT fetch_id, count(*) AS books FROM entries GROUP BY fetch_id) USING (fetch_id)
"""

BLOCKLIST_OF_PAYLOADS = f"""{_LANDED_CTE}
SELECT isbn AS primary_isbn13, title AS list_title, author AS list_author, published_date
FROM (SELECT *, {usable_isbn("primary_isbn13")} AS isbn FROM entries)
WHERE isbn IS NOT NULL AND published_date IN (SELECT published_date FROM walk WHERE week_no <= 260)
QUALIFY row_number() OVER (PARTITION BY isbn
                           ORDER BY published_date DESC, fetch_id, list_pos, book_pos) = 1
"""

MERGE_ACTIONS = f"""{_LANDED_CTE}
SELECT coalesce(a.published_date, l.published_date) AS published_date,
       coalesce(a.list_name_encoded, l.list_name_encoded) AS list_name_encoded,
       CASE WHEN l.n IS NULL THEN 'kept' WHEN a.n IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       coalesce(a.n, 0) AS entries_before, coalesce(l.n, a.n) AS entries_after
FROM (SELECT published_date, list_name_encoded, count(*) AS n FROM list_entries GROUP BY ALL) a
FULL JOIN (SELECT published_date, list_name_encoded, count(*) AS n FROM latest_entries
           WHERE list_name_encoded IS NOT NULL GROUP BY ALL) l
  ON a.published_date = l.published_date AND a.list_name_encoded = l.list_name_encoded
"""

UNIQUE_BOOKS = f"""
SELECT *, count(DISTINCT list_name) OVER (PARTITION BY book_id) AS num_lists_appeared
FROM (
    SELECT coalesce(primary_isbn13, coalesce(title, 'nan') || ' - ' || coalesce(author, 'nan'))
               AS book_id, *
    FROM (SELECT * REPLACE ({usable_isbn("primary_isbn13")} AS primary_isbn13,
                            {_clean_isbn10("primary_isbn10")} AS primary_isbn10)
          FROM list_entries)
)
QUALIFY row_number() OVER (PARTITION BY book_id
                           ORDER BY weeks_on_list DESC NULLS LAST, entry_id) = 1
"""

DISTINCT_COUNTS = """
SELECT count(*) AS total_rows, count(DISTINCT title) AS unique_titles,
       count(DISTINCT primary_isbn13) AS unique_isbns
FROM list_entries
"""

MOST_FREQUENT_BOOKS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, title, author))::INT AS place,
       title, author, count(*) AS appearances
FROM list_entries WHERE title IS NOT NULL AND author IS NOT NULL
GROUP BY title, author QUALIFY place <= 20
"""

LONGEST_RUNNING_BOOKS = """
SELECT (row_number() OVER (ORDER BY max(weeks_on_list) DESC NULLS LAST, title, author))::INT
           AS place,
       title, author, max(weeks_on_list) AS max_weeks
FROM list_entries WHERE title IS NOT NULL AND author IS NOT NULL
GROUP BY title, author QUALIFY place <= 20
"""

CLEANED_ISBNS = f"""
SELECT entry_id, {lenient_isbn("primary_isbn13")} AS isbn_lenient,
       if(length({digits("primary_isbn13")}) = 13, {digits("primary_isbn13")}, NULL) AS isbn_strict,
       {usable_isbn("replace(primary_isbn13, '.0', '')")} AS isbn_join_key,
       {_clean_isbn10("primary_isbn10")} AS isbn10_repaired
FROM list_entries
"""

LIST_RUNS = f"""
WITH weeks AS (
    SELECT coalesce({usable_isbn("primary_isbn13")},
                    coalesce(title, 'nan') || ' - ' || coalesce(author, 'nan')) AS book_id,
           list_name_encoded, published_date AS week, min(list_rank) AS rank,
           max(weeks_on_list) AS reported
    FROM list_entries WHERE published_date IS NOT NULL AND list_name_encoded IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, max(week) OVER (PARTITION BY list_name_encoded) AS newest,
           coalesce(week - lag(week) OVER own > 7, true) AS is_debut
    FROM weeks WINDOW own AS (PARTITION BY book_id, list_name_encoded ORDER BY week)
), numbered AS (
    SELECT *, sum(is_debut::INT) OVER (PARTITION BY book_id, list_name_encoded ORDER BY week) AS run
    FROM marked
)
SELECT book_id, list_name_encoded, run::INT AS run_no, min(week) AS first_week,
       max(week) AS last_week, count(*)::INT AS weeks_seen,
       min(rank) FILTER (WHERE is_debut) AS debut_rank, min(rank) AS peak_rank,
       first(week ORDER BY rank, week) FILTER (WHERE rank IS NOT NULL) AS peak_week,
       max(reported) AS reported_weeks, max(week) = max(newest) AS still_running
FROM numbered GROUP BY book_id, list_name_encoded, run
"""

PAYLOAD_LAYOUT = r"""
WITH nodes AS (
    SELECT regexp_replace(node.fullkey, '\[[0-9]+\]', '[*]', 'g') AS path,
           regexp_replace(node.path, '\[[0-9]+\]', '[*]', 'g') AS parent, fetched_at,
           CASE WHEN node.type = 'VARCHAR' THEN 'string'
                WHEN node.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(node.type)
                ELSE 'number' END AS json_type
    FROM weekly_payloads, json_tree(CASE WHEN json_valid(payload) THEN payload END) AS node
), counts AS (
    SELECT path, parent, json_type, count(*) AS value_count,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM nodes GROUP BY ALL
), profile AS (
    SELECT own.* EXCLUDE (parent),
           if(own.path = '$' OR own.path LIKE '%[*]', 0,
              holder.value_count - sum(own.value_count) OVER of_path)::BIGINT AS absent_count,
           count_if(own.json_type <> 'null') OVER of_path > 1 AS type_conflict
    FROM counts AS own
    LEFT JOIN counts AS holder ON holder.path = own.parent AND holder.json_type = 'object'
    WINDOW of_path AS (PARTITION BY own.path)
), declared AS (
    SELECT stem || unnest(endings) AS path, declared_type FROM (VALUES
        ('$', ['', '.results', '.results.lists[*]', '.results.lists[*].books[*]'], 'object'),
        ('$.results.', ['lists', 'lists[*].books'], 'array'),
        ('$.results.', ['published_date', 'bestsellers_date', 'previous_published_date'], 'string'),
        ('$.results.lists[*].', ['list_name', 'display_name', 'list_name_encoded'], 'string'),
        ('$.results.lists[*].books[*].', ['rank', 'rank_last_week', 'weeks_on_list'], 'number'),
        ('$.results.lists[*].books[*].', ['title', 'author', 'publisher', 'description',
            'primary_isbn10', 'primary_isbn13', 'product_url'], 'string')
    ) AS fields(stem, endings, declared_type)
)
SELECT * REPLACE (coalesce(value_count, 0) AS value_count),
       CASE WHEN json_type IS NULL THEN 'never_seen' WHEN declared_type IS NULL THEN 'undeclared'
            WHEN json_type IN ('null', declared_type) THEN 'as_declared'
            ELSE 'other_type' END AS finding
FROM profile FULL JOIN declared USING (path)
"""
