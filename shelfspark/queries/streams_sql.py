"""DuckDB SQL for the final state of streaming queries that have no batch equivalent."""

from shelfspark.queries.lists_sql import UNIQUE_BOOKS
from shelfspark.queries.negatives_sql import ACCEPTED_CANDIDATES
from shelfspark.queries.scoring_sql import SUBMISSION_ERRORS
from shelfspark.queries.sql_fragments import usable_isbn

CURRENT_BOOKS = f"""
SELECT book_id, entry_id, title, author, list_name, list_rank, weeks_on_list, num_lists_appeared
FROM ({UNIQUE_BOOKS})
"""

BLOCKLIST_OF_ARCHIVE = f"""
SELECT isbn AS primary_isbn13, title AS list_title, author AS list_author, published_date
FROM (SELECT *, {usable_isbn("primary_isbn13")} AS isbn FROM list_entries) WHERE isbn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY published_date DESC NULLS LAST, entry_id) = 1
"""

CANDIDATE_POOL = f"""
SELECT primary_isbn13, candidate_id, title, author, publish_year FROM ({ACCEPTED_CANDIDATES})
"""

DAILY_SUBMISSION_COUNTS = f"""
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day, count(*) AS submission_count,
       count(*) FILTER (is_valid) AS valid_count, count(*) FILTER (NOT is_valid) AS invalid_count
FROM (SELECT DISTINCT submission_id, submitted_at FROM submissions)
JOIN ({SUBMISSION_ERRORS}) USING (submission_id) GROUP BY ALL
"""
