"""DuckDB SQL equivalents of the validation queries and the end-to-end pipeline."""

from shelfspark.queries.enrichment_sql import (
    FLAT_VOLUMES,
    RECORDS_OF_EDITIONS,
    VOLUME_MATCHES,
)
from shelfspark.queries.lists_sql import UNIQUE_BOOKS
from shelfspark.queries.modeling_sql import (
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    build_design_matrix_sql,
    build_features_sql,
)
from shelfspark.queries.negatives_sql import ACCEPTED_CANDIDATES
from shelfspark.queries.sql_fragments import (
    clean_items,
    lenient_isbn,
    strip,
    parse_whole_number,
    year,
)


def _numeric_field_errors(field: str, min_value: int, max_value: int) -> str:
    return f"""
        CASE WHEN coalesce({strip(field)}, '') = '' THEN []
             WHEN {parse_whole_number(field)} IS NULL THEN ['{field}:not_whole']
             WHEN {parse_whole_number(field)} NOT BETWEEN {min_value} AND {max_value} THEN ['{field}:out_of_range']
             ELSE [] END"""


SUBMISSION_ERRORS = f"""
SELECT DISTINCT submission_id, len(errors) = 0 AS is_valid, errors
FROM (SELECT submission_id,
             flatten([{_numeric_field_errors("edition_year", 1400, 2100)}, {_numeric_field_errors("page_count", 0, 10000)},
                      {_numeric_field_errors("original_year", 1400, 2100)}, {_numeric_field_errors("edition_count", 0, 10000)}])
                 AS errors
      FROM submissions)
"""

NORMALIZED_SUBMISSIONS = f"""
SELECT DISTINCT submission_id, submitted_at, nullif(title, '') AS title,
       nullif(author, '') AS author, nullif(publisher, '') AS publisher,
       try_cast({parse_whole_number("edition_year")} AS INT) AS publish_year,
       try_cast({parse_whole_number("page_count")} AS INT) AS page_count,
       try_cast({parse_whole_number("edition_count")} AS INT) AS ol_edition_count,
       {clean_items("string_split(subjects, ',')")} AS ol_subjects,
       CASE availability WHEN 'No digital copy available' THEN 'no_ebook'
                         WHEN 'Borrowable digital copy' THEN 'borrowable'
                         WHEN 'Accessible digital copy' THEN 'printdisabled'
                         WHEN 'Public digital copy' THEN 'public'
                         WHEN 'Unknown' THEN 'unknown' END AS ol_ebook_access,
       {clean_items("string_split(languages, ',')")} AS ol_languages,
       try_cast({parse_whole_number("original_year")} AS INT) AS ol_first_publish_year
FROM submissions JOIN ({SUBMISSION_ERRORS}) USING (submission_id) WHERE is_valid
"""

SCORING_DESIGN_MATRIX = build_design_matrix_sql(
    build_features_sql(NORMALIZED_SUBMISSIONS, "submission_id"), "submission_id"
)

TRAINING_SET = f"""
SELECT 1 AS is_bestseller, book_id AS book_key, {lenient_isbn("primary_isbn13")} AS isbn13_clean,
       {strip("title")} AS title, {strip("author")} AS author,
       coalesce(volume_publisher, publisher) AS publisher,
       {year("volume_published_date")} AS publish_year,
       coalesce(matches.page_count, ol_number_of_pages) AS page_count, ol_edition_count,
       ol_subjects, ol_ebook_access, ol_languages, ol_first_publish_year
FROM ({UNIQUE_BOOKS}) JOIN ({VOLUME_MATCHES}) matches USING (book_id)
JOIN ({FLAT_VOLUMES}) USING (volume_id) LEFT JOIN ({RECORDS_OF_EDITIONS}) USING (primary_isbn13)
UNION ALL BY NAME
SELECT * EXCLUDE (candidate_id, primary_isbn13), primary_isbn13 AS book_key,
       primary_isbn13 AS isbn13_clean
FROM ({ACCEPTED_CANDIDATES})
"""


def _build_drift_sql(feature: str, distance_expr: str) -> str:
    return f"""
    SELECT submitted_month, '{feature}' AS feature,
           sum(t)::BIGINT AS training_rows, sum(s)::BIGINT AS scoring_rows,
           sum(if(value IS NULL, t, 0))::BIGINT AS training_missing,
           sum(if(value IS NULL, s, 0))::BIGINT AS scoring_missing, {distance_expr} AS distance
    FROM (SELECT *, sum(gap) OVER (PARTITION BY submitted_month ORDER BY value) AS gap_so_far
          FROM (SELECT *, known_t / nullif(sum(known_t) OVER whole, 0)
                          - known_s / nullif(sum(known_s) OVER whole, 0) AS gap
                FROM (SELECT submitted_month, {feature} AS value,
                             count(*) FILTER (WHERE is_training) AS t, count(*) - t AS s,
                             if(value IS NULL, NULL, t) AS known_t,
                             if(value IS NULL, NULL, s) AS known_s
                      FROM sides GROUP BY submitted_month, {feature})
                WINDOW whole AS (PARTITION BY submitted_month)))
    GROUP BY submitted_month"""


_SUBMITTED_MONTH = "date_trunc('month', make_timestamp(epoch_us(submitted_at)))::DATE AS submitted_month"
_DRIFT_QUERIES = [
    *(
        _build_drift_sql(feature, "max(abs(gap_so_far))")
        for feature in NUMERIC_FEATURES
    ),
    *(_build_drift_sql(feature, "sum(abs(gap)) / 2") for feature in TEXT_FEATURES),
]

MONTHLY_DRIFT = f"""
WITH scoring AS MATERIALIZED ({build_features_sql(NORMALIZED_SUBMISSIONS, _SUBMITTED_MONTH)}),
sides AS MATERIALIZED (
    SELECT *, false AS is_training FROM scoring
    UNION ALL BY NAME
    SELECT *, true AS is_training
    FROM ({MODEL_FEATURES}), (SELECT DISTINCT submitted_month FROM scoring)
)
{" UNION ALL ".join(_DRIFT_QUERIES)}
"""
