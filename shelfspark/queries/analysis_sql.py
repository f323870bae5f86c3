"""What the cleaning and profiling queries return, in DuckDB SQL."""

from shelfspark.queries.sql_fragments import (
    WHITESPACE_CHARS,
    class_label,
    clean_items,
    flag,
    parse_full_date,
    has_value,
    leaks,
    lenient_isbn,
    parse_list_items,
    percent,
    strip,
    usable_isbn,
    year,
)

# Stated apart from the code that is compared with these statements.
CATEGORICAL_COLUMNS = (
    "list_name match_method primary_genre volume_language maturity_rating ol_ebook_access"
    " primary_ol_language is_series has_library_match"
).split()
CANDIDATE_FEATURES = (
    "list_rank num_lists_appeared page_count average_rating ratings_count volume_pub_year"
    " volume_pub_month num_categories description_word_count ol_edition_count ol_number_of_pages"
    " num_ol_subjects num_ol_languages num_archive_ids author_total_works ol_first_publish_year"
    " years_since_volume_pub years_since_first_publish year_gap page_count_gap"
).split()
MATRIX_FEATURES = (
    "weeks_on_list list_rank num_lists_appeared page_count average_rating ratings_count"
    " volume_pub_year description_word_count ol_edition_count ol_number_of_pages"
    " author_total_works ol_first_publish_year num_ol_subjects num_ol_languages"
).split()

_SUMMARY_AGGREGATES = """
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
"""


def _first_or_unknown(items: str) -> str:
    return f"if({strip(items + '[1]')} <> '', {items}[1], 'Unknown')"


def _unpivot(
    table: str, columns: str | tuple[str, ...], kind: str, kept: str = ""
) -> str:
    """Some columns of a table as rows of ``column_name, value``, nulls included."""
    names = columns.split() if isinstance(columns, str) else columns
    return " UNION ALL ".join(
        f"SELECT {kept} '{name}' AS column_name, {name}::{kind} AS value FROM {table}"
        for name in names
    )


def _pearson(a: str, b: str) -> str:
    return f"""
        SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS pair_count,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM merged WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""


_JOIN_KEY = usable_isbn("replace(primary_isbn13, '.0', '')")

_COMBINED_CTE = f"""
WITH combined AS MATERIALIZED (
    SELECT record_id, library_record_id, * EXCLUDE (record_id, library_record_id, ol_archive_ids),
           coalesce(list_author, volume_authors, ol_author_name) AS final_author,
           coalesce(list_publisher, volume_publisher, ol_publisher) AS final_publisher,
           (page_count IS NOT NULL)::INT + (categories IS NOT NULL)::INT
               + (average_rating IS NOT NULL)::INT + (is_series IS NOT NULL)::INT
               + (author_total_works IS NOT NULL)::INT + (volume_description IS NOT NULL)::INT
               AS data_completeness_score,
           nullif(page_count, 0) AS page_count_clean
    FROM (SELECT * REPLACE ({_JOIN_KEY} AS primary_isbn13) FROM volume_records)
    LEFT JOIN (SELECT * FROM (SELECT * REPLACE ({_JOIN_KEY} AS primary_isbn13) FROM library_records)
               QUALIFY row_number() OVER (PARTITION BY primary_isbn13
                                          ORDER BY library_record_id) = 1)
    USING (primary_isbn13)
)"""

CLEANED_BOOKS = f"""{_COMBINED_CTE}
SELECT * REPLACE (
           coalesce(page_count_clean, median(page_count_clean) OVER ()) AS page_count_clean,
           coalesce(author_total_works, median(author_total_works) OVER ()) AS author_total_works,
           coalesce(ol_edition_count, median(ol_edition_count) OVER ()) AS ol_edition_count,
           coalesce(categories, 'Unknown') AS categories,
           coalesce(final_publisher, 'Unknown') AS final_publisher,
           coalesce(volume_language, 'Unknown') AS volume_language,
           coalesce(maturity_rating, 'Unknown') AS maturity_rating,
           coalesce(ol_ebook_access, 'Unknown') AS ol_ebook_access,
           coalesce(volume_description, '') AS volume_description,
           {flag("is_series")} AS is_series, {flag("ol_has_fulltext")} AS ol_has_fulltext,
           {flag("ol_public_scan")} AS ol_public_scan),
       page_count_clean IS NULL AS page_count_clean_missing,
       average_rating IS NULL AS average_rating_missing,
       ratings_count IS NULL AS ratings_count_missing,
       author_total_works IS NULL AS author_total_works_missing,
       ol_edition_count IS NULL AS ol_edition_count_missing
FROM combined
"""

COMPLETENESS_COUNTS = f"""{_COMBINED_CTE}
SELECT data_completeness_score, count(*) AS row_count, count(library_record_id) AS matched_rows
FROM combined GROUP BY ALL
"""

_MISSING_AGGREGATES = f"""
    column_name, count(*) - count(value) AS missing_count,
    {percent("count(*) - count(value)", "count(*)", 1)} AS missing_percent,
    {percent("count(value)", "count(*)", 1)} AS coverage_percent
"""

_LIBRARY_COVERAGE_COLUMNS = """ol_subjects ol_edition_count is_series author_total_works ol_ebook_access
    ol_has_fulltext ol_first_publish_year"""

QUALITY_AUDIT = f"""{_COMBINED_CTE}
SELECT {_MISSING_AGGREGATES}, if(column_name = 'page_count', count(*) FILTER (value = 0), NULL) AS zero_count,
       {percent("zero_count", "count(*)", 1)} AS zero_percent, {_SUMMARY_AGGREGATES}
FROM ({_unpivot("combined", "page_count page_count_clean average_rating ratings_count", "DOUBLE")})
GROUP BY column_name
UNION ALL BY NAME
SELECT {_MISSING_AGGREGATES} FROM ({_unpivot("combined", _LIBRARY_COVERAGE_COLUMNS, "VARCHAR")}) GROUP BY column_name
"""

DECODED_SUBJECTS = f"""
SELECT *, {clean_items("items")} AS clean_items
FROM (SELECT row_id, {parse_list_items("ol_subjects")} AS items FROM labeled_books)
"""

VOLUME_FEATURES = f"""
SELECT record_id, categories_list, {_first_or_unknown("categories_list")} AS primary_genre,
       len(categories_list)::INT AS num_categories,
       {year("volume_published_date")} AS volume_pub_year,
       {parse_full_date("volume_published_date")} AS volume_pub_date,
       month(volume_pub_date)::INT AS volume_pub_month,
       volume_pub_year // 10 * 10 AS volume_pub_decade,
       len(regexp_extract_all(coalesce(volume_description, ''), '[^{WHITESPACE_CHARS}]+'))::INT
           AS description_word_count,
       {has_value("volume_description")} AS has_description,
       {has_value("volume_subtitle")} AS has_subtitle,
       average_rating IS NOT NULL AS has_average_rating,
       ratings_count IS NOT NULL AS has_ratings_count
FROM (SELECT *, {parse_list_items("categories")} AS categories_list FROM volume_records)
"""

LONGEVITY_TARGETS = """
SELECT record_id, (weeks_on_list >= 52) IS TRUE AS long_run_52_weeks,
       (weeks_on_list >= 26) IS TRUE AS long_run_26_weeks,
       (weeks_on_list >= median(weeks_on_list) OVER ()) IS TRUE AS above_median_weeks,
       (list_rank <= 5) IS TRUE AS top_5_rank
FROM volume_records
"""

LIBRARY_FEATURES = f"""
SELECT library_record_id,
       subjects AS ol_subjects_list, {_first_or_unknown("subjects")} AS primary_ol_subject,
       len(subjects)::INT AS num_ol_subjects,
       codes AS ol_languages_list, {_first_or_unknown("codes")} AS primary_ol_language,
       len(codes)::INT AS num_ol_languages,
       scans AS ol_archive_ids_list, len(scans)::INT AS num_archive_ids,
       {year("ol_first_publish_year")} // 10 * 10 AS ol_first_publish_decade,
       {has_value("author_birth_date")} AS has_author_birth_date,
       {has_value("series_name")} AS has_series_name,
       {year("ol_first_publish_year")} AS ol_first_publish_year,
       {flag("ol_has_fulltext")} AS ol_has_fulltext, {flag("ol_public_scan")} AS ol_public_scan,
       {flag("is_series")} AS is_series
FROM (SELECT *, {parse_list_items("ol_subjects")} AS subjects, {parse_list_items("ol_languages")} AS codes,
             {parse_list_items("ol_archive_ids")} AS scans
      FROM library_records)
"""

_MERGED_CTE = f"""
WITH merged AS MATERIALIZED (
    SELECT *, library_record_id IS NOT NULL AS has_library_match,
           page_count - ol_number_of_pages AS page_count_gap,
           page_count IS NOT NULL AS has_page_count_volume,
           ol_number_of_pages IS NOT NULL AS has_page_count_ol,
           page_count_gap IS NOT NULL AS has_both_page_counts,
           2026 - volume_pub_year AS years_since_volume_pub,
           2026 - ol_first_publish_year AS years_since_first_publish,
           volume_pub_year - ol_first_publish_year AS year_gap
    FROM (SELECT *, {lenient_isbn("primary_isbn13")} AS isbn13_clean FROM volume_records
          JOIN ({VOLUME_FEATURES}) USING (record_id) JOIN ({LONGEVITY_TARGETS}) USING (record_id))
    LEFT JOIN (
        SELECT saved.* EXCLUDE (library_record_id, primary_isbn13, ol_first_publish_year,
                                ol_has_fulltext, ol_public_scan, is_series),
               derived.*, primary_isbn13 AS primary_isbn13_ol,
               {lenient_isbn("primary_isbn13")} AS isbn13_clean
        FROM library_records saved JOIN ({LIBRARY_FEATURES}) derived USING (library_record_id)
    ) USING (isbn13_clean)
)"""

MERGED_FEATURES = f"{_MERGED_CTE} SELECT * FROM merged"

LABELED_BOOKS = f"""{_MERGED_CTE}
SELECT 1 AS is_bestseller, record_id AS source_id, library_record_id, isbn13_clean,
       list_title AS title, list_author AS author,
       coalesce(volume_publisher, list_publisher) AS publisher, volume_pub_year AS publish_year,
       coalesce(page_count, ol_number_of_pages) AS page_count, ol_edition_count, ol_subjects,
       ol_ebook_access, ol_languages, ol_first_publish_year
FROM merged
UNION ALL BY NAME
SELECT row_id AS source_id, * EXCLUDE (row_id) FROM labeled_books WHERE is_bestseller = 0
"""

KEY_FIGURES = f"""{_MERGED_CTE}
SELECT *, negatives / nullif(positives, 0) AS negative_ratio FROM (
    SELECT (SELECT count(*) FROM volume_records) AS volume_rows,
           (SELECT count(*) FROM library_records) AS library_rows,
           count(*) AS merged_rows, count(library_record_id) AS matched_rows,
           avg(has_library_match::INT) AS match_rate, median(weeks_on_list) AS median_weeks,
           avg(long_run_26_weeks::INT) AS share_26_weeks,
           avg(long_run_52_weeks::INT) AS share_52_weeks, count(*) AS positives,
           (SELECT count(*) FROM labeled_books WHERE is_bestseller = 0) AS negatives
    FROM merged
)
"""

DATASET_OVERVIEW = _MERGED_CTE + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dataset, count(*) AS row_count, {width} AS column_count,
           count(DISTINCT isbn) AS unique_isbn13,
           count(*) - count(DISTINCT coalesce(isbn, '')) AS duplicate_isbn13_rows
    FROM (SELECT {lenient_isbn("primary_isbn13")} AS isbn FROM {table})"""
    for table, width in {
        "volume_records": 41,
        "library_records": 28,
        "merged": 76,
    }.items()
)

MISSINGNESS = f"""{_MERGED_CTE}
SELECT column_name, all_rows - present AS missing_count,
       {percent("all_rows - present", "all_rows", 2)} AS missing_percent,
       (row_number() OVER (ORDER BY present, column_name))::INT AS place
FROM (UNPIVOT (SELECT count(*) AS all_rows, count(COLUMNS(* EXCLUDE (record_id, library_record_id)))
               FROM merged)
      ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME column_name VALUE present)
"""

_NUMERIC_COLUMNS = (
    *CANDIDATE_FEATURES,
    "weeks_on_list",
    "volume_pub_decade",
    "ol_first_publish_decade",
)

NUMERIC_SUMMARY = f"""{_MERGED_CTE}
SELECT column_name, value_count,
       round_even(round(COLUMNS(* EXCLUDE (column_name, value_count)) * 100, 8), 0) / 100
FROM (SELECT column_name, count(value) AS value_count, {_SUMMARY_AGGREGATES}
      FROM ({_unpivot("merged", _NUMERIC_COLUMNS, "DOUBLE")}) GROUP BY column_name)
"""

_TOP_15_VALUES = """
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST))::INT
           AS place,
       value, count(*) AS row_count
FROM observed GROUP BY column_name, value QUALIFY place <= 15
"""

CATEGORICAL_SUMMARY = f"""{_MERGED_CTE},
observed AS ({_unpivot("merged", CATEGORICAL_COLUMNS, "VARCHAR")}) {_TOP_15_VALUES}
"""

TOP_LISTS_AND_GENRES = f"""{_MERGED_CTE}, observed AS (
    SELECT * FROM ({_unpivot("merged", "list_name primary_genre", "VARCHAR")}) WHERE value IS NOT NULL
) {_TOP_15_VALUES}
"""

TARGET_CORRELATIONS = f"""{_MERGED_CTE}
SELECT feature_a AS feature, pair_count, correlation, abs(correlation) AS strength
FROM ({" UNION ALL ".join(_pearson(feature, "weeks_on_list") for feature in CANDIDATE_FEATURES)})
"""

CORRELATION_MATRIX = _MERGED_CTE + " UNION ALL ".join(
    _pearson(a, b) for a in MATRIX_FEATURES for b in MATRIX_FEATURES
)

WEEKS_HISTOGRAM = f"""{_MERGED_CTE}, span AS (
    SELECT min(weeks_on_list) - if(min(weeks_on_list) = max(weeks_on_list), 0.5, 0) AS low,
           max(weeks_on_list) + if(min(weeks_on_list) = max(weeks_on_list), 0.5, 0) AS high
    FROM merged HAVING count(weeks_on_list) > 0
), bins AS (
    SELECT *, unnest(range(1, 51))::INT AS bin_no FROM span
)
SELECT bin_no, low + (high - low) * (bin_no - 1) / 50 AS bin_low,
       low + (high - low) * bin_no / 50 AS bin_high,
       (SELECT count(*) FROM merged
        WHERE (weeks_on_list - low) * 50 >= (high - low) * (bin_no - 1)
          AND ((weeks_on_list - low) * 50 < (high - low) * bin_no OR bin_no = 50)) AS row_count
FROM bins
"""

MONTH_GENRE_COUNTS = f"""{_MERGED_CTE}
SELECT primary_genre, volume_pub_month, count(record_id) AS row_count
FROM (SELECT primary_genre, unnest(range(1, 13))::INT AS volume_pub_month
      FROM (SELECT primary_genre FROM merged GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 6))
LEFT JOIN merged USING (primary_genre, volume_pub_month) GROUP BY ALL
"""

LONG_RUN_RATES = f"""{_MERGED_CTE}
SELECT primary_genre,
       (row_number() OVER (ORDER BY avg(long_run_52_weeks::INT) DESC, primary_genre))::INT AS place,
       count(*) AS book_count, count(*) FILTER (long_run_52_weeks) AS long_run_count,
       avg(long_run_52_weeks::INT) AS long_run_rate
FROM merged GROUP BY primary_genre HAVING count(*) >= 10 QUALIFY place <= 15
"""

SCATTER_POINTS = f"""{_MERGED_CTE}
SELECT comparison, x, y, count(*) AS row_count,
       if(comparison = 'pages', max(greatest(x, y)) OVER (PARTITION BY comparison), NULL)
           AS joint_max
FROM (SELECT 'pages' AS comparison, page_count AS x, ol_number_of_pages AS y FROM merged
      UNION ALL SELECT 'author_works', author_total_works, weeks_on_list FROM merged
      UNION ALL SELECT 'editions', ol_edition_count, weeks_on_list FROM merged)
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY comparison, x, y
"""

_VALUES_BY_CLASS = _unpivot(
    "labeled_books",
    "page_count ol_edition_count publish_year",
    "DOUBLE",
    f"{class_label()} AS group_name,",
)

BOX_STATISTICS = f"""{_MERGED_CTE}, observed AS (
    {_VALUES_BY_CLASS} UNION ALL
    SELECT if(is_series, 'series', 'not_series'), 'weeks_on_list', weeks_on_list
    FROM merged WHERE is_series IS NOT NULL
), boxes AS (
    SELECT column_name, group_name, {_SUMMARY_AGGREGATES} FROM observed GROUP BY ALL
)
SELECT column_name AS feature, group_name, count(*) AS value_count,
       least(min(value) FILTER (value >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low, q1, median, q3,
       greatest(max(value) FILTER (value <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high
FROM observed JOIN boxes USING (column_name, group_name) WHERE value IS NOT NULL
GROUP BY column_name, group_name, q1, median, q3
"""

CLASS_BALANCE = f"""
SELECT {class_label()} AS class_label, n AS row_count,
       {percent("n", "sum(n) OVER ()", 2)} AS percent,
       coalesce(sum(n) FILTER (is_bestseller = 0) OVER (), 0) / n AS ratio_weight,
       sum(n) OVER () / (2 * n) AS balanced_weight
FROM (SELECT is_bestseller, count(*) AS n FROM labeled_books GROUP BY ALL)
"""

_SHARED_FEATURES = """isbn13_clean title author publisher publish_year page_count ol_edition_count
    ol_subjects ol_ebook_access ol_languages ol_first_publish_year"""

COVERAGE_BY_CLASS = " UNION ALL ".join(f"""
    SELECT '{feature}' AS feature, {class_label()} AS class_label,
           count(*) FILTER ({has_value(feature + "::VARCHAR")}) AS populated_count,
           count(row_id) AS total_count,
           {percent("populated_count", "total_count", 2)} AS coverage_percent
    FROM (VALUES (0), (1)) AS classes(is_bestseller) LEFT JOIN labeled_books USING (is_bestseller)
    GROUP BY is_bestseller""" for feature in _SHARED_FEATURES.split())

COVERAGE_PIVOT = f"""
SELECT feature,
       max(coverage_percent) FILTER (class_label = 'positive_bestseller') AS positive_bestseller,
       max(coverage_percent) FILTER (class_label <> 'positive_bestseller')
           AS negative_non_bestseller
FROM ({COVERAGE_BY_CLASS}) GROUP BY feature
"""

DISTRIBUTION_BY_CLASS = f"""
SELECT group_name AS class_label, column_name AS feature, count(value) AS value_count, {_SUMMARY_AGGREGATES}
FROM ({_VALUES_BY_CLASS}) GROUP BY ALL
"""

LEAKING_TAGS = f"""
SELECT is_bestseller, count(*) AS book_count, sum(len(clean_items))::BIGINT AS tag_count,
       sum(leaking)::BIGINT AS leaking_tags, count(*) FILTER (leaking > 0) AS books_with_leak,
       count(*) FILTER (leaking > 0 AND leaking = len(clean_items)) AS books_emptied
FROM (SELECT *, len(list_filter(clean_items, lambda tag: {leaks("tag")})) AS leaking
      FROM ({DECODED_SUBJECTS}))
JOIN labeled_books USING (row_id) GROUP BY is_bestseller
"""
