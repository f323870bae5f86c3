"""DuckDB reference SQL for the feature engineering queries."""

from shelfspark.queries.enrichment_sql import FLAT_VOLUMES
from shelfspark.queries.sql_fragments import (
    clean_items,
    has_value,
    leaks,
    parse_list_items,
    normalize,
    strip,
)

# Defined separately to keep the reference SQL independent of the code it validates.
NUMERIC_FEATURES = (
    "publish_year page_count ol_edition_count ol_first_publish_year book_age first_publish_age"
    " publication_gap log_page_count log_edition_count num_ol_subjects num_ol_languages"
    " has_page_count has_ol_edition_count has_ol_subjects has_ebook_access has_ol_languages"
    " has_first_publish_year"
).split()
TEXT_FEATURES = (
    "publisher_grouped",
    "author_grouped",
    "ol_ebook_access",
    "primary_language",
)


def _name(column: str) -> str:
    return f"coalesce(nullif({strip(column)}, ''), 'Unknown')"


def _group_rare_categories(column: str) -> str:
    name = _name(column)
    top_names = f"SELECT {name} FROM labeled_books GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 50"
    return f"if({name} IN ({top_names}), {name}, 'Other')"


def build_features_sql(books_sql: str, id_column: str) -> str:
    """Build SQL that derives model features from a book query whose list columns are arrays."""
    return f"""
    SELECT {id_column}, publish_year, pages AS page_count, ol_edition_count, ol_first_publish_year,
           2026 - publish_year AS book_age, 2026 - ol_first_publish_year AS first_publish_age,
           publish_year - ol_first_publish_year AS publication_gap,
           ln(1 + pages::DOUBLE) AS log_page_count,
           ln(1 + if(ol_edition_count >= 0, ol_edition_count::DOUBLE, NULL)) AS log_edition_count,
           len(subjects)::INT AS num_ol_subjects, len(codes)::INT AS num_ol_languages,
           (pages IS NOT NULL)::INT AS has_page_count,
           (ol_edition_count IS NOT NULL)::INT AS has_ol_edition_count,
           (len(subjects) > 0)::INT AS has_ol_subjects,
           (ol_ebook_access IS NOT NULL)::INT AS has_ebook_access,
           (len(codes) > 0)::INT AS has_ol_languages,
           (ol_first_publish_year IS NOT NULL)::INT AS has_first_publish_year,
           {_group_rare_categories("publisher")} AS publisher_grouped, {_group_rare_categories("author")} AS author_grouped,
           coalesce(nullif({strip("ol_ebook_access")}, ''), 'unknown') AS ol_ebook_access,
           coalesce(codes[1], 'unknown') AS primary_language, subjects AS ol_subjects_model
    FROM (SELECT *, if(page_count > 0, page_count, NULL) AS pages,
                 {clean_items("ol_languages")} AS codes,
                 list_filter({clean_items("ol_subjects")}, lambda tag: NOT {leaks("tag")})
                     AS subjects
          FROM ({books_sql}))"""


MODEL_FEATURES = build_features_sql(
    f"""SELECT * REPLACE ({parse_list_items("ol_subjects")} AS ol_subjects,
                          {parse_list_items("ol_languages")} AS ol_languages) FROM labeled_books""",
    "row_id",
)

CAPPED_CATEGORIES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, category, count(*) AS row_count
        FROM (SELECT {_group_rare_categories(column)} AS category FROM labeled_books) GROUP BY category"""
    for column in ("publisher", "author")
)

_UNPIVOTED_NUMERIC_FEATURES = " UNION ALL ".join(
    f"SELECT '{feature}' AS feature, {feature}::DOUBLE AS value FROM training"
    for feature in NUMERIC_FEATURES
)

_FITTED_CTE = rf"""
WITH training AS MATERIALIZED ({MODEL_FEATURES}), subjects AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, subject))::INT AS place, subject,
           left(trim(regexp_replace(lower(subject), '[^\p{{L}}\p{{N}}]+', '_', 'g'), '_'), 60)
               AS slug,
           count(*) AS occurrences, count(DISTINCT row_id) AS book_count
    FROM (SELECT row_id, unnest(ol_subjects_model) AS subject FROM training)
    GROUP BY subject QUALIFY place <= 75
), vocabulary AS MATERIALIZED (
    SELECT place, subject, 'subject_' || name || if(clash > 1, '__' || clash, '') AS feature_name,
           occurrences, book_count
    FROM (SELECT *, coalesce(nullif(slug, ''), 'unknown') AS name,
                 row_number() OVER (PARTITION BY name ORDER BY place) AS clash
          FROM subjects)
), scaling AS MATERIALIZED (
    SELECT feature, count(*) - count(value) AS missing_count, fill_value,
           avg(coalesce(value, fill_value)) AS mean, stddev_pop(coalesce(value, fill_value)) AS std
    FROM (SELECT *, median(value) OVER (PARTITION BY feature) AS fill_value FROM ({_UNPIVOTED_NUMERIC_FEATURES}))
    WHERE fill_value IS NOT NULL GROUP BY feature, fill_value
)"""

SUBJECT_VOCABULARY = f"{_FITTED_CTE} SELECT * FROM vocabulary"

NUMERIC_SCALING = f"{_FITTED_CTE} SELECT * FROM scaling"


def build_design_matrix_sql(features_sql: str, id_column: str) -> str:
    """Build SQL that encodes a feature query using preprocessing fitted on all labeled books."""
    scaled_exprs = ", ".join(
        f"""(SELECT (coalesce(books.{feature}, fill_value) - mean) / if(std = 0, 1, std)
             FROM scaling WHERE feature = '{feature}') AS {feature}"""
        for feature in NUMERIC_FEATURES
    )
    one_hot_exprs = ", ".join(
        f"if({column} IN (SELECT {column} FROM training), ['{column}_' || {column}], [])"
        for column in TEXT_FEATURES
    )
    return f"""{_FITTED_CTE}
    SELECT {id_column}, {scaled_exprs},
           flatten([{one_hot_exprs},
                    (SELECT coalesce(list(feature_name ORDER BY place), []) FROM vocabulary
                     WHERE list_contains(ol_subjects_model, subject))]) AS indicators
    FROM ({features_sql}) books"""


TRAINING_DESIGN_MATRIX = build_design_matrix_sql("SELECT * FROM training", "row_id")

AUTHOR_HISTORIES = f"""
WITH listed AS MATERIALIZED (
    SELECT {normalize("author")} AS a, {normalize("title")} AS t,
           published_date, list_name, list_rank
    FROM list_entries
), books AS MATERIALIZED (
    SELECT row_id, publish_year, {normalize("author")} AS a, {normalize("title")} AS t
    FROM labeled_books
)
SELECT row_id, count(DISTINCT listed.t) AS prior_titles,
       count(DISTINCT published_date) AS prior_weeks, count(DISTINCT list_name) AS prior_lists,
       min(list_rank) AS best_prior_rank, max(published_date) AS last_listed
FROM books LEFT JOIN (SELECT * FROM listed WHERE a <> '' AND t <> '') listed
    ON listed.a = books.a AND listed.t <> books.t AND year(published_date) < publish_year
GROUP BY row_id
"""


def _standardize_volume_column(column: str) -> str:
    return f"""(
        SELECT (coalesce(volumes.{column}, fill) - mean) / if(std = 0, 1, std) FROM (
            SELECT any_value(fill) AS fill, avg(coalesce(x, fill)) AS mean,
                   stddev_pop(coalesce(x, fill)) AS std
            FROM (SELECT {column}::DOUBLE AS x, median(x) OVER () AS fill FROM volume_records))
    ) AS {column}"""


_VOLUME_NUMERIC_COLUMNS = ("page_count", "average_rating", "ratings_count")
_VOLUME_PUBLISHER = _name("volume_publisher")
_GROUPED_PUBLISHER = (
    f"if({_VOLUME_PUBLISHER} IN (FROM publishers), {_VOLUME_PUBLISHER}, 'Other')"
)

ENCODED_VOLUMES = rf"""
WITH publishers AS MATERIALIZED (
    SELECT {_VOLUME_PUBLISHER} FROM volume_records GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 40
), items AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, item) AS place, item,
           left(trim(regexp_replace(lower(item), '[^\p{{L}}\p{{N}}]+', '_', 'g'), '_'), 60) AS slug
    FROM (SELECT unnest({clean_items("listed")}) AS item
          FROM (SELECT {parse_list_items("categories")} AS listed FROM volume_records))
    GROUP BY item QUALIFY place <= 50
), flags AS (
    SELECT DISTINCT 1 AS block, 0 AS place, {_GROUPED_PUBLISHER} AS value,
           'publisher_grouped_' || {_GROUPED_PUBLISHER} AS name FROM volume_records
    UNION ALL
    SELECT DISTINCT 2, 0, coalesce(volume_language, 'Unknown') AS code, 'volume_language_' || code
    FROM volume_records
    UNION ALL
    SELECT 3, place, item, 'item_' || name || if(clash > 1, '__' || clash, '')
    FROM (SELECT *, coalesce(nullif(slug, ''), 'unknown') AS name,
                 row_number() OVER (PARTITION BY name ORDER BY place) AS clash FROM items)
), numbers AS (
    SELECT {" + ".join(f"sign(count({column}))" for column in _VOLUME_NUMERIC_COLUMNS)} FROM volume_records
), inputs AS MATERIALIZED (
    SELECT *, (row_number() OVER (ORDER BY block, place, value) - 1 + (FROM numbers))::INT AS spot
    FROM flags
), volumes AS MATERIALIZED (
    SELECT *, {_GROUPED_PUBLISHER} AS publisher_grouped FROM ({FLAT_VOLUMES})
), held AS (
    SELECT volume_id, 1 AS block, publisher_grouped AS value FROM volumes
    UNION SELECT volume_id, 2, coalesce(volume_language, 'Unknown') FROM volumes
    UNION SELECT volume_id, 3, unnest({clean_items("categories")}) FROM volumes
), found AS (
    SELECT volume_id, list(name ORDER BY spot) AS names, list(spot ORDER BY spot) AS spots
    FROM held JOIN inputs USING (block, value) GROUP BY volume_id
)
SELECT volume_id, {", ".join(map(_standardize_volume_column, _VOLUME_NUMERIC_COLUMNS))},
       publisher_grouped, coalesce(names, []) AS indicators, coalesce(spots, []) AS positions,
       ((FROM numbers) + (SELECT count(*) FROM inputs))::INT AS input_count
FROM volumes LEFT JOIN found USING (volume_id)
"""

DESCRIPTION_TERMS = f"""
WITH texts AS (
    SELECT volume_id, {normalize("volume_description")} AS plain FROM ({FLAT_VOLUMES})
    WHERE {has_value("volume_description")}
), described AS MATERIALIZED (
    SELECT volume_id, string_split(plain, ' ') AS words FROM texts WHERE plain <> ''
), terms AS (
    SELECT volume_id, unnest(words || list_transform(
        range(1, len(words)), lambda place: words[place] || ' ' || words[place + 1])) AS term
    FROM described
), counts AS (
    SELECT volume_id, term, count(*) AS term_count,
           count(*) OVER (PARTITION BY term) AS volume_count
    FROM terms GROUP BY volume_id, term
), weighted AS (
    SELECT *, term_count * (1 + ln((1 + (SELECT count(*) FROM described)) / (1 + volume_count)))
        AS raw
    FROM counts WHERE volume_count >= 2
)
SELECT volume_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, term_count,
       volume_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY volume_id)) AS weight
FROM weighted
"""

LABEL_PROXIES = f"""
WITH books AS MATERIALIZED (
    SELECT features.*, publisher, author, is_bestseller
    FROM ({MODEL_FEATURES}) AS features JOIN labeled_books USING (row_id)
), held AS (
    SELECT row_id, is_bestseller, 'publisher' AS kind, {_name("publisher")} AS value FROM books
    UNION SELECT row_id, is_bestseller, 'author', {_name("author")} FROM books
    UNION SELECT row_id, is_bestseller, 'subject', unnest(ol_subjects_model) FROM books
    UNION SELECT row_id, is_bestseller, 'coverage', concat({", ".join(NUMERIC_FEATURES[-6:])})
    FROM books
), cells AS (
    SELECT kind, value, sum(is_bestseller)::DOUBLE AS a, sum(1 - is_bestseller)::DOUBLE AS b,
           (SELECT sum(is_bestseller) FROM books) - a AS c,
           (SELECT sum(1 - is_bestseller) FROM books) - b AS d
    FROM held GROUP BY kind, value
)
SELECT kind, value, a::BIGINT AS positives, b::BIGINT AS negatives, a / (a + b) AS positive_rate,
       (a + 0.5) * (d + 0.5) / (b + 0.5) / (c + 0.5) AS odds_ratio,
       (a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b) * (c + d) * (a + c) * (b + d), 0)
           AS chi_square
FROM cells
"""
