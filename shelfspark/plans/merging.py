"""The analysis table: both enrichment tables with derived columns, joined on the cleaned ISBN."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    month,
    size,
    try_subtract,
)

from shelfspark.defaults import AS_OF_YEAR
from shelfspark.functions.dates import decade, first_year, full_date
from shelfspark.functions.isbn import lenient_isbn
from shelfspark.functions.lists import decode_list_text, first_or_default
from shelfspark.functions.numbers import coerce_flag
from shelfspark.functions.text import has_value, word_count
from shelfspark.operators.joins import salted_left_join
from shelfspark.operators.statistics import median_subquery

MERGE_KEY = "isbn13_clean"
RECORD_IDS = ("record_id", "library_record_id")

VOLUME_FEATURES = (
    "categories_list",
    "primary_genre",
    "num_categories",
    "volume_pub_year",
    "volume_pub_date",
    "volume_pub_month",
    "volume_pub_decade",
    "description_word_count",
    "has_description",
    "has_subtitle",
    "has_average_rating",
    "has_ratings_count",
)

LONGEVITY_TARGETS = (
    "long_run_52_weeks",
    "long_run_26_weeks",
    "above_median_weeks",
    "top_5_rank",
)

LIBRARY_FEATURES = (
    "ol_subjects_list",
    "primary_ol_subject",
    "num_ol_subjects",
    "ol_languages_list",
    "primary_ol_language",
    "num_ol_languages",
    "ol_archive_ids_list",
    "num_archive_ids",
    "ol_first_publish_decade",
    "has_author_birth_date",
    "has_series_name",
    "ol_first_publish_year",
    "ol_has_fulltext",
    "ol_public_scan",
    "is_series",
)


def with_volume_features(records: DataFrame) -> DataFrame:
    """Add ``isbn13_clean`` and :data:`VOLUME_FEATURES` to volume records."""
    parsed = records.withColumns(
        {
            "isbn13_clean": lenient_isbn("primary_isbn13"),
            "categories_list": decode_list_text("categories"),
            "volume_pub_year": first_year("volume_published_date"),
            "volume_pub_date": full_date(col("volume_published_date")),
        }
    )
    return parsed.withColumns(
        {
            "primary_genre": first_or_default("categories_list", "Unknown"),
            "num_categories": size("categories_list"),
            "volume_pub_month": month("volume_pub_date"),
            "volume_pub_decade": decade(col("volume_pub_year")),
            "description_word_count": word_count("volume_description"),
            "has_description": has_value("volume_description"),
            "has_subtitle": has_value("volume_subtitle"),
            "has_average_rating": isnotnull("average_rating"),
            "has_ratings_count": isnotnull("ratings_count"),
        }
    )


def with_longevity_targets(records: DataFrame) -> DataFrame:
    """Add :data:`LONGEVITY_TARGETS`, defaulting to false where weeks or rank are null."""
    weeks = col("weeks_on_list")
    conditions = {
        "long_run_52_weeks": weeks >= 52,
        "long_run_26_weeks": weeks >= 26,
        "above_median_weeks": weeks >= median_subquery(records, "weeks_on_list"),
        "top_5_rank": col("list_rank") <= 5,
    }
    return records.withColumns(
        {
            name: coalesce(condition, lit(False))
            for name, condition in conditions.items()
        }
    )


def with_library_features(records: DataFrame) -> DataFrame:
    """Add ``isbn13_clean`` and :data:`LIBRARY_FEATURES`, parsing the year and flags in place."""
    parsed = records.withColumns(
        {
            "isbn13_clean": lenient_isbn("primary_isbn13"),
            "ol_subjects_list": decode_list_text("ol_subjects"),
            "ol_languages_list": decode_list_text("ol_languages"),
            "ol_archive_ids_list": decode_list_text("ol_archive_ids"),
            "ol_first_publish_year": first_year("ol_first_publish_year"),
            "ol_has_fulltext": coerce_flag("ol_has_fulltext"),
            "ol_public_scan": coerce_flag("ol_public_scan"),
            "is_series": coerce_flag("is_series"),
        }
    )
    return parsed.withColumns(
        {
            "primary_ol_subject": first_or_default("ol_subjects_list", "Unknown"),
            "num_ol_subjects": size("ol_subjects_list"),
            "primary_ol_language": first_or_default("ol_languages_list", "Unknown"),
            "num_ol_languages": size("ol_languages_list"),
            "num_archive_ids": size("ol_archive_ids_list"),
            "ol_first_publish_decade": decade(col("ol_first_publish_year")),
            "has_author_birth_date": has_value("author_birth_date"),
            "has_series_name": has_value("series_name"),
        }
    )


class DerivedColumn(NamedTuple):
    """A column expression and the names of its input columns."""

    value: Column
    inputs: set[str]


def agreement_columns(as_of_year: int) -> dict[str, DerivedColumn]:
    """Return the derived columns for source coverage, book age and cross-source agreement."""
    pages = "page_count"
    library_pages = "ol_number_of_pages"
    year = "volume_pub_year"
    library_year = "ol_first_publish_year"
    has_pages = isnotnull(pages)
    has_library_pages = isnotnull(library_pages)
    return {
        "has_library_match": DerivedColumn(
            isnotnull("library_record_id"), {"library_record_id"}
        ),
        "page_count_gap": DerivedColumn(
            try_subtract(pages, library_pages), {pages, library_pages}
        ),
        "has_page_count_volume": DerivedColumn(has_pages, {pages}),
        "has_page_count_ol": DerivedColumn(has_library_pages, {library_pages}),
        "has_both_page_counts": DerivedColumn(
            has_pages & has_library_pages, {pages, library_pages}
        ),
        "years_since_volume_pub": DerivedColumn(as_of_year - col(year), {year}),
        "years_since_first_publish": DerivedColumn(
            as_of_year - col(library_year), {library_year}
        ),
        "year_gap": DerivedColumn(col(year) - col(library_year), {year, library_year}),
    }


def with_agreement_columns(df: DataFrame, as_of_year: int) -> DataFrame:
    """Add the :func:`agreement_columns` whose inputs are all present in ``df``."""
    available = set(df.columns)
    derived = agreement_columns(as_of_year).items()
    return df.withColumns(
        {name: expr for name, (expr, inputs) in derived if inputs <= available}
    )


def merge(
    volumes: DataFrame, library: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Left-join records that already have their features, and add the agreement columns.

    The library side is not deduplicated: an ISBN that appears twice there produces two rows.
    """
    joined = salted_left_join(
        volumes, _rename_library_isbn(library), MERGE_KEY, RECORD_IDS
    )
    return finish_merge(joined, as_of_year)


def prepare_merge_sides(
    volume_records: DataFrame, library_records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add features to saved records and return both sides of the join on :data:`MERGE_KEY`."""
    volumes = with_volume_features(with_longevity_targets(volume_records))
    return volumes, _rename_library_isbn(with_library_features(library_records))


def _rename_library_isbn(library: DataFrame) -> DataFrame:
    return library.withColumnRenamed("primary_isbn13", "primary_isbn13_ol")


def finish_merge(joined: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Build the analysis table from the left-joined outputs of :func:`prepare_merge_sides`."""
    other_columns = (column for column in joined.columns if column not in RECORD_IDS)
    return with_agreement_columns(
        joined.select(*RECORD_IDS, *other_columns), as_of_year
    )


def merged_features(
    volume_records: DataFrame, library_records: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Build the analysis table from saved records. Columns that a query does not use are pruned."""
    return merge(*prepare_merge_sides(volume_records, library_records), as_of_year)
