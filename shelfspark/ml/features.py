"""Row-level feature engineering that requires no fitted state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, log1p, size, try_subtract

from shelfspark.defaults import AS_OF_YEAR
from shelfspark.functions.lists import clean_items, decode_list_text
from shelfspark.functions.numbers import positive_or_null
from shelfspark.functions.subjects import LABEL_LEAKAGE_TERMS, safe_subjects
from shelfspark.functions.text import strip_or_default

LABEL = "is_bestseller"

NUMERIC_FEATURES = (
    "publish_year",
    "page_count",
    "ol_edition_count",
    "ol_first_publish_year",
    "book_age",
    "first_publish_age",
    "publication_gap",
    "log_page_count",
    "log_edition_count",
    "num_ol_subjects",
    "num_ol_languages",
    "has_page_count",
    "has_ol_edition_count",
    "has_ol_subjects",
    "has_ebook_access",
    "has_ol_languages",
    "has_first_publish_year",
)

# Names are high-cardinality, so preprocessing groups their rare values. Codes are never grouped.
NAME_FEATURES = ("publisher_grouped", "author_grouped")
CODE_FEATURES = ("ol_ebook_access", "primary_language")
SUBJECT_FEATURE = "ol_subjects_model"

FEATURE_COLUMNS = (*NUMERIC_FEATURES, *NAME_FEATURES, *CODE_FEATURES, SUBJECT_FEATURE)


def derive_features(
    books: DataFrame,
    passthrough_columns: Sequence[Column | str],
    as_of_year: int = AS_OF_YEAR,
    leak_terms: Sequence[str] = LABEL_LEAKAGE_TERMS,
) -> DataFrame:
    """Return ``passthrough_columns`` and :data:`FEATURE_COLUMNS`, without grouping rare names.

    Subjects and languages may be arrays or lists serialized as strings. Subjects containing any of
    the ``leak_terms`` are removed to prevent label leakage.
    """
    dtypes = dict(books.dtypes)
    subjects, languages = (
        decode_list_text(column) if dtypes[column] == "string" else column
        for column in ("ol_subjects", "ol_languages")
    )
    cleaned_df = books.withColumns(
        {
            "page_count": positive_or_null(col("page_count")),
            "language_codes": clean_items(languages),
            SUBJECT_FEATURE: safe_subjects(subjects, leak_terms),
        }
    )
    return cleaned_df.withColumns(
        {
            "book_age": expr(f"try_subtract({as_of_year:d}, publish_year)"),
            "first_publish_age": expr(
                f"try_subtract({as_of_year:d}, ol_first_publish_year)"
            ),
            "publication_gap": try_subtract("publish_year", "ol_first_publish_year"),
            "log_page_count": log1p("page_count"),
            "log_edition_count": log1p("ol_edition_count"),
            "num_ol_subjects": size(SUBJECT_FEATURE),
            "num_ol_languages": size("language_codes"),
            "has_page_count": expr("int(page_count IS NOT NULL)"),
            "has_ol_edition_count": expr("int(ol_edition_count IS NOT NULL)"),
            "has_ol_subjects": expr(f"int(size({SUBJECT_FEATURE}) > 0)"),
            "has_ebook_access": expr("int(ol_ebook_access IS NOT NULL)"),
            "has_ol_languages": expr("int(size(language_codes) > 0)"),
            "has_first_publish_year": expr("int(ol_first_publish_year IS NOT NULL)"),
            "publisher_grouped": strip_or_default("publisher", "Unknown"),
            "author_grouped": strip_or_default("author", "Unknown"),
            "ol_ebook_access": strip_or_default("ol_ebook_access", "unknown"),
            "primary_language": expr("coalesce(get(language_codes, 0), 'unknown')"),
        }
    ).select(*passthrough_columns, *FEATURE_COLUMNS)
