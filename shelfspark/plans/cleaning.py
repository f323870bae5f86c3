"""Join the two enrichment tables one to one, audit them, and flag and impute missing values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    when,
)

from shelfspark.functions.isbn import isbn_join_key
from shelfspark.functions.numbers import coerce_flag, percent
from shelfspark.operators.dedup import deduplicate_by_key, lowest
from shelfspark.operators.joins import lookup_join
from shelfspark.operators.statistics import STATISTICS, describe, medians

# The fields that count towards a book's completeness score.
COMPLETENESS_FIELDS = (
    "page_count",
    "categories",
    "average_rating",
    "is_series",
    "author_total_works",
    "volume_description",
)

# Ratings are flagged but not imputed: too few books have one for the median to be representative.
MISSING_INDICATOR_COLUMNS = (
    "page_count_clean",
    "average_rating",
    "ratings_count",
    "author_total_works",
    "ol_edition_count",
)
MEDIAN_IMPUTED_COLUMNS = ("page_count_clean", "author_total_works", "ol_edition_count")
UNKNOWN_IMPUTED_COLUMNS = (
    "categories",
    "final_publisher",
    "volume_language",
    "maturity_rating",
    "ol_ebook_access",
)
BOOLEAN_COLUMNS = ("is_series", "ol_has_fulltext", "ol_public_scan")

NUMERIC_AUDIT_COLUMNS = (
    "page_count",
    "page_count_clean",
    "average_rating",
    "ratings_count",
)
COVERAGE_AUDIT_COLUMNS = (
    "ol_subjects",
    "ol_edition_count",
    "is_series",
    "author_total_works",
    "ol_ebook_access",
    "ol_has_fulltext",
    "ol_first_publish_year",
)


def deduplicate_library_records(library_records: DataFrame) -> DataFrame:
    """Keep the first saved record for each repaired ISBN."""
    keyed = library_records.withColumn(
        "primary_isbn13", isbn_join_key("primary_isbn13")
    )
    return deduplicate_by_key(keyed, ["primary_isbn13"], [lowest("library_record_id")])


def repair_volume_isbns(volume_records: DataFrame) -> DataFrame:
    """Replace each record's ISBN with its repaired join key."""
    return volume_records.withColumn("primary_isbn13", isbn_join_key("primary_isbn13"))


def join_library_records(
    volume_records: DataFrame, unique_library_records: DataFrame
) -> DataFrame:
    """Left join volume records to the deduplicated library records on ISBN."""
    keyed = repair_volume_isbns(volume_records)
    return move_ids_first(lookup_join(keyed, unique_library_records, "primary_isbn13"))


def move_ids_first(joined: DataFrame) -> DataFrame:
    """Reorder the columns so that both record ids come first."""
    ids = ["record_id", "library_record_id"]
    return joined.select(
        *ids, *(column for column in joined.columns if column not in ids)
    )


def score_completeness(joined: DataFrame) -> DataFrame:
    """Coalesce author and publisher across sources, and score completeness before imputation."""
    return joined.drop("ol_archive_ids").withColumns(
        {
            "final_author": coalesce("list_author", "volume_authors", "ol_author_name"),
            "final_publisher": coalesce(
                "list_publisher", "volume_publisher", "ol_publisher"
            ),
            "data_completeness_score": sum(
                isnotnull(field).cast("int") for field in COMPLETENESS_FIELDS
            ),
            "page_count_clean": nullifzero("page_count"),
        }
    )


def impute_missing_values(scored: DataFrame) -> DataFrame:
    """Add missing indicators, then fill nulls with medians, ``Unknown``, empty strings or false."""
    column_medians = dict(medians(scored, MEDIAN_IMPUTED_COLUMNS).collect())
    return scored.withColumns(
        {
            **{
                f"{column}_missing": isnull(column)
                for column in MISSING_INDICATOR_COLUMNS
            },
            **{
                column: coalesce(column, lit(column_medians.get(column)).cast("double"))
                for column in MEDIAN_IMPUTED_COLUMNS
            },
            **{column: coerce_flag(column) for column in BOOLEAN_COLUMNS},
        }
    ).fillna(
        dict.fromkeys(UNKNOWN_IMPUTED_COLUMNS, "Unknown") | {"volume_description": ""}
    )


def completeness_counts(scored: DataFrame) -> DataFrame:
    """Count all rows, and those matched to a library record, per completeness score."""
    return scored.groupBy("data_completeness_score").agg(
        count("*").alias("row_count"), count("library_record_id").alias("matched_rows")
    )


def quality_audit(joined: DataFrame) -> DataFrame:
    """Profile nulls, zero page counts, and page and rating distributions before imputation."""
    audit_df = joined.withColumn("page_count_clean", nullifzero("page_count")).select(
        *NUMERIC_AUDIT_COLUMNS,
        *(
            when(isnotnull(column), 1).alias(column)
            for column in COVERAGE_AUDIT_COLUMNS
        ),
    )
    name = col("feature")
    missing = col("missing_count")
    present = col("value_count")
    zeros = when(name == "page_count", col("zero_count"))
    return describe(audit_df, audit_df.columns).select(
        name.alias("column_name"),
        missing,
        percent(missing, missing + present, 1).alias("missing_percent"),
        percent(present, missing + present, 1).alias("coverage_percent"),
        zeros.alias("zero_count"),
        percent(zeros, missing + present, 1).alias("zero_percent"),
        *(
            when(name.isin(*NUMERIC_AUDIT_COLUMNS), col(column)).alias(column)
            for column in STATISTICS
        ),
    )
