"""Form and record validation for scoring requests, and prediction logging."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    format_string,
    initcap,
    lit,
    row_number,
    size,
    translate,
    when,
)

from shelfspark.functions.dates import utc_day
from shelfspark.functions.lists import split_comma_list
from shelfspark.functions.literals import lookup
from shelfspark.functions.numbers import is_integer_string, parse_int
from shelfspark.functions.text import null_if_empty, strip

# Inclusive valid range for each numeric field of a book record.
YEAR_RANGE = (1400, 2100)
COUNT_RANGE = (0, 10_000)
VALID_RANGES = {
    "publish_year": YEAR_RANGE,
    "page_count": COUNT_RANGE,
    "ol_first_publish_year": YEAR_RANGE,
    "ol_edition_count": COUNT_RANGE,
}

# Maps numeric form fields to book record columns. Errors are reported in this order.
NUMERIC_FORM_FIELDS = {
    "edition_year": "publish_year",
    "page_count": "page_count",
    "original_year": "ol_first_publish_year",
    "edition_count": "ol_edition_count",
}

# Maps the form's digital availability options to the library's codes.
AVAILABILITY_CODES = {
    "No digital copy available": "no_ebook",
    "Borrowable digital copy": "borrowable",
    "Accessible digital copy": "printdisabled",
    "Public digital copy": "public",
    "Unknown": "unknown",
}


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Deduplicate redelivered forms by ``submission_id``."""
    return submissions.dropDuplicates(["submission_id"])


def validate_forms(submissions: DataFrame) -> DataFrame:
    """Add ``errors`` and ``is_valid``. Every field is optional."""

    def get_field_error(field: str) -> Column:
        # Cast to double so that numbers of any length can be range-checked.
        in_range = (
            strip(field)
            .try_cast("double")
            .between(*VALID_RANGES[NUMERIC_FORM_FIELDS[field]])
        )
        return (
            when(strip(field) == "", None)
            .when(~is_integer_string(field), f"{field}:not_whole")
            .when(~in_range, f"{field}:out_of_range")
        )

    return with_errors(
        submissions, [get_field_error(field) for field in NUMERIC_FORM_FIELDS]
    )


def with_errors(df: DataFrame, errors: list[Column]) -> DataFrame:
    """Add an array of the non-null ``errors``, and ``is_valid``, which is true if it is empty."""
    validated = df.withColumn("errors", array_compact(array(*errors)))
    return validated.withColumn("is_valid", size("errors") == 0)


def valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("is_valid").drop("is_valid", "errors")


def get_invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their validation errors."""
    return validated.filter("NOT is_valid").drop("is_valid")


def normalize_forms(valid_forms: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert valid forms to book records for scoring, appending ``extra_columns``."""
    numeric_columns = {
        column: parse_int(field).alias(column)
        for field, column in NUMERIC_FORM_FIELDS.items()
    }
    return valid_forms.select(
        "submission_id",
        "submitted_at",
        *(
            null_if_empty(column).alias(column)
            for column in ("title", "author", "publisher")
        ),
        numeric_columns["publish_year"],
        numeric_columns["page_count"],
        numeric_columns["ol_edition_count"],
        split_comma_list("subjects").alias("ol_subjects"),
        lookup(AVAILABILITY_CODES, col("availability")).alias("ol_ebook_access"),
        split_comma_list("languages").alias("ol_languages"),
        numeric_columns["ol_first_publish_year"],
        *extra_columns,
    )


def build_log_entries(scored: DataFrame, origin: str) -> DataFrame:
    """Map scored forms to the prediction log schema. ``origin`` is the model's location."""
    return scored.selectExpr(
        "submission_id",
        "submitted_at AS timestamp_utc",
        "title",
        "author",
        "publisher",
        "ol_first_publish_year AS original_publication_year",
        "publish_year AS edition_publication_year",
        "page_count",
        "ol_edition_count AS number_of_editions",
        "array_join(ol_subjects, '; ') AS genres_or_subjects",
        "array_join(ol_languages, '; ') AS language",
        "ol_ebook_access AS digital_availability",
        "bestseller_probability",
        "prediction",
        "label",
        "model_name",
    ).withColumn("origin", lit(origin))


def get_recent_predictions(prediction_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` log entries, oldest first, formatted for display."""
    sort_columns = ["timestamp_utc", "submission_id"]
    latest = prediction_log.orderBy(sort_columns, ascending=False).limit(limit)
    return latest.select(
        row_number().over(Window.orderBy(sort_columns)).alias("place"),
        "submission_id",
        "timestamp_utc",
        "title",
        "bestseller_probability",
        format_string("%.1f%%", col("bestseller_probability") * 100).alias(
            "probability_text"
        ),
        initcap(translate("label", "_", " ")).alias("label_text"),
    )


def get_validation_outcomes(submissions: DataFrame) -> DataFrame:
    """Return each form's ID, UTC submission date and ``is_valid`` flag."""
    day = utc_day("submitted_at").alias("submitted_day")
    return validate_forms(submissions).select("submission_id", day, "is_valid")


def daily_counts(distinct_outcomes: DataFrame) -> DataFrame:
    """Count total, valid and invalid submissions per day."""
    return distinct_outcomes.groupBy("submitted_day").agg(
        count("*").alias("submission_count"),
        count_if("is_valid").alias("valid_count"),
        count_if(~col("is_valid")).alias("invalid_count"),
    )
