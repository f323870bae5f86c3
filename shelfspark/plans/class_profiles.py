"""Per-class profiles of bestsellers and negatives, to expose class imbalance and collection bias.

The exact profiles accept either labeled rows or the weighted rows from
:func:`labeling.weighted_labeled_books`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnotnull,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfspark.functions.lists import clean_items, decode_list_text
from shelfspark.functions.numbers import percent
from shelfspark.functions.subjects import LABEL_LEAKAGE_TERMS, has_label_leakage
from shelfspark.functions.text import has_value
from shelfspark.operators import statistics
from shelfspark.schemas import LABELED_BOOKS

CLASS_LABELS = {1: "positive_bestseller", 0: "negative_non_bestseller"}

COMPARED_NUMERIC_COLUMNS = ("page_count", "ol_edition_count", "publish_year")
RAW_NUMERIC_COLUMNS = (
    "publish_year",
    "page_count",
    "ol_edition_count",
    "ol_first_publish_year",
)


def _class_label() -> Column:
    return when(col("is_bestseller") == 1, CLASS_LABELS[1]).otherwise(CLASS_LABELS[0])


def _with_default_weights(labeled: DataFrame) -> DataFrame:
    is_weighted = {"copies", "books"} <= set(labeled.columns)
    return (
        labeled
        if is_weighted
        else labeled.selectExpr("*", "1L AS copies", "1L AS books")
    )


def _total(weight: str, condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col(weight))))


def class_counts(labeled: DataFrame) -> DataFrame:
    """Return a single row with ``positives``, ``negatives`` and their ``negative_ratio``."""
    positives, negatives = (
        _total("books", col("is_bestseller") == label) for label in (1, 0)
    )
    return _with_default_weights(labeled).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(negatives, positives).alias("negative_ratio"),
    )


def class_balance(labeled: DataFrame) -> DataFrame:
    """Return the size of each non-empty class and the class weights that would balance them."""
    per_class = class_counts(labeled).selectExpr(
        "positives + negatives AS total",
        """stack(2, 1, positives, negative_ratio,
                    0, negatives, 1D) AS (is_bestseller, row_count, ratio_weight)""",
    )
    size, total = col("row_count"), col("total")
    return per_class.filter(size > 0).select(
        _class_label().alias("class_label"),
        size,
        percent(size, total, 2).alias("percent"),
        "ratio_weight",
        (total / (2 * size)).alias("balanced_weight"),
    )


def coverage_by_class(labeled: DataFrame) -> DataFrame:
    """Count the populated rows per feature and class, including empty classes."""
    is_populated = {
        feature: has_value(feature) if dtype == "string" else isnotnull(feature)
        for feature, dtype in LABELED_BOOKS.types.items()
        if feature not in ("row_id", "is_bestseller")
    }
    counts = (
        _with_default_weights(labeled)
        .groupBy("is_bestseller")
        .agg(
            F.sum("books").alias("total_count"),
            *(
                _total("copies", condition).alias(feature)
                for feature, condition in is_populated.items()
            ),
        )
    )
    both_classes = labeled.sparkSession.range(2, numPartitions=1).toDF("is_bestseller")
    feature_counts = (
        both_classes.join(counts, "is_bestseller", "left")
        .unpivot(["is_bestseller", "total_count"], None, "feature", "populated_count")
        .fillna(0)
    )
    return feature_counts.select(
        "feature",
        _class_label().alias("class_label"),
        "populated_count",
        "total_count",
        percent(col("populated_count"), col("total_count"), 2).alias(
            "coverage_percent"
        ),
    )


def coverage_pivot(labeled: DataFrame) -> DataFrame:
    """Pivot :func:`coverage_by_class` percentages to a row per feature and a column per class."""
    per_feature = coverage_by_class(labeled).groupBy("feature")
    return per_feature.pivot("class_label", list(CLASS_LABELS.values())).max(
        "coverage_percent"
    )


def numeric_value_counts_by_class(labeled: DataFrame) -> DataFrame:
    """Return value counts of pages, editions and years, with the class as ``group_name``."""
    with_group = _with_default_weights(labeled).withColumn("group_name", _class_label())
    return statistics.tally(
        with_group, COMPARED_NUMERIC_COLUMNS, ["group_name"], "copies"
    )


def distribution_by_class(labeled: DataFrame) -> DataFrame:
    """Compute exact summary statistics of pages, editions and years per class."""
    summary = statistics.describe_value_counts(
        numeric_value_counts_by_class(labeled), ["group_name"]
    )
    return summary.selectExpr(
        "group_name AS class_label", "feature", "value_count", *statistics.STATISTICS
    )


def estimate_quartiles(labeled: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate quartiles of the raw numeric columns per class in a single pass.

    The relative rank error is at most ``1 / accuracy``.
    """
    probabilities = list(statistics.QUARTILES.values())
    sketches = labeled.groupBy("is_bestseller").agg(
        *(
            struct(
                count(feature).alias("value_count"),
                percentile_approx(feature, probabilities, accuracy).alias("quartiles"),
            ).alias(feature)
            for feature in RAW_NUMERIC_COLUMNS
        )
    )
    return sketches.unpivot("is_bestseller", None, "feature", "sketch").select(
        "is_bestseller",
        "feature",
        "sketch.value_count",
        *(
            get("sketch.quartiles", index).alias(name)
            for index, name in enumerate(statistics.QUARTILES)
        ),
    )


def leakage_audit(labeled: DataFrame) -> DataFrame:
    """Count the subject tags that leak the label, and the books affected, per class."""
    subject_tags = labeled.select(
        "is_bestseller", clean_items(decode_list_text("ol_subjects")).alias("tags")
    )
    tag_counts = subject_tags.select(
        "is_bestseller",
        F.size("tags").alias("tags"),
        F.size(
            F.filter("tags", lambda tag: has_label_leakage(tag, LABEL_LEAKAGE_TERMS))
        ).alias("leaks"),
    )
    has_leak = col("leaks") > 0
    return tag_counts.groupBy("is_bestseller").agg(
        count("*").alias("book_count"),
        F.sum("tags").alias("tag_count"),
        F.sum("leaks").alias("leaking_tags"),
        count_if(has_leak).alias("books_with_leak"),
        count_if(has_leak & (col("leaks") == col("tags"))).alias("books_emptied"),
    )
