"""Detect label proxies caused by collection bias or by leakage that the leak terms miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count_if,
    explode,
    try_divide,
)

from shelfspark.functions.subjects import LABEL_LEAKAGE_TERMS
from shelfspark.ml.features import (
    LABEL,
    NUMERIC_FEATURES,
    SUBJECT_FEATURE,
    derive_features,
)

_COVERAGE_FLAGS = [name for name in NUMERIC_FEATURES if name.startswith("has_")]


def detect_label_proxies(
    labeled_df: DataFrame, leak_terms: Sequence[str] = LABEL_LEAKAGE_TERMS
) -> DataFrame:
    """Measure the association of every ``kind`` and ``value``, however rare, with the label.

    The kinds are ``publisher``, ``author``, ``subject`` (after filtering by ``leak_terms``) and
    ``coverage``, which concatenates the ``has_`` features into a bit string such as ``110111``.
    ``positives`` and ``negatives`` count the rows with the value. ``odds_ratio`` adds 0.5 to each
    cell of the 2x2 contingency table, so it is always finite. ``chi_square`` is Pearson's
    chi-squared statistic, and is null if a class is missing or every row has the value.
    """
    features = derive_features(labeled_df, [LABEL], leak_terms=leak_terms)
    values_by_kind = {
        "publisher": array("publisher_grouped"),
        "author": array("author_grouped"),
        "subject": array_distinct(SUBJECT_FEATURE),
        "coverage": array(concat_ws("", *_COVERAGE_FLAGS)),
    }
    exploded_df = (
        features.select(
            LABEL, *(values.alias(kind) for kind, values in values_by_kind.items())
        )
        .unpivot(LABEL, None, "kind", "values")
        .withColumn("value", explode("values"))
    )
    class_count_exprs = [count_if(col(LABEL) == label) for label in (1, 0)]
    counts = exploded_df.groupBy("kind", "value").agg(*class_count_exprs)
    return _with_association_stats(
        counts.toDF("kind", "value", "positives", "negatives"),
        labeled_df.agg(*class_count_exprs),
    )


def _with_association_stats(counts: DataFrame, class_sizes: DataFrame) -> DataFrame:
    total_positives, total_negatives = class_sizes.first()
    a, b = col("positives"), col("negatives")
    c, d = total_positives - a, total_negatives - b

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(18,0)")

    # Use decimals: the products can overflow a bigint or be too close to distinguish as doubles.
    determinant = (to_decimal(a) * to_decimal(d) - to_decimal(b) * to_decimal(c)).cast(
        "double"
    )
    marginal_product = (
        (a + b).cast("double") * (c + d) * total_positives * total_negatives
    )
    return counts.withColumns(
        {
            "positive_rate": a / (a + b),
            "odds_ratio": (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)),
            "chi_square": try_divide(
                determinant * determinant * (total_positives + total_negatives),
                marginal_product,
            ),
        }
    )
