"""Measure feature drift between the training data and the books submitted for scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, trunc

from shelfspark.functions.dates import utc_day
from shelfspark.functions.literals import constant
from shelfspark.ml.features import (
    CODE_FEATURES,
    NAME_FEATURES,
    NUMERIC_FEATURES,
    derive_features,
)
from shelfspark.ml.preprocessing import group_rare_names, fit_name_categories
from shelfspark.operators.statistics import distribution_distances
from shelfspark.storage import checkpoint_rows


def monthly_drift(labeled_df: DataFrame, submitted_df: DataFrame) -> DataFrame:
    """Compare training and scoring data per feature and UTC month of ``submitted_at``.

    Returns row and missing-value counts for both datasets, and the distance between their
    distributions. Each is first aggregated to value counts, so the training table is read once
    regardless of the number of months. Subjects are arrays and are not compared.
    """
    month = trunc(utc_day("submitted_at"), "month")
    training_df = derive_features(labeled_df, [])
    scoring_df = derive_features(
        submitted_df.withColumn("submitted_month", month), ["submitted_month"]
    )
    name_categories = fit_name_categories(training_df)
    training_counts_df = _count_feature_values(
        group_rare_names(training_df, name_categories)
    )
    scoring_counts_df = checkpoint_rows(
        _count_feature_values(
            group_rare_names(scoring_df, name_categories), "submitted_month"
        )
    )

    months = [
        str(month)
        for (month,) in scoring_counts_df.select("submitted_month").distinct().collect()
    ]
    exploded_months = explode(constant(months, "array<date>"))
    combined_df = training_counts_df.withColumn(
        "submitted_month", exploded_months
    ).selectExpr("*", "true AS is_training")
    combined_df = combined_df.unionByName(
        scoring_counts_df.selectExpr("*", "false AS is_training")
    )
    counts_df = combined_df.groupBy(
        "submitted_month", "feature", "value", "category"
    ).agg(
        expr("sum(if(is_training, count, 0)) AS a"),
        expr("sum(if(is_training, 0, count)) AS b"),
    )
    return distribution_distances(
        checkpoint_rows(counts_df), ["submitted_month", "feature"]
    ).toDF(
        "submitted_month",
        "feature",
        "training_rows",
        "scoring_rows",
        "training_missing",
        "scoring_missing",
        "distance",
    )


def _count_feature_values(features_df: DataFrame, *group_cols: str) -> DataFrame:
    stack_args = [
        *(f"'{name}', double({name}), string(NULL)" for name in NUMERIC_FEATURES),
        *(
            f"'{name}', double(NULL), {name}"
            for name in (*NAME_FEATURES, *CODE_FEATURES)
        ),
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, value, category)"
    unpivoted_df = features_df.selectExpr(*group_cols, stack_expr)
    return unpivoted_df.groupBy(unpivoted_df.columns).count()
