"""Exact evaluation metrics for binary classifiers.

MLlib's evaluator bins the scores and interpolates the precision-recall curve. This module instead
aggregates rows into counts per distinct score and computes exact ranking metrics from running totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    log,
    row_number,
    stddev_pop,
    struct,
    when,
)

from shelfspark.defaults import THRESHOLD
from shelfspark.functions.numbers import ratio_or_zero
from shelfspark.operators.ranking import running_totals
from shelfspark.schemas import TableSchema

FOLD_METRICS = ("precision", "recall", "f1", "roc_auc", "average_precision")
METRICS = ("accuracy", *FOLD_METRICS)
SELECTION_ORDER = ("average_precision", "roc_auc", "f1")

MODEL_COMPARISON = TableSchema(
    "model_comparison",
    {
        "model": "string",
        "train_rows": "bigint",
        "test_rows": "bigint",
        **dict.fromkeys(METRICS, "double"),
        **{
            f"cv_{metric}_{stat}": "double"
            for stat in ("mean", "std")
            for metric in FOLD_METRICS
        },
        "place": "int",
        "selected": "boolean",
    },
)

# Bucket scores by log odds so that scores clustered near 0 or 1 also spread across buckets.
_BUCKETS_PER_LOGIT = 256
_PROBABILITY_EPSILON = 1e-17


def binary_metrics(
    predictions: DataFrame,
    group_columns: Sequence[str] = ("model",),
    probability_column: str = "bestseller_probability",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute ``row_count``, ``positive_count`` and :data:`METRICS` per group.

    Labels are read from ``actual``. ROC AUC and average precision are null for groups that are
    missing either class.
    """
    score = col(probability_column)
    score_counts = predictions.groupBy(*group_columns, score).agg(
        count_if(col("actual") == 1).alias("pos"),
        count_if(col("actual") == 0).alias("neg"),
    )
    log_prob_neg, log_prob_pos = (
        log(greatest(prob, lit(_PROBABILITY_EPSILON))) for prob in (1 - score, score)
    )
    bucket = floor((log_prob_neg - log_prob_pos) * _BUCKETS_PER_LOGIT)
    cumulative_counts = running_totals(
        score_counts, group_columns, [score.desc()], bucket, ["pos", "neg"]
    )

    pos = col("pos")
    neg = col("neg")
    is_predicted_positive = score >= threshold
    positives, negatives = F.sum(pos), F.sum(neg)
    tp, fp = (
        F.sum(when(is_predicted_positive, count).otherwise(0)) for count in (pos, neg)
    )
    positives_ranked_above = col("pos_before") + pos / 2
    cumulative_tp = col("pos_before") + pos
    precision_at_score = cumulative_tp / (cumulative_tp + col("neg_before") + neg)
    has_both_classes = (positives > 0) & (negatives > 0)
    return cumulative_counts.groupBy(*group_columns).agg(
        (positives + negatives).alias("row_count"),
        positives.alias("positive_count"),
        ratio_or_zero(tp + negatives - fp, positives + negatives).alias("accuracy"),
        *_precision_recall_f1(tp, tp + fp, positives),
        when(
            has_both_classes,
            F.sum(neg * positives_ranked_above) / positives / negatives,
        ).alias("roc_auc"),
        when(has_both_classes, F.sum(pos * precision_at_score) / positives).alias(
            "average_precision"
        ),
    )


def _precision_recall_f1(
    true_positives: Column, predicted_positives: Column, support: Column
) -> list[Column]:
    return [
        ratio_or_zero(true_positives, predicted_positives).alias("precision"),
        ratio_or_zero(true_positives, support).alias("recall"),
        ratio_or_zero(2 * true_positives, predicted_positives + support).alias("f1"),
    ]


def rank_models(
    metrics: DataFrame, order_by: Sequence[str] = SELECTION_ORDER
) -> DataFrame:
    """Add each model's rank as ``place``. Expects one row per model."""
    return metrics.withColumn(
        "place", row_number().over(Window.orderBy(*map(desc, order_by), "model"))
    )


def summarize_folds(fold_metrics: DataFrame) -> DataFrame:
    """Compute each metric's mean and population standard deviation across folds, per model."""
    return fold_metrics.groupBy("model").agg(
        *(avg(metric).alias(f"cv_{metric}_mean") for metric in FOLD_METRICS),
        *(stddev_pop(metric).alias(f"cv_{metric}_std") for metric in FOLD_METRICS),
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return the ``actual`` vs. ``predicted`` confusion matrix with per-class and average metrics."""
    confusion = {
        (actual, predicted): count_if(
            (col("actual") == actual) & (col("predicted") == predicted)
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    }

    def compute_class_metrics(label: int) -> Column:
        support = confusion[label, 0] + confusion[label, 1]
        return struct(
            support.alias("support"),
            confusion[label, 0].alias("predicted_0"),
            confusion[label, 1].alias("predicted_1"),
            *_precision_recall_f1(
                confusion[label, label],
                confusion[0, label] + confusion[1, label],
                support,
            ),
        )

    class_metrics = predictions.agg(
        ratio_or_zero(confusion[0, 0] + confusion[1, 1], F.count("*")).alias(
            "accuracy"
        ),
        compute_class_metrics(0).alias("not_bestseller"),
        compute_class_metrics(1).alias("bestseller"),
    )
    neg_metrics = col("not_bestseller")
    pos_metrics = col("bestseller")

    def average_class_metrics(neg_weight: Column, pos_weight: Column) -> Column:
        return struct(
            *(
                (neg_metrics[count_field] + pos_metrics[count_field]).alias(count_field)
                for count_field in ("support", "predicted_0", "predicted_1")
            ),
            *(
                ratio_or_zero(
                    neg_metrics[metric] * neg_weight + pos_metrics[metric] * pos_weight,
                    neg_weight + pos_weight,
                ).alias(metric)
                for metric in ("precision", "recall", "f1")
            ),
        )

    averages = {
        "macro_avg": average_class_metrics(lit(1), lit(1)),
        "weighted_avg": average_class_metrics(
            neg_metrics["support"], pos_metrics["support"]
        ),
    }
    report = class_metrics.withColumns(averages).unpivot(
        "accuracy", None, "report_row", "figures"
    )
    return report.select("report_row", "figures.*", "accuracy")
