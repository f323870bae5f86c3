"""Linear models of how long a book stays on a list, trained on the analysis table's targets."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    zeroifnull,
)

from shelfspark.defaults import SEED, TEST_FRACTION
from shelfspark.errors import InputError
from shelfspark.ml.training import repartition_deterministically, fit_partitions
from shelfspark.operators.joins import lookup_join
from shelfspark.operators.sampling import stratified_split
from shelfspark.plans.merging import RECORD_IDS
from shelfspark.storage import checkpoint_rows

CATEGORICAL_FEATURES = ("primary_genre", "list_name", "volume_pub_month", "is_series")
COUNT_FEATURES = (
    "page_count",
    "description_word_count",
    "author_total_works",
    "ol_edition_count",
)

# List and genre cardinality grows with the data, so use feature hashing instead of a vocabulary.
_HASH_BUCKETS = 1 << 17

# L2 penalties relative to the summed loss. They shrink rare genres and lists towards the mean.
_LOGISTIC_L2 = 5.0
_LINEAR_L2 = 30.0


def predict_long_run(
    merged: DataFrame,
    weeks: int = 26,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Predict the ``probability`` that each book stays on a list for at least ``weeks`` weeks.

    Books with a null ``weeks_on_list`` are excluded.
    """
    label = (col("weeks_on_list") >= weeks).cast("int")
    labeled_df = _encode_and_split(merged, test_share, seed).withColumn("label", label)
    train_df, train_count = _prepare_training_rows(labeled_df)
    estimator = LogisticRegression(
        regParam=_LOGISTIC_L2 / train_count, standardization=False, tol=1e-4
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return (
        estimator.fit(train_df)
        .transform(labeled_df)
        .select(*RECORD_IDS, "split", label.alias("actual"), probability)
    )


def predict_weeks_on_list(
    merged: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return ``predicted_weeks`` for each book from a regression on the log-transformed target.

    Books with a null ``weeks_on_list`` are excluded.
    """
    labeled_df = _encode_and_split(merged, test_share, seed).withColumn(
        "label", _log_count("weeks_on_list")
    )
    train_df, train_count = _prepare_training_rows(labeled_df)
    estimator = LinearRegression(
        regParam=_LINEAR_L2 / train_count, standardization=False, solver="l-bfgs"
    )
    predicted_weeks = expm1(greatest("prediction", lit(0.0))).alias("predicted_weeks")
    return (
        estimator.fit(train_df)
        .transform(labeled_df)
        .select(*RECORD_IDS, "split", "weeks_on_list", predicted_weeks)
    )


def _encode_and_split(merged: DataFrame, test_share: float, seed: int) -> DataFrame:
    """Return books with a non-null ``weeks_on_list``, adding ``features`` and ``split``.

    Rows that share a ``record_id`` are assigned to the same split.
    """
    labeled_df = merged.filter(isnotnull("weeks_on_list"))
    labeled_df = checkpoint_rows(
        labeled_df.select(
            *RECORD_IDS, "weeks_on_list", *CATEGORICAL_FEATURES, *COUNT_FEATURES
        )
    )
    split_assignments = stratified_split(
        labeled_df.select("record_id").distinct(),
        [],
        "record_id",
        test_share,
        seed=seed,
    )
    split_df = checkpoint_rows(
        lookup_join(labeled_df, split_assignments, "record_id", "inner")
    )

    numeric_columns = {f"log_{column}": _log_count(column) for column in COUNT_FEATURES}
    numeric_columns |= {
        f"lacks_{column}": (zeroifnull(column) <= 0).cast("int")
        for column in COUNT_FEATURES
    }
    # Prefix each value, e.g. "=Fiction". FeatureHasher skips nulls, so map them to empty strings.
    categorical_columns = {
        column: coalesce(concat(lit("="), column), lit(""))
        for column in CATEGORICAL_FEATURES
    }
    hasher = FeatureHasher(
        inputCols=[*numeric_columns, *categorical_columns],
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    return hasher.transform(split_df.withColumns(numeric_columns | categorical_columns))


def _prepare_training_rows(df: DataFrame) -> tuple[DataFrame, int]:
    train_df = df.filter("split = 'train'").select(*RECORD_IDS, "features", "label")
    if not (train_count := train_df.count()):
        raise InputError("no book has weeks_on_list to learn from")
    return (
        checkpoint_rows(
            repartition_deterministically(
                train_df, fit_partitions(train_count), RECORD_IDS
            )
        ),
        train_count,
    )


def _log_count(column: str) -> Column:
    """Return ln(1 + count), treating null and negative counts as 0."""
    return log1p(greatest(column, lit(0)))
