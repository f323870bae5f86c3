"""Queries for feature engineering and model training, comparison and explanation."""

from posixpath import join

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, unwrap_udt

from shelfspark.jobs import features as feature_jobs
from shelfspark.jobs import training as jobs
from shelfspark.ml import learners, longevity, preprocessing, stages
from shelfspark.ml.features import LABEL, NAME_FEATURES, derive_features
from shelfspark.ml.metrics import MODEL_COMPARISON
from shelfspark.ml.model import BookModel
from shelfspark.ml.proxies import detect_label_proxies
from shelfspark.ml.training import Experiment, TrainingSet
from shelfspark.operators.ranking import value_counts
from shelfspark.operators.sampling import stratified_split
from shelfspark.plans.duplicates import duplicate_groups
from shelfspark.plans.history import compute_author_histories
from shelfspark.plans.volumes import extract_volumes
from shelfspark.queries.analysis import build_merged_features
from shelfspark.queries.serving import get_serving_model_dir
from shelfspark.schemas import (
    CATALOG_VOLUMES,
    LABELED_BOOKS,
    LIST_ENTRIES,
    VOLUME_RECORDS,
)
from shelfspark.sources.readers import load, read_table, table_path
from shelfspark.sources.versions import Store
from shelfspark.storage import new_unique_dir, stored


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_features(load(spark, data_dir, LABELED_BOOKS), ["row_id"])


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 22 model features per labeled book, excluding tags that leak the label."""
    features = _load_features(spark, data_dir)
    return preprocessing.group_rare_names(
        features, preprocessing.fit_name_categories(features)
    )


def cap_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per publisher and per author, grouping values outside the top 50 as Other."""
    names_df = (
        model_features(spark, data_dir)
        .select(*NAME_FEATURES)
        .toDF("publisher", "author")
    )
    return value_counts(names_df, names_df.columns).withColumnRenamed(
        "value", "category"
    )


def subject_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 75 most frequent subjects and their feature names."""
    return preprocessing.subject_vocabulary(_load_features(spark, data_dir))


def fit_numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation value, mean and standard deviation of each numeric feature."""
    return preprocessing.compute_scaling_stats(_load_features(spark, data_dir))


def training_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on all labeled books and return their design matrix."""
    features = stored(_load_features(spark, data_dir), "features")
    return preprocessing.Preprocessor.fit(features).design_matrix(features)


def stratified_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labeled books into a stratified 20% test set and five cross-validation folds."""
    return stratified_split(
        load(spark, data_dir, LABELED_BOOKS).select("row_id", LABEL), [LABEL], "row_id"
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, learner: learners.Learner
) -> DataFrame:
    experiment = Experiment.of(load(spark, data_dir, LABELED_BOOKS))
    return experiment.predictions(experiment.training_set().fit(learner)).drop("fold")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-balanced logistic regression baseline and score all labeled books."""
    return _train_and_predict(spark, data_dir, learners.LOGISTIC)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-weighted random forest and score all labeled books."""
    return _train_and_predict(spark, data_dir, learners.RANDOM_FOREST)


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a gradient-boosted tree (GBT) model, save it for serving and score labeled books."""
    experiment = Experiment.of(load(spark, data_dir, LABELED_BOOKS))
    model = experiment.training_set().fit(learners.GRADIENT_BOOSTING)
    model.save(spark, get_serving_model_dir(spark, data_dir))
    return experiment.predictions(model).drop("fold")


def train_weighted_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-weighted GBT with row and feature subsampling and score all labeled books."""
    return _train_and_predict(spark, data_dir, learners.WEIGHTED_BOOSTING)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the logistic regression baseline fitted on all labeled books."""
    model = TrainingSet.of_books(load(spark, data_dir, LABELED_BOOKS)).fit(
        learners.LOGISTIC
    )
    return model.explain(spark).select("feature", "coefficient", "absolute_value")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of a GBT model fitted on all labeled books."""
    training_set = TrainingSet.of_books(load(spark, data_dir, LABELED_BOOKS))
    model = training_set.fit(learners.GRADIENT_BOOSTING)
    return model.explain(spark).drop("absolute_value")


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the four classifiers and return per-fold metrics."""
    output_dir = new_unique_dir(spark, "cross-validation")
    jobs.cross_validate_models(spark, table_path(data_dir, LABELED_BOOKS), output_dir)
    return spark.read.parquet(join(output_dir, "fold_metrics"))


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four classifiers by test and cross-validation metrics and save the best."""
    output_dir = new_unique_dir(spark, "model-selection")
    jobs.train_and_select_model(
        spark,
        table_path(data_dir, LABELED_BOOKS),
        join(output_dir, "model"),
        output_dir,
    )
    return read_table(spark, join(output_dir, "model_comparison.csv"), MODEL_COMPARISON)


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labeled book before and after a model save/load round trip."""
    labeled_df = load(spark, data_dir, LABELED_BOOKS)
    model_dir = new_unique_dir(spark, "model")
    trained_model = (
        Experiment.of(labeled_df).training_set().fit(learners.GRADIENT_BOOSTING)
    )
    trained_model.save(spark, model_dir)
    loaded_model = BookModel.load(spark, model_dir)
    scored_df = trained_model.with_probability(labeled_df).withColumnRenamed(
        "bestseller_probability", "probability_before"
    )
    metadata = loaded_model.metadata()
    return loaded_model.with_probability(scored_df).select(
        "row_id",
        "probability_before",
        col("bestseller_probability").alias("probability_after"),
        *(
            lit(metadata[key]).alias(key)
            for key in ("model_name", "positive_class", "threshold", "feature_columns")
        ),
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled book's GBT probability before and after calibration on a holdout set."""
    output_dir = new_unique_dir(spark, "calibration")
    model_dir = join(output_dir, "model")
    probabilities_path = join(output_dir, "probabilities")
    jobs.calibrate_model(
        spark, table_path(data_dir, LABELED_BOOKS), model_dir, probabilities_path
    )
    return spark.read.parquet(probabilities_path)


def author_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the author's bestseller list history for each labeled book.

    Only entries for other titles from before the book's publication year are counted.
    """
    labeled_df = load(spark, data_dir, LABELED_BOOKS)
    return compute_author_histories(labeled_df, load(spark, data_dir, LIST_ENTRIES))


def predict_long_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bestseller's probability of staying on a list for at least 26 weeks."""
    return longevity.predict_long_run(build_merged_features(spark, data_dir))


def predict_weeks_on_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of weeks each bestseller stays on a list."""
    return longevity.predict_weeks_on_list(build_merged_features(spark, data_dir))


def reuse_preprocessing_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pipeline on the volume records, save and reload it, and encode the catalog volumes."""
    num_cols = ["page_count", "average_rating", "ratings_count"]
    cat_cols = ["one_hot", "multi_hot"]
    pipeline = Pipeline(
        stages=[
            stages.MedianFiller(inputCols=num_cols),
            stages.Standardizer(inputCols=num_cols),
            stages.RareCategoryGrouper(
                inputCols=["volume_publisher"],
                outputCols=["publisher_grouped"],
                keep=40,
            ),
            stages.TopItemsEncoder(
                inputCol="categories", outputCol="multi_hot", keep=50
            ),
            stages.CategoryEncoder(
                inputCols=["publisher_grouped", "volume_language"], outputCol="one_hot"
            ),
            stages.InputAssembler(inputCols=[*num_cols, *cat_cols], outputCol="inputs"),
        ]
    )
    pipeline_dir = new_unique_dir(spark, "preprocessing-chain")
    pipeline.fit(load(spark, data_dir, VOLUME_RECORDS)).save(pipeline_dir)
    pipeline_model = PipelineModel.load(pipeline_dir)

    encoded_df = pipeline_model.transform(
        extract_volumes(load(spark, data_dir, CATALOG_VOLUMES))
    )
    vector = unwrap_udt("inputs")
    indicators = concat(*(f"{name}.name" for name in cat_cols))
    indicator_start = size(vector["indices"]) - size(indicators) + 1
    return encoded_df.select(
        "volume_id",
        *num_cols,
        "publisher_grouped",
        indicators.alias("indicators"),
        F.slice(vector["indices"], indicator_start, size(indicators)).alias(
            "positions"
        ),
        vector["size"].alias("input_count"),
    )


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model and score each labeled book with the old, new and served versions.

    The old version is trained on books published before 2025, the new one on all years.
    """
    store = Store(spark, new_unique_dir(spark, "model-store"))
    for cutoff_year in (2025, None):
        jobs.retrain_and_promote(
            spark,
            table_path(data_dir, LABELED_BOOKS),
            store.location,
            published_before=cutoff_year,
        )
    books_df = stratified_split(load(spark, data_dir, LABELED_BOOKS), [LABEL], "row_id")
    model_dirs = {
        "old": store.folder(1),
        "new": store.folder(2),
        "served": store.location,
    }
    for name, model_dir in model_dirs.items():
        scored_df = BookModel.load(spark, model_dir).with_probability(books_df)
        books_df = scored_df.withColumnRenamed(
            "bestseller_probability", f"{name}_probability"
        )
    return books_df.select(
        "row_id",
        "split",
        col(LABEL).alias("actual"),
        "old_probability",
        "new_probability",
        lit(store.current()).alias("served_version"),
        "served_probability",
    )


def tune_against_overfitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search nine combinations of GBT depth and tree count, scoring every book with each.

    Each row includes the loss for the book's split and whether the combination was selected.
    """
    output = new_unique_dir(spark, "boosting-sizes")
    jobs.tune_boosting(
        spark, table_path(data_dir, LABELED_BOOKS), join(output, "model"), output
    )
    scored_df = spark.read.parquet(join(output, "probabilities"))
    losses_df = spark.read.parquet(join(output, "losses"))
    return scored_df.join(losses_df, ["max_depth", "trees"]).selectExpr(
        *scored_df.columns,
        "CASE role WHEN 'fit' THEN fit_loss WHEN 'test' THEN test_loss ELSE validate_loss END"
        " AS role_loss",
        "selected",
    )


def description_term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the unigrams and bigrams in each catalog description."""
    output_dir = new_unique_dir(spark, "description-terms")
    feature_jobs.fit_description_terms(
        spark, table_path(data_dir, CATALOG_VOLUMES), output_dir
    )
    return spark.read.parquet(join(output_dir, "features"))


def find_label_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label association for each publisher, author, subject and missing-value pattern."""
    return detect_label_proxies(load(spark, data_dir, LABELED_BOOKS))


def group_duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled row's duplicate group, its canonical row and the duplicates' impact."""
    return duplicate_groups(load(spark, data_dir, LABELED_BOOKS))
