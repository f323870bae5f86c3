"""Queries that clean, merge, label and profile the enriched books."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions import lists
from shelfspark.functions.literals import create_literal_df
from shelfspark.jobs import analysis as jobs
from shelfspark.plans import class_profiles, cleaning, merging, profiles
from shelfspark.plans.merged_table import MergedTable
from shelfspark.schemas import LABELED_BOOKS, LIBRARY_RECORDS, VOLUME_RECORDS
from shelfspark.sources.readers import load, table_path
from shelfspark.storage import new_unique_dir

_KEY_METRICS_SCHEMA = (
    "volume_rows bigint, library_rows bigint, merged_rows bigint, matched_rows bigint,"
    " match_rate double, median_weeks double, share_26_weeks double, share_52_weeks double,"
    " positives bigint, negatives bigint, negative_ratio double"
)


def _record_table_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, VOLUME_RECORDS), table_path(data_dir, LIBRARY_RECORDS)


def _load_combined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    library_df = cleaning.deduplicate_library_records(
        load(spark, data_dir, LIBRARY_RECORDS)
    )
    return cleaning.join_library_records(
        load(spark, data_dir, VOLUME_RECORDS), library_df
    )


def _merged(spark: SparkSession, data_dir: str) -> MergedTable:
    return MergedTable.of_records(
        load(spark, data_dir, VOLUME_RECORDS), load(spark, data_dir, LIBRARY_RECORDS)
    )


def clean_combined_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join volume and library records one-to-one, then flag and impute missing values."""
    output_dir = new_unique_dir(spark, "cleaned")
    jobs.clean_combined_sources(spark, *_record_table_paths(data_dir), output_dir)
    return spark.read.parquet(output_dir)


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit page counts, ratings and library coverage in the combined table before imputation."""
    return cleaning.quality_audit(_load_combined_records(spark, data_dir))


def completeness_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books and library matches per completeness score."""
    return cleaning.completeness_counts(
        cleaning.score_completeness(_load_combined_records(spark, data_dir))
    )


def decode_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training table's subjects into arrays, both raw and cleaned for modeling."""
    subjects_df = load(spark, data_dir, LABELED_BOOKS).select(
        "row_id", lists.decode_list_text("ol_subjects").alias("items")
    )
    return subjects_df.withColumn("clean_items", lists.clean_items("items"))


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive genre, date and description features and presence flags for each enriched book."""
    features_df = merging.with_volume_features(load(spark, data_dir, VOLUME_RECORDS))
    return features_df.select("record_id", *merging.VOLUME_FEATURES)


def longevity_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive target flags for long-running and top-ranked books."""
    targets_df = merging.with_longevity_targets(load(spark, data_dir, VOLUME_RECORDS))
    return targets_df.select("record_id", *merging.LONGEVITY_TARGETS)


def library_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive subject, language, archive, year and flag features for each saved library record."""
    features_df = merging.with_library_features(load(spark, data_dir, LIBRARY_RECORDS))
    return features_df.select("library_record_id", *merging.LIBRARY_FEATURES)


def build_merged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table: both enrichments joined on cleaned ISBN, with derived columns."""
    return merging.merged_features(
        load(spark, data_dir, VOLUME_RECORDS), load(spark, data_dir, LIBRARY_RECORDS)
    )


def merge_bucketed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table from records bucketed by ISBN to avoid a shuffle in the join."""
    store_dir = new_unique_dir(spark, "by-isbn")
    jobs.store_by_isbn(spark, *_record_table_paths(data_dir), store_dir, uses=["merge"])
    return jobs.read_merged_from_store(spark, store_dir)


def build_labeled_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union listed books and sampled negatives into one training table."""
    output_dir = new_unique_dir(spark, "labeled-books")
    jobs.build_labeled_books(
        spark,
        *_record_table_paths(data_dir),
        table_path(data_dir, LABELED_BOOKS),
        output_dir
    )
    return spark.read.parquet(output_dir)


def write_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all summary tables and return the report's key metrics."""
    output_dir = new_unique_dir(spark, "profile-report")
    metrics = jobs.write_profile_report(
        spark,
        *_record_table_paths(data_dir),
        table_path(data_dir, LABELED_BOOKS),
        output_dir
    )
    return create_literal_df(spark, [metrics], _KEY_METRICS_SCHEMA)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, column count and ISBN uniqueness for the enrichment and merged tables."""
    return profiles.dataset_overview(_merged(spark, data_dir))


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the merged table's columns by null rate."""
    return profiles.missingness_report(_merged(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the merged table's numeric columns."""
    return profiles.numeric_summary(_merged(spark, data_dir))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most common values of each categorical column in the merged table."""
    return profiles.categorical_summary(_merged(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate feature's correlation with weeks on list."""
    return profiles.target_correlations(_merged(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the main numeric features."""
    return profiles.correlation_matrix(_merged(spark, data_dir))


def weeks_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of weeks on list."""
    return profiles.weeks_histogram(_merged(spark, data_dir).volume_side)


def month_genre_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per publication month for the six most common genres."""
    return profiles.month_genre_crosstab(_merged(spark, data_dir).volume_side)


def long_run_rate_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres with the highest share of books listed for at least 52 weeks."""
    return profiles.long_run_rate_by_genre(_merged(spark, data_dir).volume_side)


def top_lists_and_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lists and genres with the most enriched books."""
    return profiles.top_lists_and_genres(_merged(spark, data_dir).volume_side)


def paired_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for page counts, author work counts and edition counts."""
    return profiles.paired_observations(_merged(spark, data_dir))


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for weeks by series flag and shared numeric features by class."""
    return profiles.box_plots(
        _merged(spark, data_dir), load(spark, data_dir, LABELED_BOOKS)
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and class weights for the training table."""
    return class_profiles.class_balance(load(spark, data_dir, LABELED_BOOKS))


def coverage_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of populated values for each shared feature by class."""
    return class_profiles.coverage_by_class(load(spark, data_dir, LABELED_BOOKS))


def coverage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot coverage percentages to one row per feature and one column per class."""
    return class_profiles.coverage_pivot(load(spark, data_dir, LABELED_BOOKS))


def distribution_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for page count, edition count and publication year by class."""
    return class_profiles.distribution_by_class(load(spark, data_dir, LABELED_BOOKS))


def approx_class_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the training table's numeric features by class."""
    return class_profiles.estimate_quartiles(load(spark, data_dir, LABELED_BOOKS))


def leakage_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subject tags that cause target leakage in each class."""
    return class_profiles.leakage_audit(load(spark, data_dir, LABELED_BOOKS))
