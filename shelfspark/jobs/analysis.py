"""Jobs that clean, merge, label and profile the enriched books."""

from collections.abc import Sequence
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if

from shelfspark.defaults import AS_OF_YEAR
from shelfspark.errors import InputError
from shelfspark.jobs.inputs import read_negatives
from shelfspark.jobs.reporting import Figures, report
from shelfspark.operators.dedup import require_unique
from shelfspark.operators.statistics import missing_values
from shelfspark.plans import class_profiles, cleaning, labeling, merging, profiles
from shelfspark.plans.merged_table import MergedTable
from shelfspark.schemas import LIBRARY_RECORDS, VOLUME_RECORDS
from shelfspark.session import run_concurrently
from shelfspark.sources.buckets import store_join_sides, bucketed_left_join
from shelfspark.sources.readers import read_table
from shelfspark.sources.versions import Store, resolve_current_location
from shelfspark.sources.writers import (
    require_no_path_overlap,
    write_counted,
    write_table,
)
from shelfspark.storage import Scratch


def clean_combined_sources(
    spark: SparkSession, volume_records: str, library_records: str, output: str
) -> Figures:
    """Join both enrichments without fan-out, score completeness, flag and impute missing values."""
    require_no_path_overlap(spark, output, volume_records, library_records)
    volumes_df = read_table(spark, volume_records, VOLUME_RECORDS)
    library_df = _deduplicate_by_isbn(
        read_table(spark, library_records, LIBRARY_RECORDS)
    )
    return _write_cleaned(cleaning.join_library_records(volumes_df, library_df), output)


def _deduplicate_by_isbn(library_records: DataFrame) -> DataFrame:
    deduplicated_df = cleaning.deduplicate_library_records(library_records)
    require_unique(deduplicated_df, "primary_isbn13", "the deduplicated library table")
    return deduplicated_df


def _write_cleaned(joined_df: DataFrame, output: str) -> Figures:
    spark = joined_df.sparkSession
    with Scratch(spark, "clean-combined-sources") as scratch:
        scored_df = scratch.keep(cleaning.score_completeness(joined_df), "assessed")
        cleaned_df = cleaning.impute_missing_values(scored_df)
        score_counts, missing_before, missing_after, _ = run_concurrently(
            spark,
            cleaning.completeness_counts(scored_df).collect,
            lambda: _count_missing_values(scored_df),
            lambda: _count_missing_values(cleaned_df),
            lambda: write_table(cleaned_df, output),
        )
    metrics = {
        "matched_rows": sum(row.matched_rows for row in score_counts),
        "unmatched_rows": sum(row.row_count - row.matched_rows for row in score_counts),
        "rows_per_completeness_score": {
            row.data_completeness_score: row.row_count for row in sorted(score_counts)
        },
        "missing_before": missing_before,
        "missing_after": missing_after,
    }
    return report("cleaning", metrics)


def _count_missing_values(df: DataFrame) -> dict[str, int]:
    return dict(missing_values(df).select("column_name", "missing_count").collect())


def build_merged_features(
    spark: SparkSession,
    volume_records: str,
    library_records: str,
    output: str,
    as_of_year: int = AS_OF_YEAR,
) -> Figures:
    """Write the analysis table: both enrichments joined, with all derived columns."""
    require_no_path_overlap(spark, output, volume_records, library_records)
    return _write_merged(
        _read_merged(spark, volume_records, library_records, as_of_year), output
    )


def _write_merged(merged_df: DataFrame, output: str) -> Figures:
    matched = col("has_library_match")
    coverage = {
        "matched_rows": count_if(matched),
        "matched_share": avg(matched.cast("int")),
    }
    return report("merged table", write_counted(merged_df, output, **coverage))


def store_by_isbn(
    spark: SparkSession,
    volume_records: str,
    library_records: str,
    store: str,
    buckets: int | None = None,
    uses: Sequence[str] = ("merge", "clean"),
) -> None:
    """Bucket both enrichments by ISBN once, for ``merge-stored`` and ``clean-stored`` to reuse.

    Each job in ``uses`` repairs ISBNs differently, so each gets its own pair of tables. All tables
    are published together as the store's next version. Each downstream task reads one bucket, and
    ``buckets`` defaults to the number of shuffle partitions.
    """
    if not uses or set(uses) - {"merge", "clean"}:
        raise InputError("uses must be merge, clean or both")
    volumes_df = read_table(spark, volume_records, VOLUME_RECORDS)
    library_df = read_table(spark, library_records, LIBRARY_RECORDS)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_sides = partial(store_join_sides, ids=merging.RECORD_IDS, buckets=buckets)

    def write_version(folder: str) -> None:
        if "merge" in uses:
            sides = merging.prepare_merge_sides(volumes_df, library_df)
            write_sides(*sides, merging.MERGE_KEY, folder=join(folder, "merge"))
        if "clean" in uses:
            sides = cleaning.repair_volume_isbns(volumes_df), _deduplicate_by_isbn(
                library_df
            )
            write_sides(*sides, "primary_isbn13", folder=join(folder, "clean"))

    Store(spark, store).require_only_versions()
    Store(spark, store).add(write_version)


def read_merged_from_store(
    spark: SparkSession, store: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Build the analysis table from :func:`store_by_isbn` output with no shuffle or broadcast."""
    folder = join(resolve_current_location(spark, store), "merge")
    return merging.finish_merge(
        bucketed_left_join(spark, folder, merging.MERGE_KEY), as_of_year
    )


def merge_stored(
    spark: SparkSession, store: str, output: str, as_of_year: int = AS_OF_YEAR
) -> Figures:
    """Write the analysis table from records bucketed by ISBN."""
    require_no_path_overlap(spark, output, store)
    return _write_merged(read_merged_from_store(spark, store, as_of_year), output)


def clean_stored(spark: SparkSession, store: str, output: str) -> Figures:
    """Write the cleaned table from records bucketed by ISBN."""
    require_no_path_overlap(spark, output, store)
    folder = join(resolve_current_location(spark, store), "clean")
    joined_df = cleaning.move_ids_first(
        bucketed_left_join(spark, folder, "primary_isbn13")
    )
    return _write_cleaned(joined_df, output)


def build_labeled_books(
    spark: SparkSession,
    volume_records: str,
    library_records: str,
    negatives: str,
    output: str,
) -> None:
    """Write the training table: listed books and sampled negatives, aligned on shared columns."""
    require_no_path_overlap(spark, output, volume_records, library_records, negatives)
    merged_df = _read_merged(spark, volume_records, library_records, AS_OF_YEAR)
    write_table(
        labeling.labeled_books(merged_df, read_negatives(spark, negatives)), output
    )


def _read_merged(
    spark: SparkSession, volume_records: str, library_records: str, as_of_year: int
) -> DataFrame:
    volumes_df = read_table(spark, volume_records, VOLUME_RECORDS)
    library_df = read_table(spark, library_records, LIBRARY_RECORDS)
    return merging.merged_features(volumes_df, library_df, as_of_year)


def write_profile_report(
    spark: SparkSession,
    volume_records: str,
    library_records: str,
    negatives: str,
    report_dir: str,
    chart_tables: bool = False,
    as_of_year: int = AS_OF_YEAR,
) -> Figures:
    """Profile the merged and the labeled data, and write each summary as a CSV table.

    With ``chart_tables``, also write the source tables for the standard charts. Features are
    derived once, and each summary then reads only the columns it needs. The sources are never
    joined at row level.
    """
    features = MergedTable.of_records(
        read_table(spark, volume_records, VOLUME_RECORDS),
        read_table(spark, library_records, LIBRARY_RECORDS),
    )

    with Scratch(spark, "profile-report") as scratch:
        volumes_df, library_df = run_concurrently(
            spark,
            partial(scratch.keep, features.volumes, "books"),
            partial(scratch.keep, features.library, "facts"),
        )
        merged = MergedTable(volumes_df, library_df, as_of_year)
        labeled_df = labeling.weighted_labeled_books(
            merged, read_negatives(spark, negatives)
        )
        labeled_df = scratch.keep(labeled_df, "labeled")
        summaries = {
            "dataset_overview": partial(profiles.dataset_overview, merged),
            "missingness_report": partial(profiles.missingness_report, merged),
            "numeric_summary": partial(profiles.numeric_summary, merged),
            "categorical_summary": partial(profiles.categorical_summary, merged),
            "target_correlations": partial(profiles.target_correlations, merged),
            "class_balance": partial(class_profiles.class_balance, labeled_df),
            "coverage_by_class": partial(class_profiles.coverage_by_class, labeled_df),
            "distribution_by_class": partial(
                class_profiles.distribution_by_class, labeled_df
            ),
        }
        if chart_tables:
            weighted_df = merged.volume_side
            summaries |= {
                "correlation_matrix": partial(profiles.correlation_matrix, merged),
                "weeks_histogram": partial(profiles.weeks_histogram, weighted_df),
                "top_lists_and_genres": partial(
                    profiles.top_lists_and_genres, weighted_df
                ),
                "month_genre_crosstab": partial(
                    profiles.month_genre_crosstab, weighted_df
                ),
                "long_run_rate_by_genre": partial(
                    profiles.long_run_rate_by_genre, weighted_df
                ),
                "paired_observations": partial(profiles.paired_observations, merged),
                "box_statistics": partial(profiles.box_plots, merged, labeled_df),
                "coverage_pivot": partial(class_profiles.coverage_pivot, labeled_df),
            }

        def write_summary(name: str) -> None:
            write_table(summaries[name](), join(report_dir, f"{name}.csv"))

        volume_rows, library_rows, merged_metrics, class_metrics, *_ = run_concurrently(
            spark,
            volumes_df.count,
            library_df.count,
            lambda: profiles.compute_key_metrics(merged.volume_side).first().asDict(),
            lambda: class_profiles.class_counts(labeled_df).first().asDict(),
            *(partial(write_summary, name) for name in summaries),
        )
    row_counts = {"volume_rows": volume_rows, "library_rows": library_rows}
    return report("profile", row_counts | merged_metrics | class_metrics)
