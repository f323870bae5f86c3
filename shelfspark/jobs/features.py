"""Jobs for feature engineering and training data quality checks."""

from collections.abc import Sequence
from posixpath import join

from pyspark.sql import SparkSession
from pyspark.sql.functions import count_if, expr

from shelfspark.functions.subjects import LABEL_LEAKAGE_TERMS
from shelfspark.jobs.inputs import read_labeled_books
from shelfspark.jobs.reporting import Figures, report, validate_outcome_counts
from shelfspark.ml import descriptions
from shelfspark.ml.proxies import detect_label_proxies
from shelfspark.operators.dedup import require_unique
from shelfspark.plans.duplicates import duplicate_groups
from shelfspark.schemas import CATALOG_VOLUMES
from shelfspark.sources.readers import read_table
from shelfspark.sources.writers import (
    require_no_path_overlap,
    write_counted,
    write_parquet,
    write_table,
)
from shelfspark.storage import Scratch


def fit_description_terms(
    spark: SparkSession,
    catalog: str,
    output_dir: str,
    min_volumes: int = descriptions.MIN_VOLUMES,
) -> None:
    """Fit TF-IDF on description unigrams and bigrams. Writes ``vocabulary`` and ``features``."""
    volumes_df = read_table(spark, catalog, CATALOG_VOLUMES)
    with Scratch(spark, "description-terms") as scratch:
        term_counts_df = scratch.keep(descriptions.count_terms(volumes_df), "counts")
        vocabulary_df = descriptions.fit_vocabulary(term_counts_df, min_volumes)
        vocabulary_df = write_parquet(vocabulary_df, join(output_dir, "vocabulary"))
        write_table(
            descriptions.compute_tfidf(term_counts_df, vocabulary_df),
            join(output_dir, "features"),
        )


def encode_descriptions(
    spark: SparkSession, catalog: str, vocabulary: str, output: str
) -> None:
    """Compute TF-IDF features for new descriptions from a saved vocabulary, without refitting."""
    require_no_path_overlap(spark, output, catalog, vocabulary)
    term_counts_df = descriptions.count_terms(
        read_table(spark, catalog, CATALOG_VOLUMES)
    )
    vocabulary_df = read_table(spark, vocabulary, descriptions.TERM_VOCABULARY)
    with Scratch(spark, "description-terms") as scratch:
        write_table(
            descriptions.compute_tfidf(
                scratch.keep(term_counts_df, "counts"), vocabulary_df
            ),
            output,
        )


def find_label_proxies(
    spark: SparkSession,
    labeled_books: str,
    output: str,
    leak_terms: Sequence[str] = LABEL_LEAKAGE_TERMS,
) -> None:
    """Test each publisher, author, subject and missingness pattern for association with the label."""
    require_no_path_overlap(spark, output, labeled_books)
    write_table(
        detect_label_proxies(read_labeled_books(spark, labeled_books), leak_terms),
        output,
    )


def deduplicate_labeled_books(
    spark: SparkSession, labeled_books: str, output_dir: str
) -> Figures:
    """Deduplicate the training table to one row per book, allowing for spelling variants.

    Writes ``labeled_books``, a valid input for any training job, and ``groups``, which records the
    outcome for each row. ``disputed`` counts books with conflicting labels, and ``test_leaks``
    counts test rows in the original table that have a duplicate in the training split.
    """
    deduped_path = join(output_dir, "labeled_books")
    groups_path = join(output_dir, "groups")
    for path in (deduped_path, groups_path):
        require_no_path_overlap(spark, path, labeled_books)
    books_df = read_labeled_books(spark, labeled_books)
    require_unique(books_df, "row_id", labeled_books)
    metrics = write_counted(
        duplicate_groups(books_df),
        groups_path,
        copies=expr("count_if(NOT is_kept)"),
        disputed=expr("count_if(is_kept AND labels_disagree)"),
        test_leaks=count_if("is_test_leak"),
    )
    duplicates_df = spark.read.parquet(groups_path).filter("NOT is_kept")
    kept_count = write_counted(
        books_df.join(duplicates_df, "row_id", "left_anti"), deduped_path
    )["rows"]
    validate_outcome_counts(
        "labeled books",
        metrics["rows"],
        {"kept": kept_count, "copies": metrics["copies"]},
    )
    return report("deduplicated books", metrics | {"kept": kept_count})
