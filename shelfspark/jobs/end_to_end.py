"""End-to-end pipelines. Each stage writes a table, so a restart skips completed stages."""

import json
from collections.abc import Callable
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from shelfspark import storage
from shelfspark.jobs.inputs import load_library, load_screen
from shelfspark.jobs.reporting import Figures, report, validate_match_counts
from shelfspark.jobs.scoring import score_submissions
from shelfspark.ml.learners import GRADIENT_BOOSTING, Learner
from shelfspark.ml.model import BookModel
from shelfspark.ml.training import Experiment
from shelfspark.plans import (
    archive,
    class_profiles,
    labeling,
    library,
    screening,
    volumes,
)
from shelfspark.schemas import CATALOG_VOLUMES, LIST_ENTRIES, SEARCH_DOCS, SUBMISSIONS
from shelfspark.session import run_concurrently
from shelfspark.sources.readers import load, table_path
from shelfspark.sources.writers import write_parquet


def training_set_from_sources(
    spark: SparkSession, data_dir: str, output_dir: str
) -> Figures:
    """Build a labeled training table directly from the raw lists and both catalogs.

    Writes ``unique_books``, ``volume_records``, ``library_records``, ``negatives`` and
    ``labeled_books``. Use a new ``output_dir`` to rebuild after the sources change.
    """

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        stage_path = join(output_dir, name)
        if storage.is_complete(spark, stage_path):
            return spark.read.parquet(stage_path)
        return write_parquet(build(), stage_path)

    books_df = run_stage(
        "unique_books",
        lambda: archive.unique_books(load(spark, data_dir, LIST_ENTRIES)),
    )

    def look_up_volumes() -> DataFrame:
        return volumes.fetch_volume_records(
            books_df, load(spark, data_dir, CATALOG_VOLUMES)
        )

    def look_up_library() -> DataFrame:
        library_subset = load_library(spark, data_dir).restricted_to(
            library.distinct_isbns(books_df)
        )
        return library.library_records(library_subset)

    def find_negatives() -> DataFrame:
        documents_df = load(spark, data_dir, SEARCH_DOCS)
        screened_df = screening.screen_documents(
            documents_df, load_screen(spark, data_dir)
        )
        accepted_ids_df = screening.accepted(screened_df).select("candidate_id")
        return screening.fetch_candidates(accepted_ids_df, documents_df)

    volumes_df, library_df, negatives_df = run_concurrently(
        spark,
        lambda: run_stage("volume_records", look_up_volumes),
        lambda: run_stage("library_records", look_up_library),
        lambda: run_stage("negatives", find_negatives),
    )
    positives_df = volumes.found(volumes_df)
    labeled_df = run_stage(
        "labeled_books",
        lambda: labeling.training_set(positives_df, library_df, negatives_df),
    )

    book_count, unmatched_count, class_counts = run_concurrently(
        spark,
        books_df.count,
        volumes.not_found(volumes_df).count,
        class_profiles.class_counts(labeled_df).first,
    )
    validate_match_counts(book_count, class_counts.positives, unmatched_count)
    metrics = {
        "unique_books": book_count,
        "not_found": unmatched_count,
        **class_counts.asDict(),
    }
    return report("training set", metrics)


def sources_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    learner: Learner = GRADIENT_BOOSTING,
) -> Figures:
    """Retrain from the raw sources and score all submissions with the new model.

    Writes the tables from :func:`training_set_from_sources`, plus ``model``, ``evaluation.json``,
    ``prediction_log`` and ``quarantine``.
    """
    row_counts = training_set_from_sources(spark, data_dir, output_dir)
    model_dir = join(output_dir, "model")
    evaluation_path = join(output_dir, "evaluation.json")
    if not BookModel.is_saved(spark, model_dir):
        labeled_df = spark.read.parquet(join(output_dir, "labeled_books"))
        experiment = Experiment.of(labeled_df, id_column="book_key")
        model = experiment.training_set().fit(learner)
        storage.write_text(
            spark, evaluation_path, json.dumps(experiment.evaluate(model), indent=2)
        )
        model.save(spark, model_dir)
    log_path = join(output_dir, "prediction_log")
    quarantine_path = join(output_dir, "quarantine")
    score_submissions(
        spark, table_path(data_dir, SUBMISSIONS), model_dir, log_path, quarantine_path
    )
    return row_counts | report(
        "new model", json.loads(storage.read_text(spark, evaluation_path))
    )
