"""Jobs that sample never-listed books as negative examples."""

from posixpath import join

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from shelfspark.defaults import SEED
from shelfspark.jobs.inputs import read_labeled_books, read_screen
from shelfspark.jobs.reporting import Figures, report
from shelfspark.plans import negatives, screening
from shelfspark.schemas import LABELED_BOOKS, SEARCH_DOCS, TableSchema
from shelfspark.session import run_concurrently
from shelfspark.sources.readers import (
    conform_to_schema,
    get_max_id,
    assign_row_ids,
    read_or_empty,
    read_table,
)
from shelfspark.sources.writers import (
    append_table,
    require_no_path_overlap,
    write_parquet,
    write_table,
)
from shelfspark.storage import Scratch

_SAMPLED_NEGATIVES_LAYOUT = TableSchema(
    "negatives", {"draw_no": "int", "primary_isbn13": "string", "publish_year": "int"}
)


def sample_negatives(
    spark: SparkSession,
    search_docs: str,
    blocklist: str,
    phrases: str,
    output_dir: str,
    quotas: dict[int, int] | None = None,
    seed: int = SEED,
) -> Figures:
    """Randomly sample never-listed books up to the quota for each publication year.

    Appends to ``negatives``, so a rerun keeps existing samples and fills only the remaining quotas.
    Ineligible candidates are written to ``skipped`` with their screening verdict.
    """
    table_path = join(output_dir, "negatives")
    documents_df = read_table(spark, search_docs, SEARCH_DOCS)
    screening_rules = read_screen(spark, blocklist, phrases)
    existing_df = read_or_empty(spark, table_path, _SAMPLED_NEGATIVES_LAYOUT)
    quotas = negatives.YEARLY_QUOTAS if quotas is None else quotas
    remaining_quotas_df = negatives.compute_remaining_quotas(spark, quotas, existing_df)

    with Scratch(spark, "sample-negatives") as scratch:
        screened_df = scratch.keep(
            screening.screen_documents(documents_df, screening_rules), "screened"
        )
        skipped_df = screening.assign_verdicts(screened_df).filter(
            col("verdict") != screening.ACCEPTED
        )
        candidates_df = negatives.exclude_existing_negatives(
            screening.accepted(screened_df), existing_df
        )
        sampled_df = negatives.draw(
            candidates_df, documents_df, remaining_quotas_df, seed
        )
        run_concurrently(
            spark,
            lambda: write_table(skipped_df, join(output_dir, "skipped")),
            lambda: append_table(sampled_df, table_path),
        )
    yearly_counts_df = (
        read_or_empty(spark, table_path, _SAMPLED_NEGATIVES_LAYOUT)
        .groupBy("publish_year")
        .count()
    )
    return report(
        "negatives", {"rows_per_year": dict(sorted(yearly_counts_df.collect()))}
    )


def top_up_negatives(
    spark: SparkSession,
    labeled_books: str,
    search_docs: str,
    blocklist: str,
    phrases: str,
    output_dir: str,
    ratio: int = negatives.NEGATIVES_PER_POSITIVE,
    seed: int = SEED,
) -> Figures:
    """Sample more negatives until each publication year has ``ratio`` negatives per positive.

    Writes the new rows to ``drawn``, and the union of existing and new negatives to ``negatives``.
    """
    require_no_path_overlap(spark, join(output_dir, "negatives"), labeled_books)
    labeled_df = read_labeled_books(spark, labeled_books)
    documents_df = read_table(spark, search_docs, SEARCH_DOCS)
    screened_df = screening.screen_documents(
        documents_df, read_screen(spark, blocklist, phrases)
    )
    quotas_df = negatives.compute_negative_shortfalls(labeled_df, ratio)
    existing_df = negatives.get_negative_isbns(labeled_df)

    with Scratch(spark, "top-up-negatives") as scratch:
        candidates_df = scratch.keep(
            negatives.exclude_existing_negatives(
                screening.accepted(screened_df), existing_df
            ),
            "pool",
        )
        sampled_df = negatives.draw(candidates_df, documents_df, quotas_df, seed)
        sampled_df = write_parquet(sampled_df, join(output_dir, "drawn"))
    new_rows_df = assign_row_ids(sampled_df, "row_id", get_max_id(labeled_df, "row_id"))
    new_rows_df = new_rows_df.withColumnRenamed("primary_isbn13", "isbn13_clean")
    combined_df = labeled_df.filter("is_bestseller = 0").unionByName(
        conform_to_schema(new_rows_df, LABELED_BOOKS)
    )
    write_table(combined_df, join(output_dir, "negatives"))
    return report("topped-up negatives", {"drawn": sampled_df.count()})
