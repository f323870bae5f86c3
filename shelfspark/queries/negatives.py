"""Queries that screen the search catalog and sample negative examples from it."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from shelfspark.jobs import negatives as jobs
from shelfspark.jobs.inputs import load_screen, read_blocklist_books
from shelfspark.plans import screening, search_catalog
from shelfspark.schemas import LABELED_BOOKS, LIST_ENTRIES, SCREEN_PHRASES, SEARCH_DOCS
from shelfspark.sources.readers import load, table_path
from shelfspark.storage import checkpoint_rows, new_unique_dir


def blocklist_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISBN, author and title-author keys that exclude bestsellers from the negatives."""
    return screening.build_match_keys(
        read_blocklist_books(spark, table_path(data_dir, LIST_ENTRIES))
    )


def extract_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map eligible search documents to the training schema."""
    return screening.extract_candidates(load(spark, data_dir, SEARCH_DOCS))


def screen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search document's screening result: accepted or the first rejection reason."""
    screened_df = screening.screen_documents(
        load(spark, data_dir, SEARCH_DOCS), load_screen(spark, data_dir)
    )
    return screening.assign_verdicts(checkpoint_rows(screened_df))


def rescreen_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously sampled negatives that match the updated blocklist."""
    return screening.rescreen_negatives(
        load(spark, data_dir, LABELED_BOOKS), load_screen(spark, data_dir)
    )


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample books that were never on a bestseller list, using per-year quotas."""
    output = new_unique_dir(spark, "sample-negatives")
    inputs = (SEARCH_DOCS, LIST_ENTRIES, SCREEN_PHRASES)
    jobs.sample_negatives(
        spark, *(table_path(data_dir, table) for table in inputs), output
    )
    return spark.read.parquet(join(output, "negatives"))


def top_up_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample additional negatives to reach three per bestseller in each publication year."""
    output = new_unique_dir(spark, "top-up-negatives")
    inputs = (LABELED_BOOKS, SEARCH_DOCS, LIST_ENTRIES, SCREEN_PHRASES)
    jobs.top_up_negatives(
        spark, *(table_path(data_dir, table) for table in inputs), output
    )
    return spark.read.parquet(join(output, "drawn"))


def group_isbn_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each catalog ISBN to an edition family and flag families with a bestseller."""
    return search_catalog.group_edition_families(
        load(spark, data_dir, SEARCH_DOCS), load(spark, data_dir, LIST_ENTRIES)
    )


def approx_isbn_prescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag catalog ISBNs that may be bestsellers using a Bloom filter (no false negatives)."""
    return search_catalog.prescreen_isbns(
        load(spark, data_dir, SEARCH_DOCS), load(spark, data_dir, LIST_ENTRIES)
    )


def approx_frequent_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects that account for at least 0.5% of the catalog's tags."""
    return search_catalog.find_frequent_subjects(load(spark, data_dir, SEARCH_DOCS))
