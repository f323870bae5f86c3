"""Queries over the raw weekly payloads and the list archive."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from shelfspark.jobs import blocklist
from shelfspark.jobs import lists as jobs
from shelfspark.plans import archive, history, payloads
from shelfspark.schemas import LIST_ENTRIES, WEEKLY_PAYLOADS
from shelfspark.sources.readers import load, read_table, table_path
from shelfspark.sources.versions import Store
from shelfspark.storage import new_unique_dir


def flatten_list_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid payload into one row per list and book."""
    return payloads.flatten(payloads.parse(load(spark, data_dir, WEEKLY_PAYLOADS)))


def audit_list_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw payload's status, list count and book count, and quarantine invalid ones."""
    output_dir = new_unique_dir(spark, "audit-list-payloads")
    jobs.audit_list_payloads(spark, table_path(data_dir, WEEKLY_PAYLOADS), output_dir)
    audit_df = spark.read.parquet(join(output_dir, "audit"))
    return audit_df.select(
        "fetch_id", "status", "published_date", "list_count", "book_count"
    )


def audit_payload_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each field path and type in the raw payloads against the list jobs' expected schema."""
    output_dir = new_unique_dir(spark, "payload-layout")
    jobs.audit_payload_layout(spark, table_path(data_dir, WEEKLY_PAYLOADS), output_dir)
    return spark.read.parquet(output_dir)


def walk_week_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks linked backward from the latest week, showing where the chain ends."""
    headers_df = payloads.parse(load(spark, data_dir, WEEKLY_PAYLOADS), book_fields=())
    return payloads.week_chain(headers_df).drop("first_fetch", "last_fetch")


def collect_weekly_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries for the 52 most recent linked weeks, using the latest version of each list."""
    output_dir = new_unique_dir(spark, "collect-weekly-lists")
    jobs.collect_weekly_lists(spark, table_path(data_dir, WEEKLY_PAYLOADS), output_dir)
    return spark.read.parquet(join(output_dir, "entries"))


def build_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ISBN listed in the 260 most recent linked weeks, with its latest appearance."""
    output_dir = new_unique_dir(spark, "blocklist")
    blocklist.build_blocklist(spark, table_path(data_dir, WEEKLY_PAYLOADS), output_dir)
    return spark.read.parquet(output_dir)


def merge_lists_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming lists into a copy of the archive and return the action taken for each."""
    output_dir = new_unique_dir(spark, "merged-archive")
    jobs.merge_lists_into_archive(
        spark,
        table_path(data_dir, LIST_ENTRIES),
        table_path(data_dir, WEEKLY_PAYLOADS),
        output_dir,
    )
    return spark.read.parquet(join(output_dir, "actions")).drop("last_kept_id")


def publish_archive_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive entries per week before and after publishing incoming lists to a version store.

    Both versions are read after publishing; ``current`` is resolved through the store's pointer.
    """
    store = Store(spark, new_unique_dir(spark, "archive-store"))
    payloads_path = table_path(data_dir, WEEKLY_PAYLOADS)
    entries_path = table_path(data_dir, LIST_ENTRIES)
    jobs.update_archive(spark, store.location, payloads_path, entries_path)
    version_dfs = (
        read_table(spark, location, LIST_ENTRIES).withColumn(
            "is_current", lit(is_current)
        )
        for location, is_current in ((store.folder(1), False), (store.location, True))
    )
    return (
        DataFrame.union(*version_dfs)
        .groupBy("published_date")
        .agg(
            count_if(~col("is_current")).alias("earlier_entries"),
            count_if("is_current").alias("current_entries"),
        )
    )


def build_unique_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate list entries to one row per book, with the number of lists it appeared on."""
    output_dir = new_unique_dir(spark, "unique-books")
    jobs.build_unique_books(spark, table_path(data_dir, LIST_ENTRIES), output_dir)
    return spark.read.parquet(output_dir)


def list_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, distinct titles and distinct ISBNs in the archive."""
    return archive.distinct_counts(load(spark, data_dir, LIST_ENTRIES))


def approx_list_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of titles, authors and ISBNs per year and overall."""
    return archive.estimate_cardinalities(load(spark, data_dir, LIST_ENTRIES))


def most_frequent_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 books that appear on the lists most often."""
    return archive.most_frequent_books(load(spark, data_dir, LIST_ENTRIES))


def longest_running_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 books with the most reported weeks on list."""
    return archive.longest_running_books(load(spark, data_dir, LIST_ENTRIES))


def clean_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of each ISBN cleaning rule for every entry."""
    return archive.compare_isbn_cleaning_rules(load(spark, data_dir, LIST_ENTRIES))


def list_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous runs per book and list, with debut, peak, observed and reported length."""
    return history.compute_list_runs(load(spark, data_dir, LIST_ENTRIES))
