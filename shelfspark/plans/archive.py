"""The flat archive of list entries: unique books, rankings, the blocklist and list upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    struct,
    when,
    year,
)

from shelfspark.functions import isbn
from shelfspark.operators.dedup import deduplicate_by_key, lowest
from shelfspark.operators.joins import lookup_join
from shelfspark.operators.ranking import top_k
from shelfspark.operators.sampling import number_in_random_order
from shelfspark.operators.sketches import estimate_distinct_counts
from shelfspark.plans.payloads import LIST_KEY, POSITION
from shelfspark.schemas import BLOCKLIST, LIST_ENTRIES


def longest_run_precedence() -> list[Column | str]:
    """The precedence of a book's entries: most weeks on list, then the earliest line."""
    return ["weeks_on_list", lowest("entry_id")]


def with_book_id(entries: DataFrame) -> DataFrame:
    """Clean the ISBN-13 and add ``book_id``: that ISBN, else title and author."""
    title, author = (coalesce(part, lit("nan")) for part in ("title", "author"))
    book_id = coalesce("primary_isbn13", concat_ws(" - ", title, author))
    cleaned = entries.withColumn("primary_isbn13", isbn.usable_isbn("primary_isbn13"))
    return cleaned.select(book_id.alias("book_id"), "*")


def deduplicate_books(identified: DataFrame) -> DataFrame:
    """Each book's entry with the longest run, and ``num_lists_appeared``.

    The lists are counted apart from the wide rows, and not at all if nobody reads the count.
    """
    lists = identified.groupBy("book_id").agg(
        count_distinct("list_name").alias("num_lists_appeared")
    )
    return deduplicate_by_key(identified, ["book_id"], longest_run_precedence()).join(
        lists, "book_id", "left"
    )


def unique_books(entries: DataFrame) -> DataFrame:
    """One row per book, with all columns of its entry."""
    return deduplicate_books(with_book_id(entries)).withColumn(
        "primary_isbn10", isbn.repaired_isbn10("primary_isbn10")
    )


def select_book_columns(entries: DataFrame, *columns: str) -> DataFrame:
    """One row per book, with only what names the book and some more ``columns`` of its entry."""
    needed = (
        "entry_id",
        "primary_isbn13",
        "title",
        "author",
        "list_name",
        "weeks_on_list",
    )
    return deduplicate_books(with_book_id(entries.select(*needed, *columns)))


def compare_isbn_cleaning_rules(entries: DataFrame) -> DataFrame:
    """Each entry's ISBNs under every cleaning rule, to show where the rules part ways."""
    return entries.select(
        "entry_id",
        isbn.lenient_isbn("primary_isbn13").alias("isbn_lenient"),
        isbn.strict_isbn("primary_isbn13").alias("isbn_strict"),
        isbn.isbn_join_key("primary_isbn13").alias("isbn_join_key"),
        isbn.repaired_isbn10("primary_isbn10").alias("isbn10_repaired"),
    )


def distinct_counts(entries: DataFrame) -> DataFrame:
    """The exact numbers of entries, and of titles and ISBNs as they are spelled."""
    return entries.agg(
        count("*").alias("total_rows"),
        count_distinct("title").alias("unique_titles"),
        count_distinct("primary_isbn13").alias("unique_isbns"),
    )


def estimate_cardinalities(entries: DataFrame) -> DataFrame:
    """Estimated distinct titles, authors and ISBNs per year, and for ``all`` years together."""
    period = coalesce(year("published_date").cast("string"), lit("unknown"))
    counted = {
        "approx_titles": "title",
        "approx_authors": "author",
        "approx_isbns": "primary_isbn13",
    }
    estimates = estimate_distinct_counts(
        entries.withColumn("period", period), "period", counted, "all"
    )
    return estimates.withColumnRenamed("row_count", "entry_count")


def most_frequent_books(entries: DataFrame, k: int = 20) -> DataFrame:
    """The titles and authors with most entries."""
    return _top_titles(entries, "appearances", count("*"), k)


def longest_running_books(entries: DataFrame, k: int = 20) -> DataFrame:
    """The titles and authors with the longest reported run."""
    return _top_titles(entries, "max_weeks", F.max("weeks_on_list"), k)


def _top_titles(entries: DataFrame, name: str, measure: Column, k: int) -> DataFrame:
    keys = ["title", "author"]
    measured = entries.dropna(subset=keys).groupBy(keys).agg(measure.alias(name))
    return top_k(measured, [desc_nulls_last(name), *keys], k)


def appearances(entries: DataFrame, position: Sequence[str]) -> DataFrame:
    """The entries that have an ISBN, in the blocklist's columns and with their ``position``."""
    return entries.select(
        isbn.usable_isbn("primary_isbn13").alias("primary_isbn13"),
        col("title").alias("list_title"),
        col("author").alias("list_author"),
        "published_date",
        *position,
    ).filter(isnotnull("primary_isbn13"))


def latest_appearance_precedence(position: Sequence[str]) -> list[Column | str]:
    """The precedence of an ISBN's appearances: the latest week, then the first position."""
    return ["published_date", *map(lowest, position)]


def get_latest_appearances(seen: DataFrame, position: Sequence[str]) -> DataFrame:
    """One row of :func:`appearances` per ISBN. Applying this to its own results merges them."""
    return deduplicate_by_key(
        seen, ["primary_isbn13"], latest_appearance_precedence(position)
    )


def blocklist(seen: DataFrame, position: Sequence[str]) -> DataFrame:
    """Every ISBN among :func:`appearances`, with the title, author and week of its latest one."""
    return get_latest_appearances(seen, position).select(*BLOCKLIST.types)


def plan_merge_actions(archive: DataFrame, landed: DataFrame) -> DataFrame:
    """What merging landed entries does to each list: it is ``replaced``, ``added`` or ``kept``."""
    both = archive.select(
        *LIST_KEY, "entry_id", lit(True).alias("archived")
    ).unionByName(
        landed.select(*LIST_KEY, lit(False).alias("archived")), allowMissingColumns=True
    )
    before = count_if("archived")
    arrived = count_if(~col("archived"))
    action = when(arrived == 0, "kept").when(before == 0, "added").otherwise("replaced")
    return both.groupBy(*LIST_KEY).agg(
        action.alias("action"),
        before.alias("entries_before"),
        when(arrived == 0, before).otherwise(arrived).alias("entries_after"),
        when(arrived == 0, F.max("entry_id")).alias("last_kept_id"),
    )


def to_archive_entries(landed: DataFrame, after: int) -> DataFrame:
    """Give landed entries the archive's columns, and ids that depend on their positions alone."""
    placed = landed.withColumn("position", struct(*POSITION))
    return number_in_random_order(placed, "position", "entry_id", after).select(
        *LIST_ENTRIES.types
    )


def get_replaced_lists(actions: DataFrame) -> DataFrame:
    """The keys of the lists that :func:`merge_actions` replaces."""
    return actions.filter("action = 'replaced'").select(*LIST_KEY)


def get_retained_entries(archive: DataFrame, replaced: DataFrame) -> DataFrame:
    """The archived entries outside the :func:`replaced_lists`."""
    return lookup_join(archive, replaced, LIST_KEY, "left_anti").select(archive.columns)
