"""Historical features from the archive: each book's runs on a list and each author's history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    flatten,
    isnotnull,
    lag,
    lit,
    min_by,
    struct,
    when,
    year,
)

from shelfspark.functions.text import normalize
from shelfspark.operators.joins import lookup_join
from shelfspark.plans.archive import with_book_id
from shelfspark.storage import stored

# Maximum number of days between consecutive appearances in the same run.
MAX_GAP_DAYS = 7

# Maps each author history measure to the column whose distinct values it counts.
_PRIOR_COUNTS = {
    "prior_titles": "title",
    "prior_weeks": "published_date",
    "prior_lists": "list_name",
}


def compute_list_runs(entries: DataFrame) -> DataFrame:
    """Return one row per consecutive run of a book on a list, with its debut, peak and length.

    Entries are first aggregated to one per week, so a window partition never has more rows than
    there are dates, however many duplicates a book has.
    """
    valid_entries = entries.dropna(subset=["published_date", "list_name_encoded"])
    keys = ["book_id", "list_name_encoded"]
    weekly_entries = (
        with_book_id(valid_entries)
        .groupBy(*keys, col("published_date").alias("week"))
        .agg(F.min("list_rank").alias("rank"), F.max("weeks_on_list").alias("reported"))
    )
    window = Window.partitionBy(*keys).orderBy("week")
    is_consecutive = datediff("week", lag("week").over(window)) <= MAX_GAP_DAYS
    peak = F.min(when(isnotnull("rank"), struct("rank", "week")))
    runs = (
        weekly_entries.withColumn("is_debut", ~is_consecutive.eqNullSafe(True))
        .withColumn("run_no", count_if("is_debut").over(window).cast("int"))
        .groupBy(*keys, "run_no")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").cast("int").alias("weeks_seen"),
            min_by("rank", "week").alias("debut_rank"),
            peak["rank"].alias("peak_rank"),
            peak["week"].alias("peak_week"),
            F.max("reported").alias("reported_weeks"),
        )
    )
    latest_dates = valid_entries.groupBy("list_name_encoded").agg(
        F.max("published_date").alias("newest")
    )
    return lookup_join(runs, latest_dates, "list_name_encoded").select(
        *runs.columns, (col("last_week") == col("newest")).alias("still_running")
    )


def compute_author_histories(books: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the author's list history before the book's publication year, per ``row_id``.

    The book's own title is excluded to prevent label leakage. Joining books directly to entries
    would fan out for prolific authors. Instead, books are joined to a yearly summary per author
    from which any single title can be excluded.
    """
    listings = stored(_valid_listings(entries), "listings")
    deltas = stored(_yearly_count_deltas(listings), "changes")
    delta_list = collect_list(struct("year", "measure", "change"))
    author_deltas = (
        deltas.filter("title = ''").groupBy("author").agg(delta_list.alias("gains"))
    )
    title_deltas = (
        deltas.filter("title <> ''")
        .groupBy("author", "title")
        .agg(delta_list.alias("losses"))
    )

    book_keys = books.select(
        "row_id",
        "publish_year",
        *(normalize(column).alias(column) for column in ("author", "title")),
    )
    joined = lookup_join(
        book_keys, author_deltas.join(_yearly_top_titles(listings), "author"), "author"
    )
    joined = lookup_join(joined, title_deltas, ["author", "title"])

    def sum_prior_deltas(measure: str) -> Column:
        prior_deltas = F.filter(
            flatten(array_compact(array("gains", "losses"))),
            lambda delta: (delta.measure == measure)
            & (delta.year < col("publish_year")),
        )
        return aggregate(
            prior_deltas, lit(0).cast("bigint"), lambda acc, delta: acc + delta.change
        )

    prior_titles = F.filter(
        "bests",
        lambda listing: (listing.year < col("publish_year"))
        & (listing.title != col("title")),
    )
    return joined.select(
        "row_id",
        *(sum_prior_deltas(measure).alias(measure) for measure in _PRIOR_COUNTS),
        array_min(prior_titles["list_rank"]).alias("best_prior_rank"),
        array_max(prior_titles["published_date"]).alias("last_listed"),
    )


def _valid_listings(entries: DataFrame) -> DataFrame:
    normalized = entries.filter(isnotnull("published_date")).select(
        *(normalize(column).alias(column) for column in ("author", "title")),
        year("published_date").alias("year"),
        "published_date",
        "list_name",
        "list_rank",
    )
    return normalized.filter("author <> '' AND title <> ''")


def _yearly_count_deltas(listings: DataFrame) -> DataFrame:
    """Compute yearly distinct count deltas for all titles (``''``) and for each excluded title.

    A value counts from the year it first appears. If the title it first appeared with is excluded,
    it counts only from the first year it appears with another title.
    """
    values = listings.selectExpr(
        "author",
        "title",
        "year",
        *(f"string({c}) AS {m}" for m, c in _PRIOR_COUNTS.items()),
    ).unpivot(["author", "title", "year"], None, "measure", "value")
    value_keys = ["author", "measure", "value"]
    first_years = (
        values.dropna().groupBy(*value_keys, "title").agg(F.min("year").alias("year"))
    )
    earliest = (
        _top_two_per_group(first_years, value_keys, col("year"))
        .groupBy(*value_keys)
        .agg(
            min_by("title", "place").alias("first_title"),
            F.min("year").alias("first_year"),
            F.max(when(col("place") == 2, col("year"))).alias("other_year"),
        )
    )
    deltas = earliest.selectExpr(
        "author",
        "measure",
        "stack(3, '', first_year, 1, first_title, first_year, -1, first_title, other_year, 1)"
        " AS (title, year, change)",
    )
    keys = ["author", "title", "year", "measure"]
    return deltas.dropna().groupBy(keys).agg(F.sum("change").alias("change"))


def _yearly_top_titles(listings: DataFrame) -> DataFrame:
    """Collect each author's two best-ranked and two most recently listed titles per year.

    Keeping two of each leaves a fallback when one title is excluded.
    """
    titles = listings.groupBy("author", "year", "title").agg(
        F.min("list_rank").alias("list_rank"),
        F.max("published_date").alias("published_date"),
    )
    best_ranked, most_recent = (
        _top_two_per_group(titles, ["author", "year"], order_by)
        for order_by in (asc_nulls_last("list_rank"), desc("published_date"))
    )
    top_titles = collect_set(struct("year", "title", "list_rank", "published_date"))
    return (
        best_ranked.union(most_recent).groupBy("author").agg(top_titles.alias("bests"))
    )


def _top_two_per_group(
    titles: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Keep the top two rows per group. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(order_by, "title")
    )
    return titles.withColumn("place", row_number).filter("place <= 2")
