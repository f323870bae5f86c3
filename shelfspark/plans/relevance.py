"""Fuzzy search of the volume catalog by title and author.

Books and volumes are each expanded into join key variants, e.g. without the subtitle or under a
co-author. Every variant has a penalty, and a match's penalty is the sum of both sides. The key
contains everything that distinguishes two books, so its lowest-penalty volume is the best match for
every book with that key, and the catalog is reduced to those volumes before the join.

Books without an exact key match fall back to a similarity join against their authors' titles. It
compares distinct variants rather than book and volume rows, however many share a title or author.
Misspellings of an author name are clustered, so titles are not duplicated for each misspelling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_replace,
    sequence,
    sign,
    struct,
    when,
)

from shelfspark.functions.isbn import catalog_isbn
from shelfspark.operators.joins import lookup_join
from shelfspark.operators.similarity import similar_texts
from shelfspark.plans.spellings import generate_book_variants, generate_volume_variants
from shelfspark.plans.volumes import extract_volumes, volume_isbns
from shelfspark.storage import checkpoint_rows, stored

# Maximum penalty allowed for a match, out of 100 relevance points.
MAX_PENALTY = 40

# The penalty for a character missing on one side is this weight divided by the title or name length.
TYPO_WEIGHT = 100

# A title is allowed one typo, plus one more per this many characters.
LETTERS_PER_TYPO = 16

_JOIN_KEY = ["number", "title", "name"]


def search_by_title(books: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run :func:`find_volumes` on the books whose ISBN is not in the catalog."""
    catalog_isbns = catalog.select(explode(volume_isbns()).alias("isbn_key")).distinct()
    keyed = books.withColumn("isbn_key", catalog_isbn("primary_isbn13"))
    unmatched = lookup_join(keyed, catalog_isbns, "isbn_key", "left_anti")
    return find_volumes(unmatched, catalog, "book_id")


def find_volumes(books: DataFrame, catalog: DataFrame, id_column: str) -> DataFrame:
    """Return the most relevant volume for each ``title`` and ``author``, or nulls if none matches.

    ``relevance`` is 1 if title and first author match ignoring case, accents and punctuation. The
    series number must match, and only one side may omit a subtitle or a given name. A book with no
    exact match falls back to fuzzy matching, which allows typos in the title and one typo in the
    author. Ties are broken by the catalog's own ranking. A book without an author matches on title
    alone, and only if all volumes with that title have the same first author.
    """
    queries = checkpoint_rows(books.select(id_column, "title", "author"))
    book_variants = checkpoint_rows(
        generate_book_variants(queries.withColumnRenamed(id_column, "book"))
    )
    volume_index = stored(
        _build_volume_index(generate_volume_variants(catalog)), "volume-offers"
    )
    exact_matches = checkpoint_rows(_select_best_volumes(book_variants, volume_index))

    unmatched = checkpoint_rows(
        book_variants.join(exact_matches, "book", "left_anti").filter("is_named")
    )
    fuzzy_matches = _select_best_volumes(
        _correct_typos(unmatched, volume_index), volume_index
    )
    best_matches = exact_matches.union(fuzzy_matches).withColumnRenamed(
        "book", id_column
    )

    details = extract_volumes(catalog).select(
        "volume_id", "volume_title", "volume_authors"
    )
    results = queries.join(
        lookup_join(best_matches, details, "volume_id"), id_column, "left"
    )
    return results.select(*queries.columns, *details.columns, "relevance")


def _build_volume_index(volume_variants: DataFrame) -> DataFrame:
    """Keep the best volume per join key and ``shortened`` bitmask, at most four rows per key."""
    return (
        volume_variants.groupBy(*_JOIN_KEY, col("shortened").alias("offer_shortened"))
        .agg(
            F.min(struct("penalty", "hit_rank", "volume_id")).alias("offer"),
            expr(
                "every(is_named) OR min(first_author) = max(first_author) AS is_certain"
            ),
        )
        .filter("is_certain")
    )


def _select_best_volumes(
    book_variants: DataFrame, volume_index: DataFrame
) -> DataFrame:
    penalty = (col("penalty") + col("offer.penalty")).alias("penalty")
    return (
        lookup_join(book_variants, volume_index, _JOIN_KEY, "inner")
        # A match that needs the same field shortened on both sides is a false positive: another
        # book in the series, or another author with the same surname.
        .filter(expr("shortened & offer_shortened = 0") & (penalty <= MAX_PENALTY))
        .groupBy("book")
        .agg(F.min(struct(penalty, "offer.hit_rank", "offer.volume_id")).alias("best"))
        .selectExpr("book", "best.volume_id", "(100 - best.penalty) / 100 AS relevance")
    )


def _correct_typos(book_variants: DataFrame, volume_index: DataFrame) -> DataFrame:
    """Replace each variant's title and name with similar catalog values, adding an edit penalty."""
    catalog_keys = volume_index.filter("name <> ''").select(_JOIN_KEY)
    names = stored(
        _cluster_similar_names(close_names(book_variants, catalog_keys), book_variants),
        "close-names",
    )

    blocking_keys = ["number", "circle", "digits"]
    # Digits must match exactly: "Room 101" is not a misspelling of "Room 102".
    digits = regexp_replace("title", "[^0-9]+", "")
    cluster_costs = names.groupBy("name", "circle").agg(
        F.min("cost").alias("least_cost")
    )
    queries = lookup_join(book_variants, cluster_costs, "name", "inner").withColumn(
        "digits", digits
    )
    queries = stored(
        queries.filter(expr("penalty + least_cost") <= MAX_PENALTY), "wanted-titles"
    )
    cluster_members = names.select("offered_name", "circle").distinct()
    catalog_keys = catalog_keys.withColumnRenamed("name", "offered_name")
    candidates = lookup_join(
        catalog_keys, cluster_members, "offered_name", "inner"
    ).withColumn("digits", digits)
    candidates = lookup_join(
        candidates, queries.select(blocking_keys).distinct(), blocking_keys, "left_semi"
    )
    candidates = stored(candidates, "known-titles")
    similar_titles = similar_texts(
        queries, candidates, "title", blocking_keys, LETTERS_PER_TYPO
    )

    lengths = F.length("title"), F.length("right_text")
    max_length = greatest(*lengths)
    min_length = least(*lengths)
    edits = col("edits")
    title_cost = edits * _penalty_per_edit(max_length) + (
        edits - max_length + min_length
    ) * _penalty_per_edit(min_length)
    similar_titles = similar_titles.withColumnRenamed("left_text", "title")
    candidates = candidates.withColumnRenamed("title", "right_text")
    title_matches = lookup_join(
        queries, similar_titles, [*blocking_keys, "title"], "inner"
    )
    with_authors = lookup_join(
        title_matches, candidates, [*blocking_keys, "right_text"], "inner"
    )
    return lookup_join(
        with_authors, names.drop("circle"), ["name", "offered_name"], "inner"
    ).select(
        "book",
        "number",
        col("right_text").alias("title"),
        col("offered_name").alias("name"),
        (col("penalty") + col("cost") + title_cost).alias("penalty"),
        "shortened",
    )


def _cluster_similar_names(names: DataFrame, book_variants: DataFrame) -> DataFrame:
    """Add each ``offered_name``'s cluster label, ``circle``: the most queried name similar to it."""
    query_counts = book_variants.groupBy("name").agg(count("*").alias("demand"))
    names = stored(lookup_join(names, query_counts, "name", "inner"), "asked-names")
    cluster_label = F.max(struct("demand", "name"))["name"].alias("circle")
    clusters = names.groupBy("offered_name").agg(cluster_label)
    return lookup_join(names.drop("demand"), clusters, "offered_name", "inner")


def close_names(book_variants: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Return ``name`` and ``offered_name`` pairs within one deletion per side, with their ``cost``.

    Names are too short for n-grams to be selective, so they are joined on deletion variants. When
    a deletion on both sides would exceed the maximum penalty, a variant joins only unmodified names.
    Otherwise the thousands of Chinese names that differ in one of three characters would all match.
    """

    def generate_deletions(variants: DataFrame, name_column: str) -> DataFrame:
        cost = _penalty_per_edit(F.length("name"))
        positions = sequence(
            lit(0), when(cost <= MAX_PENALTY, F.length("name")).otherwise(0)
        )
        exploded = (
            variants.select("name").distinct().withColumn("gap", explode(positions))
        )
        return exploded.filter(
            "gap = 0 OR substring(name, gap, 1) NOT BETWEEN '0' AND '9'"
        ).select(
            col("name").alias(name_column),
            expr(
                "xxhash64(if(gap = 0, name, overlay(name PLACING '' FROM gap FOR 1))) AS rest"
            ),
            (cost * sign("gap").cast("int")).alias(f"{name_column}_cost"),
        )

    queries = generate_deletions(book_variants, "name")
    candidates = generate_deletions(catalog_keys, "offered_name")
    queries = queries.withColumn("needs_whole", 2 * col("name_cost") > MAX_PENALTY)
    needs_whole_values = expr(
        "explode(array_distinct(array(false, offered_name_cost = 0)))"
    )
    matches = queries.join(
        candidates.withColumn("needs_whole", needs_whole_values),
        ["rest", "needs_whole"],
    )
    cost = F.min(col("name_cost") + col("offered_name_cost"))
    return matches.groupBy("name", "offered_name").agg(cost.alias("cost"))


def _penalty_per_edit(length: Column) -> Column:
    return ceil(TYPO_WEIGHT / greatest(length, lit(1))).cast("int")
