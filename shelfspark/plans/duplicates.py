"""Entity resolution: find rows that refer to the same book despite spelling differences.

A duplicated book is counted twice in training, can leak between the train and test splits, and may
even have conflicting labels. Rows are linked by ISBN, by an exact match on normalized title and
author, or by a fuzzy match within a few typos. Each connected component is a duplicate group.

Each row is linked only to the first row with its key, and the similarity join runs on distinct
spellings, so repeated rows never cause a quadratic number of pairs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    max_by,
    regexp_replace,
    struct,
)

from shelfspark.functions.isbn import lenient_isbn, strict_isbn
from shelfspark.functions.text import has_value
from shelfspark.operators.components import connected_components
from shelfspark.operators.dedup import lowest
from shelfspark.operators.joins import lookup_join
from shelfspark.operators.sampling import stratified_split
from shelfspark.operators.similarity import similar_texts
from shelfspark.plans.relevance import LETTERS_PER_TYPO
from shelfspark.plans.spellings import generate_book_variants
from shelfspark.schemas import LABELED_BOOKS
from shelfspark.storage import Scratch, stored

# Shorter titles and names must match exactly, as one edit changes the word: "Cold Sea", "Gold Sea".
MIN_LETTERS_FOR_TYPO = 10

_SPELLING_COLUMNS = ("number", "digits", "title", "name")


def same_books(books: DataFrame) -> DataFrame:
    """Map each ``book`` to a ``group_id``, the smallest ``book`` in its duplicate group.

    Expects the columns ``book, isbn, title, author``. Matching ignores case, accents, punctuation,
    articles, bracketed notes and author order. Subtitles and all numbers must match. A fuzzy match
    allows typos in the title or the author name, but not both. A row without a title or author is
    matched by ISBN only.
    """
    with Scratch(books.sparkSession, "same-books") as scratch:
        variants = generate_book_variants(books.select("book", "title", "author"))
        full_variants = variants.filter("is_named AND shortened = 0")
        digits = regexp_replace(concat("title", "name"), "[^0-9]+", "")
        full_variants = scratch.keep(
            full_variants.withColumn("digits", digits).select(
                "book", *_SPELLING_COLUMNS
            ),
            "whole",
        )
        isbns = books.select(
            "book", strict_isbn(lenient_isbn("isbn")).alias("isbn")
        ).dropna()
        spellings = scratch.keep(
            _first_book_per_key(full_variants, _SPELLING_COLUMNS), "spellings"
        )
        edge_dfs = [
            lookup_join(isbns, _first_book_per_key(isbns, ["isbn"]), "isbn"),
            lookup_join(full_variants, spellings, _SPELLING_COLUMNS),
            *(_fuzzy_match_edges(spellings, column) for column in ("title", "name")),
        ]
        edges = reduce(DataFrame.union, (df.select("book", "first") for df in edge_dfs))
        components = connected_components(edges.toDF("a", "b").filter("a <> b")).toDF(
            "book", "label"
        )
    group_ids = lookup_join(
        components, _first_book_per_key(components, ["label"]), "label"
    )
    all_books = books.select("book").join(group_ids, "book", "left")
    return all_books.select("book", coalesce("first", "book").alias("group_id"))


def duplicate_groups(labeled: DataFrame) -> DataFrame:
    """Return each training table row's :func:`same_books` group and its duplicate flags.

    ``is_kept`` marks one row per group. Positives are preferred, since a negative only means the
    book was not yet known to be listed, then the most complete row, then the lowest ``row_id``.
    ``labels_disagree`` marks groups with both labels, and ``is_test_leak`` marks test rows with a
    duplicate in the train split.
    """
    books = labeled.select("row_id", "isbn13_clean", "title", "author")
    groups = same_books(books.toDF("book", "isbn", "title", "author")).toDF(
        "row_id", "group_id"
    )
    populated_flags = (
        has_value(col(name).cast("string")) for name in LABELED_BOOKS.data_columns
    )
    populated_count = sum(flag.cast("int") for flag in populated_flags).alias("filled")
    rows = labeled.select("row_id", "is_bestseller", populated_count)
    rows = stratified_split(rows, ["is_bestseller"], "row_id").join(groups, "row_id")
    rows = stored(rows, "grouped-books")
    group_stats = rows.groupBy("group_id").agg(
        count("*").alias("group_size"),
        max_by("row_id", struct("is_bestseller", "filled", lowest("row_id"))).alias(
            "kept"
        ),
        expr("min(is_bestseller) <> max(is_bestseller) AS labels_disagree"),
        expr("any(split = 'train') AS is_trained_on"),
    )
    return lookup_join(rows, group_stats, "group_id", "inner").selectExpr(
        "row_id",
        "is_bestseller",
        "group_id",
        "group_size",
        "row_id = kept AS is_kept",
        "labels_disagree",
        "split = 'test' AND is_trained_on AS is_test_leak",
    )


def _first_book_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("book").alias("first"))


def _fuzzy_match_edges(spellings: DataFrame, column: str) -> DataFrame:
    """Return edges between the first books of spellings that differ only by typos in ``column``."""
    blocking_keys = [name for name in _SPELLING_COLUMNS if name != column]
    eligible = spellings.filter(length(column) >= MIN_LETTERS_FOR_TYPO)
    # Most spellings are in singleton blocks and need no comparison.
    shared_blocks = (
        eligible.groupBy(*blocking_keys)
        .count()
        .filter("count > 1")
        .select(*blocking_keys)
    )
    candidates = lookup_join(eligible, shared_blocks, blocking_keys, "left_semi")
    matches = similar_texts(
        candidates, candidates, column, blocking_keys, LETTERS_PER_TYPO
    )
    edges = matches.filter("left_text < right_text")
    for side, endpoint in (("left_text", "book"), ("right_text", "first")):
        book_lookup = spellings.withColumnsRenamed({column: side, "first": endpoint})
        edges = lookup_join(edges, book_lookup, [*blocking_keys, side], "inner")
    return edges
