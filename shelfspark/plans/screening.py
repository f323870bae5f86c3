"""Exclude listed books, their authors and unsuitable titles from the negative examples."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from shelfspark.functions.isbn import strict_isbns
from shelfspark.functions.literals import constant
from shelfspark.functions.text import contains_any, normalize
from shelfspark.operators.joins import lookup_join
from shelfspark.plans.library import MAX_SUBJECTS

# Rejection reasons, in order of precedence.
REJECTION_REASONS = (
    "not_english",
    "no_year",
    "no_isbn",
    "listed_isbn",
    "listed_book",
    "listed_author",
    "title_phrase",
    "author_phrase",
)
REPEAT = "repeat"
ACCEPTED = "accepted"

# Columns that may contain ISBNs in a table of listed books.
ISBN_COLUMNS = ("primary_isbn13", "primary_isbn10", "isbn13", "isbn_13")

_TEXT_COLUMNS = ("title", "author")


def get_listed_isbns(
    listed_books: DataFrame, columns: tuple[str, ...] = ISBN_COLUMNS[:2]
) -> DataFrame:
    """Return the distinct valid ISBNs in the given columns of the listed books, as ``isbn13``."""
    raw_isbns = listed_books.select(*columns).distinct()
    return raw_isbns.select(
        explode(strict_isbns(array(*columns))).alias("isbn13")
    ).distinct()


def build_match_keys(listed_books: DataFrame) -> DataFrame:
    """Return distinct ``kind, match_key`` rows for listed ISBNs, authors and title-author pairs.

    The same book appears on many weekly lists, so raw values are deduplicated before normalization.
    """
    return _explode_match_keys(_select_key_fields(listed_books).distinct()).distinct()


def count_match_keys(listed_books: DataFrame) -> DataFrame:
    """Return :func:`build_match_keys` plus ``row_count``, the number of rows that have each key."""
    keys = _explode_match_keys(
        _select_key_fields(listed_books).groupBy("isbns", *_TEXT_COLUMNS).count(),
        "count",
    )
    return keys.groupBy("kind", "match_key").agg(F.sum("count").alias("row_count"))


def _select_key_fields(listed_books: DataFrame) -> DataFrame:
    isbns = array(
        *(column for column in ISBN_COLUMNS if column in listed_books.columns)
    )
    return listed_books.select(isbns.alias("isbns"), *_TEXT_COLUMNS)


def _explode_match_keys(key_fields: DataFrame, *extra_columns: str) -> DataFrame:
    keyed = _with_normalized_keys(key_fields).withColumn(
        "isbns", array_distinct(strict_isbns("isbns"))
    )
    return keyed.select(*extra_columns, inline(_match_keys_array()))


def _with_normalized_keys(books: DataFrame) -> DataFrame:
    return books.withColumns(
        {f"{column}_key": normalize(column) for column in _TEXT_COLUMNS}
    )


def _key(kind: str, match_key: Column) -> Column:
    return struct(lit(kind).alias("kind"), match_key.alias("match_key"))


def _match_keys_array() -> Column:
    """Build a book's match keys, used both to populate the blocklist and to look up candidates."""
    title = col("title_key")
    author = col("author_key")
    text_keys = array(
        when(author != "", _key("author", author)),
        when(
            (author != "") & (title != ""), _key("book", concat_ws("|", title, author))
        ),
    )
    return concat(
        transform("isbns", lambda isbn: _key("isbn", isbn)), array_compact(text_keys)
    )


@dataclass(frozen=True)
class Screen:
    """Blocklists for screening books: ``keys`` with their rejection reasons, and ``phrases``."""

    keys: DataFrame
    phrases: dict[str, list[str]]

    @classmethod
    def of(cls, keys: DataFrame, phrases: DataFrame) -> Self:
        """Create rules from :func:`build_match_keys` output and a ``phrase, applies_to`` table.

        The phrases are maintained manually and do not grow with the data, so they are collected
        and embedded in the query plan as literals.
        """
        keys = keys.selectExpr("kind", "match_key", "'listed_' || kind AS key_reason")
        phrase_rows = phrases.filter(col("phrase") != "").collect()
        phrases_by_column = {
            column: sorted(
                {row.phrase for row in phrase_rows if row.applies_to == column}
            )
            for column in _TEXT_COLUMNS
        }
        return cls(keys, phrases_by_column)

    def reasons(
        self,
        books: DataFrame,
        id_columns: list[str],
        prior_reason: Column | None = None,
    ) -> DataFrame:
        """Return each book's ``id_columns`` and highest-priority rejection ``reason``, or null.

        ``books`` must have valid ``isbns``, a ``title`` and an ``author``. Books with a non-null
        ``prior_reason`` skip the key lookup. All key types are looked up in a single join.
        """
        prior_reason = (
            lit(None).cast("string") if prior_reason is None else prior_reason
        )
        phrase_reasons = [
            when(contains_any(f"{column}_key", phrases), f"{column}_phrase")
            for column, phrases in self.phrases.items()
        ]
        keyed = _with_normalized_keys(books).select(
            *id_columns,
            coalesce(prior_reason, *phrase_reasons).alias("own_reason"),
            when(prior_reason.isNull(), _match_keys_array()).alias("keys"),
        )
        exploded_keys = keyed.select(*id_columns, "own_reason", inline_outer("keys"))

        reason_order = constant(REJECTION_REASONS, "array<string>")
        ranks = [
            array_position(reason_order, col(name))
            for name in ("own_reason", "key_reason")
        ]
        return (
            lookup_join(exploded_keys, self.keys, ["kind", "match_key"])
            .groupBy(id_columns)
            .agg(
                element_at(reason_order, F.min(least(*ranks)).cast("int")).alias(
                    "reason"
                )
            )
        )


def _with_book_fields(search_docs: DataFrame) -> DataFrame:
    fields = {"isbns": strict_isbns("isbns"), "author": get("author_names", 0)}
    return search_docs.withColumns(fields).withColumns(
        {"primary_isbn13": get("isbns", 0), "publish_year": col("first_publish_year")}
    )


def _ineligibility_reason() -> Column:
    return (
        when(~array_contains("languages", "eng").eqNullSafe(True), "not_english")
        .when(isnull("publish_year"), "no_year")
        .when(isnull("primary_isbn13"), "no_isbn")
    )


def extract_candidates(search_docs: DataFrame) -> DataFrame:
    """Return English documents that have a year and a valid ISBN, in the training row schema."""
    return _to_negative_rows(
        _with_book_fields(search_docs).filter(_ineligibility_reason().isNull())
    )


def fetch_candidates(selected_ids: DataFrame, search_docs: DataFrame) -> DataFrame:
    """Join the :func:`extract_candidates` columns onto distinct, eligible ``candidate_id`` rows."""
    documents = _with_book_fields(search_docs.join(selected_ids, "candidate_id"))
    return _to_negative_rows(documents, *selected_ids.drop("candidate_id").columns)


def _to_negative_rows(documents: DataFrame, *extra_columns: str) -> DataFrame:
    return documents.selectExpr(
        *extra_columns,
        "candidate_id",
        "primary_isbn13",
        "title",
        "author",
        "get(publishers, 0) AS publisher",
        "publish_year",
        "number_of_pages_median AS page_count",
        "edition_count AS ol_edition_count",
        f"coalesce(slice(subjects, 1, {MAX_SUBJECTS}), array()) AS ol_subjects",
        "ebook_access AS ol_ebook_access",
        "languages AS ol_languages",
        "publish_year AS ol_first_publish_year",
        "0 AS is_bestseller",
    )


def screen_documents(
    search_docs: DataFrame, rules: Screen, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Return each document's ID, first ISBN, year, ``extra_columns`` and rejection ``reason``."""
    id_columns = ["candidate_id", "primary_isbn13", "publish_year", *extra_columns]
    return rules.reasons(
        _with_book_fields(search_docs), id_columns, _ineligibility_reason()
    )


def accepted(screened: DataFrame) -> DataFrame:
    """Deduplicate documents that passed screening by ISBN, keeping the lowest ``candidate_id``."""
    return (
        screened.filter(isnull("reason"))
        .groupBy("primary_isbn13")
        .agg(
            F.min("candidate_id").alias("candidate_id"),
            min_by("publish_year", "candidate_id").alias("publish_year"),
        )
    )


def assign_verdicts(screened: DataFrame) -> DataFrame:
    """Assign each document a ``verdict``: its rejection reason, else ``accepted`` or ``repeat``."""
    first_per_isbn = accepted(screened).selectExpr(
        "primary_isbn13", "candidate_id AS first_id"
    )
    dedup_verdict = when(col("candidate_id") == col("first_id"), ACCEPTED).otherwise(
        REPEAT
    )
    return lookup_join(screened, first_per_isbn, "primary_isbn13").select(
        "candidate_id",
        "primary_isbn13",
        coalesce("reason", dedup_verdict).alias("verdict"),
    )


def rescreen_negatives(labeled_books: DataFrame, rules: Screen) -> DataFrame:
    """Return the negative examples that the current rules reject, with the rejection reason."""
    negatives = labeled_books.filter("is_bestseller = 0")
    books = negatives.withColumn("isbns", strict_isbns(array("isbn13_clean")))
    return rules.reasons(books, ["row_id", "isbn13_clean", *_TEXT_COLUMNS]).filter(
        isnotnull("reason")
    )
