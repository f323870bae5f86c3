"""Label bestsellers and negative examples and align them on the columns both sources provide."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from shelfspark.functions.dates import first_year
from shelfspark.functions.isbn import lenient_isbn
from shelfspark.operators.joins import lookup_join
from shelfspark.plans.merged_table import MergedTable
from shelfspark.schemas import LABELED_BOOKS

SHARED_COLUMNS = LABELED_BOOKS.data_columns


def to_positive_examples(enriched: DataFrame) -> DataFrame:
    """Add the shared columns and a positive label to enriched books, preferring volume fields."""
    return enriched.withColumns(
        {
            "isbn13_clean": lenient_isbn("primary_isbn13"),
            "title": col("list_title"),
            "author": col("list_author"),
            "publisher": coalesce("volume_publisher", "list_publisher"),
            "publish_year": first_year("volume_published_date"),
            "page_count": coalesce("page_count", "ol_number_of_pages"),
            "is_bestseller": lit(1),
        }
    )


def labeled_books(merged: DataFrame, negatives: DataFrame) -> DataFrame:
    """Union the merged records and the negatives; ``source_id`` is the id in the source table."""
    positives = to_positive_examples(merged).selectExpr(
        "record_id AS source_id", "library_record_id", *SHARED_COLUMNS
    )
    negatives = negatives.withColumn("is_bestseller", lit(0)).selectExpr(
        "row_id AS source_id", *SHARED_COLUMNS
    )
    return _move_label_first(positives.unionByName(negatives, allowMissingColumns=True))


def weighted_labeled_books(merged: MergedTable, negatives: DataFrame) -> DataFrame:
    """Return the column values of :func:`labeled_books` as weighted rows, avoiding join fan-out.

    Each row populates only some of the columns, and ``copies`` is the frequency of its values.
    ``books`` is its contribution to the class size, so that each labeled row is counted once.
    """
    null_page_count = lit(None).cast("int")
    volumes = to_positive_examples(
        merged.volume_side.withColumn("ol_number_of_pages", null_page_count)
    )
    missing_pages = replace(merged, volumes=merged.volumes.filter(isnull("page_count")))

    def get_shared_columns(rows: DataFrame) -> list[str]:
        return [name for name in SHARED_COLUMNS if name in rows.columns]

    library = merged.library_side.drop("isbn13_clean")
    weighted_dfs = (
        volumes.selectExpr(*get_shared_columns(volumes), "copies", "copies AS books"),
        library.select(*get_shared_columns(library), "copies"),
        missing_pages.library_side.selectExpr(
            "ol_number_of_pages AS page_count", "copies"
        ),
        negatives.withColumn("is_bestseller", lit(0)).selectExpr(
            *SHARED_COLUMNS, "1L AS copies", "1L AS books"
        ),
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), weighted_dfs
    )
    return combined.fillna({"is_bestseller": 1, "books": 0})


def training_set(
    volume_records: DataFrame, library_records: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Union newly enriched books and accepted candidates; ``book_key`` is unique within a class."""
    enriched = lookup_join(volume_records, library_records, "primary_isbn13")
    positives = to_positive_examples(enriched).withColumn("book_key", col("book_id"))
    negatives = candidates.withColumns(
        dict.fromkeys(("book_key", "isbn13_clean"), col("primary_isbn13"))
    )
    columns = ["book_key", *SHARED_COLUMNS]
    return _move_label_first(
        positives.select(columns).unionByName(negatives.select(columns))
    )


def _move_label_first(rows: DataFrame) -> DataFrame:
    return rows.select("is_bestseller", *rows.drop("is_bestseller").columns)
