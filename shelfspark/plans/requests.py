"""Validation of batch scoring requests, each of which is accepted or rejected as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    flatten,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from shelfspark.functions.json_text import json_type, parsed
from shelfspark.plans.records import (
    extract_batch_items,
    get_record_errors,
    extract_text_fields,
    validate_records,
)
from shelfspark.schemas import BOOK_RECORDS, TableSchema

REQUESTS = TableSchema("requests", {"request_id": "bigint", "body": "string"})

MAX_BOOKS = 100
ACCEPTED = "accepted"


def validate_requests(requests: DataFrame, max_books: int = MAX_BOOKS) -> DataFrame:
    """Add ``status``, ``book_count``, ``errors`` and the accepted ``books``, without a shuffle.

    The first matching status is used: ``malformed`` if the body is not a single JSON object,
    ``no_list`` if ``books`` is not an array, ``bad_size`` if it does not have 1 to ``max_books``
    elements, ``invalid_book`` if any element is invalid, otherwise ``accepted``. Errors are
    prefixed with the zero-based element index, e.g. ``2:page_count:not_whole`` or ``4:not_object``.
    """
    parsed_requests = requests.select(*REQUESTS.types, parsed("body").alias("value"))
    with_items = parsed_requests.select(
        *REQUESTS.types,
        json_type("value").alias("kind"),
        extract_batch_items(col("body"), col("value")).alias("items"),
    )
    items_within_limit = when(size("items").between(1, max_books), col("items"))
    books = transform(
        items_within_limit,
        lambda item: extract_text_fields(when(item.is_object, item.text)),
    )

    def get_book_errors(book: Column, position: Column) -> Column:
        errors = when(book.isNull(), array(lit("not_object"))).otherwise(
            get_record_errors(book)
        )
        return transform(errors, lambda error: concat_ws(":", position, error))

    errors = coalesce(flatten(transform("books", get_book_errors)), array())
    status = (
        when(~col("kind").eqNullSafe("object"), "malformed")
        .when(isnull("items"), "no_list")
        .when(isnull("books"), "bad_size")
        .when(size("errors") > 0, "invalid_book")
        .otherwise(ACCEPTED)
    )
    validated = with_items.withColumn("books", books).withColumn("errors", errors)
    return validated.select(
        *REQUESTS.types,
        status.alias("status"),
        array_size("items").alias("book_count"),
        "errors",
        when(status == ACCEPTED, col("books")).alias("books"),
    )


def extract_accepted_books(validated_requests: DataFrame) -> DataFrame:
    """Return typed book records from accepted requests, with ``request_id`` and ``position``."""
    exploded = validated_requests.select(
        "request_id", posexplode("books").alias("position", "book")
    )
    typed_books = validate_records(exploded.select("request_id", "position", "book.*"))
    return typed_books.select("request_id", "position", *BOOK_RECORDS.types)
