"""Parse book records from external systems, validating the raw values before casting them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl,
    size,
    struct,
    try_variant_get,
    when,
    zip_with,
)

from shelfspark.functions.json_text import STRICT_JSON_OPTIONS, json_type, parsed
from shelfspark.functions.lists import decode_list_text, empty_array_if_null
from shelfspark.functions.text import strip
from shelfspark.plans.submissions import VALID_RANGES, with_errors
from shelfspark.schemas import BOOK_RECORDS

UNREADABLE_ERROR = "record:unreadable"

# Errors are reported in this field order.
_NUMERIC_FIELDS = (
    "publish_year",
    "page_count",
    "ol_edition_count",
    "ol_first_publish_year",
)
_LIST_FIELDS = ("ol_subjects", "ol_languages")


def parse_json_records(documents: DataFrame, id_column: str) -> DataFrame:
    """Parse JSON documents into records, keeping the id and every book field as a raw string.

    A document is a record, an array of records, or a batch with such an array under ``books``.
    Anything else yields a row of nulls with its text in ``unreadable``: malformed JSON, a
    non-object element, or a batch without a list of books. Other columns pass through.
    """
    document = col("document")
    value = col("value")
    other_columns = documents.drop("document").columns
    is_batch = try_variant_get(value, "$.books", "variant").isNotNull()
    single_item = array(
        _build_item_struct(document, (json_type(value) == "object") & ~is_batch)
    )
    array_items = when(is_batch, extract_batch_items(document, value)).when(
        json_type(value) == "array",
        _parse_array_items(
            from_json(document, "array<string>", STRICT_JSON_OPTIONS), value
        ),
    )
    items = (
        documents.withColumn("value", parsed(document))
        .withColumn("listed", array_items)
        .select(
            *other_columns,
            inline(when(size("listed") > 0, col("listed")).otherwise(single_item)),
        )
    )
    record = extract_text_fields(when(col("is_object"), col("text")), id_column)
    unreadable = when(~col("is_object"), nvl("text", lit("null")))
    return items.select(
        inline(array(record)), unreadable.alias("unreadable"), *other_columns
    )


def extract_batch_items(body: Column, parsed_body: Column) -> Column:
    """Return ``text`` and ``is_object`` for each element of the ``books`` array, or null if absent.

    ``parsed_body`` provides the JSON types, while the raw text preserves numbers of any length.
    """
    raw_items = from_json(body, "books array<string>", STRICT_JSON_OPTIONS)["books"]
    return _parse_array_items(
        raw_items, try_variant_get(parsed_body, "$.books", "variant")
    )


def _parse_array_items(raw_items: Column, parsed_array: Column) -> Column:
    elements = try_variant_get(parsed_array, "$", "array<variant>")
    return zip_with(
        elements,
        raw_items,
        lambda element, text: _build_item_struct(text, json_type(element) == "object"),
    )


def _build_item_struct(text: Column, is_object: Column) -> Column:
    return struct(text.alias("text"), is_object.eqNullSafe(True).alias("is_object"))


def extract_text_fields(record: Column, *leading_fields: str) -> Column:
    """Extract ``leading_fields`` and the book fields from a JSON object as strings."""
    field_names = dict.fromkeys([*leading_fields, *BOOK_RECORDS.types])
    return from_json(
        record,
        ", ".join(f"`{name}` string" for name in field_names),
        STRICT_JSON_OPTIONS,
    )


def get_record_errors(fields: Column) -> Column:
    """Return the :func:`validate_records` errors for a struct from :func:`extract_text_fields`."""
    return array_compact(
        array(
            [
                _numeric_field_error(name, fields[name], "string")
                for name in _NUMERIC_FIELDS
            ]
        )
    )


def _parse_number(raw_value: Column, dtype: str) -> Column:
    # Cast to double so that numbers of any length can be range-checked.
    return (strip(raw_value) if dtype == "string" else raw_value).try_cast("double")


def _numeric_field_error(name: str, raw_value: Column, dtype: str) -> Column:
    is_integer = _parse_number(raw_value, dtype) % 1 == 0
    if dtype in ("string", "boolean"):
        is_integer = strip(raw_value.cast("string")).rlike(r"^([+-]?[0-9]+(\.0+)?)?\z")
    in_range = _parse_number(raw_value, dtype).between(*VALID_RANGES[name])
    return when(~is_integer, f"{name}:not_whole").when(
        ~in_range, f"{name}:out_of_range"
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``errors``, ``is_valid`` and the original numeric values in ``raw``, and cast the fields.

    Every field is optional. Numbers must be integral, like ``320`` or ``320.0``, and within range,
    or they become null. Lists may be arrays or string-encoded lists. Other columns pass through.
    """
    missing_fields = {
        name: dtype
        for name, dtype in BOOK_RECORDS.types.items()
        if name not in records.columns
    }
    records = records.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing_fields.items()}
    )
    dtypes = dict(records.dtypes)

    def parse_numeric_field(name: str) -> Column:
        return _parse_number(col(name), dtypes[name])

    def get_field_error(name: str) -> Column:
        return _numeric_field_error(name, col(name), dtypes[name])

    def parse_list_field(name: str) -> Column:
        if dtypes[name] != "string":
            return empty_array_if_null(col(name).cast("array<string>"))
        # Skip from_json for single-quoted lists: they are never valid JSON, and failures are slow.
        as_json = when(
            ~col(name).startswith("['"),
            from_json(name, "array<string>", STRICT_JSON_OPTIONS),
        )
        return coalesce(as_json, decode_list_text(name))

    errors = list(map(get_field_error, _NUMERIC_FIELDS))
    if "unreadable" in dtypes:
        errors.append(when(isnotnull("unreadable"), UNREADABLE_ERROR))
    typed_columns = {
        name: col(name).cast(dtype) for name, dtype in BOOK_RECORDS.types.items()
    }
    typed_columns |= {
        name: when(
            isnull(get_field_error(name)), parse_numeric_field(name).try_cast("int")
        )
        for name in _NUMERIC_FIELDS
    }
    typed_columns |= {name: parse_list_field(name) for name in _LIST_FIELDS}
    raw = struct(*(col(name).cast("string").alias(name) for name in _NUMERIC_FIELDS))
    return (
        with_errors(records, errors).withColumn("raw", raw).withColumns(typed_columns)
    )
