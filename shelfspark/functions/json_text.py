"""Strict JSON handling: split file contents into values, parse them and detect their types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    right,
    rtrim,
    schema_of_variant,
    split,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Within a value, a closing bracket at line end is followed only by a comma or a closing bracket.
_VALUE_BOUNDARY_PATTERN = r"(?<=[}\]])[ \t\r]*+\n\s*+(?![,}\]])"

# Matches a line that looks like a complete object, or everything up to the next line starting one.
_OBJECT_LINE_OR_FRAGMENT_PATTERN = r"(?md)^\{.*\}[ \t\r]*$|(?s:\S.*?)(?=\n\{|\z)"


def split_json_values(text: Column | str) -> Column:
    """Split text at unambiguous JSON value boundaries. Well-formed values are never split."""
    return split(ltrim(text, lit("\ufeff")), _VALUE_BOUNDARY_PATTERN)


def ends_with_bracket(lines: Column) -> Column:
    """Check whether a block of complete lines ends in a closing bracket, which may end a value."""
    return right(rtrim(lines, lit(" \t\r\n")), lit(1)).isin("}", "]")


def is_continuation(lines: Column) -> Column:
    """Check for a leading comma or closing bracket, which can continue but not start a value."""
    return lines.rlike(r"\A\s*+[,}\]]")


def salvage(text: Column) -> Column:
    """Split invalid multiline JSON to isolate corrupt records; otherwise return ``[text]``."""
    fragments = regexp_extract_all(text, lit(_OBJECT_LINE_OR_FRAGMENT_PATTERN), 0)
    return when(text.contains("\n") & parsed(text).isNull(), fragments).otherwise(
        array(text)
    )


def parsed(text: Column | str) -> Column:
    """Parse text as a ``variant``; null unless it is exactly one value with no duplicate keys."""
    # Spark ignores text after the first value. Append a sentinel to verify all input was consumed.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def unwrap(pair: Column) -> Column:
        is_single_value = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(is_single_value, variant_get(pair, "$[0]", "variant"))

    return get(transform(array(wrapped), unwrap), 0)


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: object, array, string, number, boolean or null."""

    def to_json_type(schema: Column) -> Column:
        type_name = lower(substring_index(schema, "<", 1))
        return (
            when(type_name.isin("object", "array", "string", "boolean"), type_name)
            .when(type_name == "void", "null")
            .when(type_name.isNotNull(), "number")
        )

    return get(transform(array(schema_of_variant(value)), to_json_type), 0)
