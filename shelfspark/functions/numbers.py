"""Parse numbers and booleans. Invalid text yields null or false, never an error or NaN."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, lit, regexp_like, try_divide, when

from shelfspark.functions.text import strip

_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_integer_string(text: Column | str) -> Column:
    """Check whether the stripped text is an optionally signed integer of any length."""
    return strip(text).rlike(r"^[+-]?[0-9]+\z")


def parse_int(text: Column | str) -> Column:
    """Parse text as an int; null for ``12.0``, ``1,200`` and values that overflow an int."""
    return when(is_integer_string(text), strip(text).try_cast("int"))


def positive_or_null(number: Column) -> Column:
    """Replace non-positive numbers with null, since the sources use 0 and -1 for unknown."""
    return when(number > 0, number)


def page_count(text: Column | str) -> Column:
    """Parse a page count, returning null unless it is a positive integer."""
    return positive_or_null(parse_int(text))


def coerce_double(text: Column | str) -> Column:
    """Parse text as a double. Unlike a cast, returns null for ``nan``, ``inf`` and ``12d``."""
    stripped = strip(text)
    return when(stripped.rlike(_DECIMAL_PATTERN), stripped.try_cast("double"))


def coerce_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse text as an integer, also accepting forms such as ``320.0`` and ``1e3``."""
    double_value = coerce_double(text)
    integral_value = when(double_value % 1 == 0, double_value)
    return coalesce(strip(text).try_cast(data_type), integral_value.try_cast(data_type))


def coerce_flag(text: Column | str) -> Column:
    """Parse ``true`` (case-insensitive) or ``1`` as true; all else, including null, is false."""
    return coalesce(regexp_like(text, lit(r"(?i)^(true|1)\z")), lit(False))


def percent(part: Column, total: Column, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even; null if ``total`` is 0."""
    return bround(try_divide(part * 100.0, total), decimals)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
