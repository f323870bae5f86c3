"""Cleaning and comparing free text."""

import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    exists,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_replace,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

from shelfspark.functions.literals import constant, lookup

# Characters with the Unicode White_Space property. Spark's trim removes only the ASCII space.
WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# String representations of missing values after a CSV round trip.
MISSING_MARKERS = ("", "[]", "nan", "None")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def strip_or_default(text: Column | str, default: str) -> Column:
    """Return the stripped text, or ``default`` if it is null or blank."""
    return coalesce(null_if_empty(strip(text)), lit(default))


def has_value(text: Column | str) -> Column:
    """Return false for null, blank text or a missing-value marker, and true otherwise."""
    return coalesce(~strip(text).isin(*MISSING_MARKERS), lit(False))


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words; 0 for null."""
    return coalesce(regexp_count(text, lit(r"(?U)\S+")), lit(0))


def contains_any(column: str, phrases: Iterable[str]) -> Column:
    """Check whether the column contains any of the phrases as a case-sensitive substring."""
    terms = constant(list(phrases), "array<string>")
    # Wrap the column in an array so that it is evaluated once instead of once per phrase.
    return exists(
        array(column), lambda text: exists(terms, lambda term: text.contains(term))
    )


def slug(text: Column | str, max_length: int = 60) -> Column:
    """Build a lowercase slug of letters, numbers and underscores; ``unknown`` if it is empty."""
    words = regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "_")
    truncated = substring(btrim(words, lit("_")), 1, max_length)
    return coalesce(null_if_empty(truncated), lit("unknown"))


def normalize(text: Column | str) -> Column:
    """Build a match key for titles and names: ``"Café  Noir!"`` becomes ``"cafe noir"``.

    Lowercases the text, applies NFKD decomposition, removes non-ASCII characters and replaces each
    run of non-alphanumeric characters with a space. Null becomes an empty string.
    """
    lowered = lower(coalesce(text, lit("")))
    ascii_only = when(octet_length(text) == length(text), lowered).otherwise(
        regexp_replace(fold_accents(lowered), r"[^\x00-\x7F]+", "")
    )
    return trim(regexp_replace(ascii_only, "[^a-z0-9]+", " "))


def fold_accents(text: Column) -> Column:
    """Map each character to the ASCII part of its NFKD form, if any: ``é`` becomes ``e``.

    Spark has no Unicode normalization, so the mappings come from Python's ``unicodedata``. Text is
    split into characters only in the rare case of a multi-character expansion, like ``ﬁ``.
    """
    single_char, multi_char = _build_ascii_decompositions()
    has_ligature = length(translate(text, "".join(multi_char), "")) < length(text)
    expanded_chars = transform(
        split(text, ""), lambda char: coalesce(lookup(multi_char, char), char)
    )
    expanded = when(has_ligature, array_join(expanded_chars, "")).otherwise(text)
    return translate(expanded, "".join(single_char), "".join(single_char.values()))


@cache
def _build_ascii_decompositions() -> tuple[dict[str, str], dict[str, str]]:
    """Build the single-character and multi-character ASCII decomposition maps."""
    single_char, multi_char = {}, {}
    # No character beyond the first two Unicode planes decomposes into ASCII.
    for char in filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000))):
        if ascii_form := "".join(
            filter(str.isascii, unicodedata.normalize("NFKD", char))
        ):
            (single_char if len(ascii_form) == 1 else multi_char)[char] = ascii_form
    return single_char, multi_char
