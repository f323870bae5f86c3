"""Parse, clean and serialize the string arrays found in CSV cells and form input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    get,
    length,
    lit,
    lpad,
    regexp_extract_all,
    split,
    substring,
    to_json,
    transform,
    unhex,
    when,
)

from shelfspark.functions.literals import lookup
from shelfspark.functions.text import MISSING_MARKERS, strip

# Escape sequences in serialized lists, mapped to the characters they represent.
_ESCAPES = {
    r"\\": "\\",
    r"\'": "'",
    r"\"": '"',
    r"\b": "\b",
    r"\f": "\f",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
}

# Matches \xHH, \uHHHH or \UHHHHHHHH, excluding surrogates and code points above U+10FFFF.
_CODE_POINT_PATTERN = (
    r"\\(?:x\p{XDigit}{2}"
    r"|(?:u|U0000)(?![dD][89a-fA-F])\p{XDigit}{4}"
    r"|U00(?:0[1-9a-fA-F]|10)\p{XDigit}{4})"
)

# The quantifiers are possessive so that Java loops instead of recursing once per item.
_QUOTED_STRING_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_OR_STRING_PATTERN = rf"(?sU)^(?:\[\s*+(?:{_QUOTED_STRING_PATTERN}\s*+(?:,\s*+|(?=\])))*+\]|{_QUOTED_STRING_PATTERN})\z"


def decode_list_text(text: Column | str) -> Column:
    """Parse a serialized list such as ``['a', "b's"]`` into an array. Never null.

    Missing-value markers yield an empty array and a single quoted string yields one item. Any other
    text, such as a truncated list, is preserved as a single item.
    """
    text = coalesce(strip(text), lit(""))
    quoted = regexp_extract_all(text, lit(f"(?s){_QUOTED_STRING_PATTERN}"), 0)
    return (
        when(text.isin(*MISSING_MARKERS), array())
        .when(~text.rlike(_LIST_OR_STRING_PATTERN), array(text))
        .when(text.contains("\\"), transform(quoted, _unquote))
        .otherwise(regexp_extract_all(text, lit(r"""(?s)(['"])(.*?)\1"""), 2))
    )


def _unquote(quoted: Column) -> Column:
    inner = substring(quoted, 2, length(quoted) - 2)
    tokens = regexp_extract_all(inner, lit(rf"(?s)[^\\]+|{_CODE_POINT_PATTERN}|\\."), 0)
    return array_join(transform(tokens, _unescape), "")


def _unescape(piece: Column) -> Column:
    # Prepend a byte order mark (BOM) so that an escaped U+FEFF is not consumed as one.
    utf32 = unhex(concat(lit("0000FEFF"), lpad(substring(piece, 3, 8), 8, "0")))
    decoded = when(piece.rlike(f"^{_CODE_POINT_PATTERN}"), decode(utf32, "UTF-32"))
    return coalesce(decoded, lookup(_ESCAPES, piece), piece)


def encode_list_text(items: Column | str) -> Column:
    """Serialize an array for :func:`decode_list_text`; null items become empty strings."""
    return to_json(transform(items, lambda item: coalesce(item, lit(""))))


def empty_array_if_null(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(items, array())


def clean_items(items: Column | str) -> Column:
    """Strip each item and drop null and blank items. Never null."""
    return F.filter(
        transform(empty_array_if_null(items), strip), lambda item: item != ""
    )


def split_comma_list(text: Column | str) -> Column:
    """Split comma-separated text into stripped, non-blank items. Never null."""
    return clean_items(split(text, ","))


def first_or_default(items: Column | str, default: str) -> Column:
    """Return the first item unchanged, or ``default`` if it is missing or blank."""
    first = get(items, 0)
    return when(strip(first) != "", first).otherwise(default)
