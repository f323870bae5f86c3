"""ISBN normalization.

Raw ISBNs may be hyphenated, padded, or end in ``.0`` after being parsed as numbers. Each use case
needs a different level of cleanup and has its own function. None validates the check digit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    regexp_replace,
    replace,
    transform,
    when,
)

from shelfspark.functions.text import null_if_empty, strip

# Placeholder values for a missing ISBN-10.
_ISBN10_PLACEHOLDERS = ("nan", "None", "0")


def digits(text: Column | str) -> Column:
    """Remove all non-digit characters."""
    return regexp_replace(text, "[^0-9]+", "")


def usable_isbn(isbn: Column | str) -> Column:
    """Return the stripped ISBN, or null if empty or ``nan``. Used to identify listed books."""
    stripped = strip(isbn)
    return when(~stripped.rlike(r"(?i)^(nan)?\z"), stripped)


def lenient_isbn(isbn: Column | str) -> Column:
    """Build the analysis join key: drop a trailing ``.0`` and non-digits, with no length check."""
    return null_if_empty(regexp_replace(strip(isbn), r"\.0\z|[^0-9]", ""))


def strict_isbn(isbn: Column | str) -> Column:
    """Return the digits if there are exactly 13, else null. Used for blocklists and sampling."""
    isbn_digits = digits(isbn)
    return when(length(isbn_digits) == 13, isbn_digits)


def isbn_join_key(isbn: Column | str) -> Column:
    """Build the cleaning join key: the usable ISBN with every ``.0`` removed and hyphens kept."""
    return usable_isbn(replace(isbn, lit(".0")))


def catalog_isbn(isbn: Column | str) -> Column:
    """Build the catalog volume lookup key by removing hyphens and padding; null if empty."""
    return null_if_empty(strip(replace(isbn, lit("-"))))


def repaired_isbn10(isbn: Column | str) -> Column:
    """Remove a trailing ``.0`` from an ISBN-10 and replace placeholders with null."""
    repaired = regexp_replace(isbn, r"\.0\z", "")
    return when(~repaired.isin(*_ISBN10_PLACEHOLDERS), repaired)


def strict_isbns(isbns: Column | str) -> Column:
    """Return the elements that pass :func:`strict_isbn`, as digits and in order. Never null."""
    valid = F.filter(transform(isbns, digits), lambda isbn: length(isbn) == 13)
    return coalesce(valid, array())
