"""Detect label leakage and series membership in subject tags."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, size, when

from shelfspark.functions.lists import clean_items, empty_array_if_null

# Tags containing any of these terms leak the label by revealing that the book was listed.
LABEL_LEAKAGE_TERMS = ("list:", "bestseller", "best seller")

# Tags containing any of these terms suggest that the work belongs to a series.
SERIES_TERMS = ("series", "book 1", "book 2", "volume", "trilogy")


def has_label_leakage(
    tag: Column, terms: Sequence[str] = LABEL_LEAKAGE_TERMS
) -> Column:
    """Check whether the tag contains any of the terms as a case-insensitive literal substring."""
    pattern = "|".join(re.escape(term.lower()) for term in terms if term)
    return lower(tag).rlike(pattern or "(?!)")


def safe_subjects(
    subjects: Column | str, terms: Sequence[str] = LABEL_LEAKAGE_TERMS
) -> Column:
    """Strip tags and drop blank or label-leaking ones, preserving order and duplicates."""
    return F.filter(clean_items(subjects), lambda tag: ~has_label_leakage(tag, terms))


def series_names(series: Column | str, subjects: Column | str) -> Column:
    """Return a work's series entries, falling back to tags that suggest a series. Never null."""
    series = empty_array_if_null(series)
    series_tags = F.filter(
        empty_array_if_null(subjects),
        lambda tag: tag.rlike("(?i)" + "|".join(SERIES_TERMS))
        & ~tag.rlike("(?i)^list:"),
    )
    return when(size(series) > 0, series).otherwise(series_tags)
