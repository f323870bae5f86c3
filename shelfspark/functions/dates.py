"""Column expressions for mixed-precision dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_substr,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def full_date(text: Column) -> Column:
    """Parse an exact ``yyyy-MM-dd`` date. Return null for invalid dates, including bare years."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def first_year(text: Column | str) -> Column:
    """Extract the first four consecutive digits as a year, or null if there is no match."""
    return regexp_substr(text, lit("[0-9]{4}")).cast("int")


def decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - pmod(year, 10)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
