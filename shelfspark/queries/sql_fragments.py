"""DuckDB expressions and subqueries shared by the ``_sql`` modules."""

WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

_QUOTED_PATTERN = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""
_LIST_PATTERN = rf"(?s){_QUOTED_PATTERN}|\[\s*(?:{_QUOTED_PATTERN}(?:\s*,\s*{_QUOTED_PATTERN})*\s*,?\s*)?\]"


def strip(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def digits(text: str) -> str:
    """Remove all non-digit characters."""
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def usable_isbn(text: str) -> str:
    """Trim an ISBN, returning null if it is empty or ``nan``."""
    return f"CASE WHEN lower({strip(text)}) NOT IN ('', 'nan') THEN {strip(text)} END"


def lenient_isbn(text: str) -> str:
    """Drop a trailing ``.0`` and keep only digits, returning null if none remain."""
    return "nullif(" + digits(rf"regexp_replace({strip(text)}, '\.0$', '')") + ", '')"


def valid_isbns(items: str) -> str:
    """Remove non-digit characters from each item and keep the 13-digit results."""
    cleaned = f"list_transform(coalesce({items}, []), lambda raw: {digits('raw')})"
    return f"list_filter({cleaned}, lambda kept: length(kept) = 13)"


def normalize(text: str) -> str:
    """Normalize a title or name for matching. DuckDB lacks NFKD, so ligatures are not handled."""
    unaccented = f"strip_accents(replace(lower(coalesce({text}, '')), chr(160), ' '))"
    ascii_only = rf"regexp_replace({unaccented}, '[^\x00-\x7f]', '', 'g')"
    return f"trim(regexp_replace({ascii_only}, '[^a-z0-9]+', ' ', 'g'))"


def has_value(text: str) -> str:
    """Check that a string is not null, blank or a missing-value marker."""
    return f"coalesce({strip(text)} NOT IN ('', '[]', 'nan', 'None'), false)"


def flag(text: str) -> str:
    """Parse ``true`` (case-insensitive) or ``1`` as true, and anything else as false."""
    return f"coalesce(lower({text}) IN ('true', '1'), false)"


def parse_full_date(text: str) -> str:
    """Parse a ``YYYY-MM-DD`` date, returning null for any other input."""
    is_iso_date = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {is_iso_date} THEN try_cast({text} AS DATE) END"


def year(text: str) -> str:
    """Extract the first four consecutive digits as a year."""
    return f"try_cast(regexp_extract({text}, '[0-9]{{4}}') AS INT)"


def parse_whole_number(text: str) -> str:
    """Parse an integer string as a double to avoid integer overflow."""
    is_integer = f"regexp_full_match({strip(text)}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN {strip(text)}::DOUBLE END"


def pages(text: str) -> str:
    """Parse a page count, returning null unless it is a positive integer."""
    return f"CASE WHEN {parse_whole_number(text)} > 0 THEN try_cast({parse_whole_number(text)} AS INT) END"


def percent(numerator: str, denominator: str, decimals: int) -> str:
    """Compute a percentage with half-even rounding."""
    scale = 10**decimals
    return f"round_even(({numerator}) * {100 * scale} / nullif({denominator}, 0), 0) / {scale}"


def parse_list_items(text: str) -> str:
    """Parse a serialized list into an array of strings."""
    return rf"""CASE
        WHEN NOT {has_value(text)} THEN []::VARCHAR[]
        WHEN NOT regexp_full_match({strip(text)}, '{_LIST_PATTERN}') THEN [{strip(text)}]
        ELSE list_transform(regexp_extract_all({text}, '(?s){_QUOTED_PATTERN}'), lambda quoted:
            coalesce(array_to_string(list_transform(
                regexp_extract_all(quoted[2:-2], '(?s)\\x..|\\u....|\\U........|\\.|.'),
                lambda piece: CASE
                    WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INT)
                    WHEN length(piece) = 2
                        THEN translate(piece[2], 'nrt', chr(10) || chr(13) || chr(9))
                    ELSE piece END), ''), ''))
        END"""


def clean_items(items: str) -> str:
    """Trim each item and drop null or blank items."""
    stripped = f"list_transform(coalesce({items}, []), lambda raw: {strip('raw')})"
    return f"list_filter({stripped}, lambda kept: kept <> '')"


def leaks(tag: str) -> str:
    """Check whether a subject tag causes target leakage."""
    return f"regexp_matches(lower({tag}), 'list:|best ?seller')"


def class_label() -> str:
    """Map ``is_bestseller`` to its class name."""
    return "if(is_bestseller = 1, 'positive_bestseller', 'negative_non_bestseller')"
