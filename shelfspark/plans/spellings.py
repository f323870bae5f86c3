"""Generate title and author variants for fuzzy matching, each with a relevance penalty.

A *variant* is a row with a series ``number``, a normalized ``title`` and author ``name``, their
combined ``penalty``, and a ``shortened`` bitmask recording which of the two were shortened.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    get,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfspark.functions.literals import lookup
from shelfspark.functions.text import fold_accents

# Points deducted from a relevance score of 100 for each kind of inexact match.
NOTE_DROPPED_PENALTY = 5
ARTICLE_DROPPED_PENALTY = 5
SUBTITLE_DROPPED_PENALTY = 15
CO_AUTHOR_PENALTY = 3
INITIAL_ONLY_PENALTY = 8
AUTHOR_UNKNOWN_PENALTY = 40

_TITLE_SHORTENED, _NAME_SHORTENED = 1, 2

# Series numbers written as Roman numerals or words.
_ROMAN_UNITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_NUMERALS = [
    "x" * (number // 10) + _ROMAN_UNITS[number % 10] for number in range(1, 40)
]
_CARDINALS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen twenty"
).split()
_ORDINALS = (
    "first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth"
).split()
_WORD_TO_NUMBER = {
    word: str(number)
    for words in (_ROMAN_NUMERALS, _CARDINALS, _ORDINALS)
    for number, word in enumerate(words, start=1)
}

_NUMERAL_PATTERN = r"[0-9]{1,3}|(?=[ivx])x{0,3}(?:ix|iv|v?i{0,3})"
_NUMBER_PATTERN = "|".join([*_CARDINALS, _NUMERAL_PATTERN])
_LABEL_PATTERN = "(?:book|vol|volume|part)"

# Matches "Book Two", "No. 2", "The Second Book" and "2nd Part", but not "No One".
_LABELED_NUMBER_PATTERN = (
    rf"(?U)(?:\b{_LABEL_PATTERN}\b\W*({_NUMBER_PATTERN})|(?:\bno\b\W*|#)({_NUMERAL_PATTERN})"
    rf"|\b(?:the\s+)?(?:({'|'.join(_ORDINALS)})|([0-9]{{1,3}})(?:st|nd|rd|th))\s+{_LABEL_PATTERN})(?<=\w)\b"
)
_TRAILING_NUMBER_PATTERN = (
    rf"(?U)(?<=\w)[^\w']*\s({_NUMBER_PATTERN})(?<=\w)(?=\W*(?::|\z))"
)

# Matches bracketed notes and generic subtitles such as ": A Novel".
_NOTE_PATTERN = r"(?U)\([^()]*\)|\[[^\[\]]*\]|:\s*an?\s+(?:novel|novella|memoir|thriller|mystery)(?=\W*\z)"
_SUBTITLE_SEPARATOR_PATTERN = r"(?U):|\s[-–—]\s"
_ARTICLE_PATTERN = r"(?U)^\W*(?:the|an?)\s"

# Requires exactly one comma with a single word on one side of it: matches "Doe, Jo", but not
# "Gil Moe, Hal Roe", which is two authors.
_SURNAME_FIRST_PATTERN = r"(?sU)^\s*(?:([^,\s]+)\s*,([^,]+)|([^,]+),\s*([^,\s]+)\s*)\z"
_AUTHOR_SEPARATOR_PATTERN = r"(?U)\s(?:and|with)\s|;"


def generate_book_variants(books: DataFrame) -> DataFrame:
    """Generate the variants of each ``book``. Books without an author get an empty name."""
    normalized = _fold_case_and_accents(
        books.withColumnRenamed("author", "credits"), "title", "credits"
    )
    variants = _with_title_parts(normalized).select(
        "book",
        "number",
        _title_variants().alias("titles"),
        _name_variants().alias("names"),
    )
    unknown_author = array(_form(lit(""), AUTHOR_UNKNOWN_PENALTY))
    names = when(size("names") == 0, unknown_author).otherwise(col("names"))
    return _explode_variant_pairs(variants.withColumn("names", names))


def generate_volume_variants(catalog: DataFrame) -> DataFrame:
    """Generate variants of the top-ranked volume for each title, subtitle and author list.

    Each title variant is also paired with an empty author name.
    """
    authors = array_join("volume_info.authors", ";").alias("credits")
    deduplicated = catalog.groupBy(
        "volume_info.title", "volume_info.subtitle", authors
    ).agg(F.min(struct("hit_rank", "volume_id")).alias("first"))
    subtitle = _keep_alphanumeric(
        regexp_replace("subtitle", _LABELED_NUMBER_PATTERN, "")
    )
    full_title = _form(concat(array_join("parts", ""), subtitle), col("noted"))
    variants = _with_title_parts(
        _fold_case_and_accents(deduplicated, "title", "subtitle", "credits")
    ).select(
        "first.*",
        "number",
        array_append(_title_variants(), when(col("subtitle") != "", full_title)).alias(
            "titles"
        ),
        array_append(_name_variants(), _form(lit(""), 0)).alias("names"),
    )
    return _explode_variant_pairs(
        variants.withColumn("first_author", xxhash64(get("names.text", 0)))
    )


def _explode_variant_pairs(variants: DataFrame) -> DataFrame:
    pairs = (
        variants.withColumn("title", explode_outer("titles"))
        .filter("title.text <> ''")
        .withColumn("name", explode_outer("names"))
    )
    return pairs.selectExpr(
        *variants.drop("titles", "names").columns,
        "title.text AS title",
        "name.text AS name",
        "name.text <> '' AS is_named",
        "title.penalty + name.penalty AS penalty",
        "title.shortened | name.shortened AS shortened",
    )


def _form(text: Column, penalty: Column | int, shortened: Column | int = 0) -> Column:
    fields = {"text": text, "penalty": penalty, "shortened": shortened}
    return struct([lit(value).alias(name) for name, value in fields.items()])


def _with_title_parts(df: DataFrame) -> DataFrame:
    """Add the series ``number`` from the title or subtitle (default 1) and the title's ``parts``.

    The title is split on subtitle separators. ``noted`` is the penalty for any notes removed from
    the parts, and ``article`` is the leading article, if any.
    """
    unlabeled_title = regexp_replace("title", _LABELED_NUMBER_PATTERN, "")
    df = df.withColumn("unlabelled", unlabeled_title).withColumn(
        "plain",
        regexp_replace(
            regexp_replace("unlabelled", _NOTE_PATTERN, " "), _NOTE_PATTERN, " "
        ),
    )
    title_columns = [name for name in ("title", "subtitle") if name in df.columns]
    series_label = coalesce(
        *(regexp_substr(name, lit(_LABELED_NUMBER_PATTERN)) for name in title_columns)
    )
    df = df.withColumn(
        "labelled", regexp_replace(series_label, _LABELED_NUMBER_PATTERN, "$1$2$3$4")
    )
    trailing = nullif(regexp_extract("plain", _TRAILING_NUMBER_PATTERN, 1), lit(""))
    df = df.withColumns(
        {
            "labelled": _parse_numeral(col("labelled")),
            "trailing": _parse_numeral(trailing),
        }
    )
    # In "Area 51: Book 2", the unlabeled number is part of the title.
    is_part_of_title = col("trailing") != col("labelled")
    base_title = when(is_part_of_title, col("plain")).otherwise(
        regexp_replace("plain", _TRAILING_NUMBER_PATTERN, "")
    )
    parts = split(base_title, _SUBTITLE_SEPARATOR_PATTERN)
    has_note = _keep_alphanumeric("plain") != _keep_alphanumeric("unlabelled")
    return df.withColumns(
        {
            "number": coalesce("labelled", "trailing", lit(1)),
            "parts": array_remove(transform(parts, _keep_alphanumeric), ""),
            "noted": when(has_note, NOTE_DROPPED_PENALTY).otherwise(0),
            "article": _keep_alphanumeric(regexp_extract("plain", _ARTICLE_PATTERN, 0)),
        }
    )


def _parse_numeral(numeral: Column) -> Column:
    return coalesce(lookup(_WORD_TO_NUMBER, numeral), numeral).try_cast("int")


def _title_variants() -> Column:
    """Return each prefix of ``parts``, with and without the article, plus the title with notes."""

    def build_prefix_variants(_: Column, end_index: Column) -> Column:
        text = array_join(F.slice("parts", 1, end_index + 1), "")
        is_truncated = end_index + 1 < size("parts")
        penalty = col("noted") + when(is_truncated, SUBTITLE_DROPPED_PENALTY).otherwise(
            0
        )
        shortened = when(is_truncated, _TITLE_SHORTENED).otherwise(0)
        without_article = _form(
            substr(text, length("article") + 1),
            penalty + ARTICLE_DROPPED_PENALTY,
            shortened,
        )
        return array(
            _form(text, penalty, shortened), when(col("article") != "", without_article)
        )

    with_notes = when(col("noted") > 0, _form(_keep_alphanumeric("unlabelled"), 0))
    return array_append(flatten(transform("parts", build_prefix_variants)), with_notes)


def _name_variants() -> Column:
    """Return the full-name and initial-plus-surname variants of each author."""

    def split_authors(credit: Column) -> Column:
        return split(regexp_replace(credit, _SURNAME_FIRST_PATTERN, "$2$4 $1$3"), ",")

    def build_author_variants(author: Column, index: Column) -> Column:
        full_name = _keep_alphanumeric(author)
        short_name = _keep_alphanumeric(
            regexp_replace(author, r"(?sU)^\W*(\w).*\s(\S*\w)\W*\z", "$1$2")
        )
        penalty = when(index == 0, 0).otherwise(CO_AUTHOR_PENALTY)
        abbreviated = when(
            short_name != full_name,
            _form(short_name, penalty + INITIAL_ONLY_PENALTY, _NAME_SHORTENED),
        )
        return array_compact(array(_form(full_name, penalty), abbreviated))

    authors = flatten(
        transform(split("credits", _AUTHOR_SEPARATOR_PATTERN), split_authors)
    )
    return flatten(
        transform(
            F.filter(authors, lambda author: _keep_alphanumeric(author) != ""),
            build_author_variants,
        )
    )


def _fold_case_and_accents(df: DataFrame, *text_columns: str) -> DataFrame:
    """Lowercase columns and strip accents. Unlike exact-match keys, they keep non-Latin scripts."""

    def normalize_text(text: str) -> Column:
        lowered = replace(lower(coalesce(text, lit(""))), lit("&"), lit(" and "))
        transliterated = replace(
            translate(fold_accents(lowered), "øłđ", "old"), lit("ß"), lit("ss")
        )
        without_diacritics = regexp_replace(transliterated, r"\p{M}+", "")
        return when(octet_length(text) == length(text), lowered).otherwise(
            without_diacritics
        )

    return df.withColumns({column: normalize_text(column) for column in text_columns})


def _keep_alphanumeric(text: Column | str) -> Column:
    return regexp_replace(text, r"[^\p{L}\p{N}]+", "")
