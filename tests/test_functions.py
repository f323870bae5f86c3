"""Edge case tests for column expressions. All dirty and malformed inputs are synthetic."""

import random
import re
import unicodedata
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from shelfspark.functions import dates, isbn, lists, numbers, subjects, text
from shelfspark.functions.literals import is_one_of
from tests.support import make_df


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = make_df(
            spark,
            f"n int, value {data_type}",
            ({"n": n, "value": value} for n, value in enumerate(values)),
        )
        return [
            result
            for _, result in sorted(df.select("n", function(col("value"))).collect())
        ]

    return evaluate


EXAMPLES = {
    text.strip: {
        "\t a\xa0b\u3000\n": "a\xa0b",
        "\u200ba": "\u200ba",
        " ": "",
        None: None,
    },
    text.has_value: {
        "0": True,
        "NaN": True,
        " [] ": False,
        "nan": False,
        "\xa0": False,
        None: False,
    },
    text.word_count: {"a\xa0b\tc\n d": 4, "it's": 1, "  ": 0, None: 0},
    text.slug: {
        "Sci-Fi & Fantasy": "sci_fi_fantasy",
        "Café": "café",
        "!!!": "unknown",
        "x" * 70: "x" * 60,
    },
    text.normalize: {
        "Café  Noir!": "cafe noir",
        "It's": "it s",
        "It’s": "its",
        "Straße": "strae",
        "Мир": "",
        None: "",
    },
    isbn.usable_isbn: {
        " 970-1 ": "970-1",
        " NaN": None,
        "": None,
        "None": "None",
        "nana": "nana",
    },
    isbn.lenient_isbn: {
        " 9700000000001.0 ": "9700000000001",
        "970-0": "9700",
        "1.0.0": "10",
        "abc": None,
    },
    isbn.strict_isbn: {
        "970-0000000001": "9700000000001",
        "9700000000001.0": None,
        "0123456789": None,
    },
    isbn.isbn_join_key: {
        " 970-1.0 ": "970-1",
        "1.02.0": "12",
        "nan.0": None,
        ".0": None,
    },
    isbn.catalog_isbn: {"- 970-1 ": "9701", "-": None},
    isbn.repaired_isbn10: {
        "123456789.0": "123456789",
        "0.0": None,
        "None": None,
        " 0": " 0",
        "1.0\n": "1.0\n",
    },
    numbers.page_count: {
        " +320 ": 320,
        "007": 7,
        "0": None,
        "-1": None,
        "31.5": None,
        "2147483648": None,
        "٣": None,
    },
    numbers.coerce_integer: {
        "320.0": 320,
        " -1 ": -1,
        "31.5": None,
        "n/a": None,
        "nan": None,
        "": None,
    },
    numbers.coerce_double: {
        "4.5": 4.5,
        "1e2": 100.0,
        "nan": None,
        "inf": None,
        "12d": None,
    },
    numbers.coerce_flag: {
        "TRUE": True,
        "1": True,
        "yes": False,
        "1.0": False,
        " true": False,
        None: False,
    },
    dates.first_year: {
        "2024-08-27": 2024,
        "14 april 1981": 1981,
        "123456": 1234,
        "19??": None,
    },
    dates.full_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024": None,
        "2024-1-1": None,
        "0000-01-01": None,
    },
    lists.split_comma_list: {" a, ,b\xa0,a,": ["a", "b", "a"], "": [], None: []},
    lists.decode_list_text: {
        None: [],
        " None ": [],
        "[ ]": [],
        """["Child's", 'x, [y]' ,]""": ["Child's", "x, [y]"],
        "[' a ', '']": [" a ", ""],
        "'lone'": ["lone"],
        r"['\\n', '\n', '\xa0Ж\U0001f600', '\ufeff']": [
            "\\n",
            "\n",
            "\xa0Ж😀",
            "\ufeff",
        ],
        r"['\d', '\ud800']": ["\\d", "\\ud800"],
        " ['cut', 'of": ["['cut', 'of"],
        "['a' 'b']": ["['a' 'b']"],
        "['a',, 'b']": ["['a',, 'b']"],
        "[,]": ["[,]"],
        "[1, 2]": ["[1, 2]"],
        "'a', 'b'": ["'a', 'b'"],
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(apply, function):
    examples = EXAMPLES[function]
    assert dict(zip(examples, apply(function, examples))) == examples


def test_normalize_matches_unicodedata_reference(apply):
    assigned_chars = [
        char
        for char in map(chr, range(1, 0x30000))
        if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    texts = [
        "x".join(assigned_chars[start : start + 40])
        for start in range(0, len(assigned_chars), 40)
    ]

    def normalize_in_python(value: str) -> str:
        ascii_text = "".join(
            filter(str.isascii, unicodedata.normalize("NFKD", value.lower()))
        )
        return " ".join(re.findall("[a-z0-9]+", ascii_text))

    assert apply(text.normalize, texts) == list(map(normalize_in_python, texts))


@pytest.fixture(scope="module")
def random_lists():
    rng = random.Random(3)
    alphabet = "ab ,[]'\"\\\n\r\t\x00\x08\x0c\xa0\u2028é😀\U000e0001xuU0"
    samples = [
        [
            "".join(rng.choices(alphabet, k=rng.randrange(8)))
            for _ in range(rng.randrange(5))
        ]
        for _ in range(1000)
    ]
    return [*samples, [f"it's \\ {index}" for index in range(20_000)], ["\\" * 50_000]]


def test_decode_list_text_parses_python_repr(apply, random_lists):
    assert apply(lists.decode_list_text, map(repr, random_lists)) == random_lists


def test_list_text_round_trip(apply, random_lists):
    encoded = apply(lists.encode_list_text, random_lists, "array<string>")
    assert apply(lists.decode_list_text, encoded) == random_lists


def test_first_or_default_preserves_whitespace_and_defaults_when_blank(apply):
    first_items = apply(
        lambda items: lists.first_or_default(items, "?"),
        [[" a"], ["\t", "b"], [None], [], None],
        "array<string>",
    )
    assert first_items == [" a", "?", "?", "?", "?"]


def test_strict_isbns_preserves_order(apply):
    inputs = [["12", None, "970-0000000002", "9700000000001"], None]
    valid_isbns = apply(isbn.strict_isbns, inputs, "array<string>")
    assert valid_isbns == [["9700000000002", "9700000000001"], []]


def test_safe_subjects_removes_label_leaking_tags(apply):
    tags = [
        "LIST:x=1",
        "a wishlist: y",
        "Best Sellers",
        "best-seller",
        " Cats ",
        "Cats",
        "",
        None,
    ]
    (safe_tags,) = apply(subjects.safe_subjects, [tags], "array<string>")
    assert safe_tags == ["best-seller", "Cats", "Cats"]


def test_literals_are_safe_from_sql_injection(apply):
    unsafe_values = ["it's", "\\", "${env:HOME}", "') OR true --", "%", "é"]
    inputs = [*unsafe_values, "plain"]
    assert apply(lambda _: is_one_of("value", unsafe_values), inputs) == [True] * 6 + [
        False
    ]
    assert apply(lambda _: text.contains_any("value", unsafe_values), inputs) == [
        True
    ] * 6 + [False]
    assert apply(lambda _: is_one_of("value", []), ["a"]) == [False]
    assert apply(lambda _: text.contains_any("value", []), ["a"]) == [False]


def test_percent_rounds_half_to_even(apply):
    percents = apply(
        lambda numerator: numbers.percent(numerator, lit(4000), 2), [1, 3, 107], "int"
    )
    assert percents == [0.02, 0.08, 2.68]


def test_utc_day_ignores_session_time_zone(apply, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2026, 3, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert apply(dates.utc_day, timestamps, "timestamp") == [
        date(2026, 3, 1),
        date(1969, 12, 31),
    ]
