"""Test prefix token counts against encoding each prefix with the reference tokenizer."""

import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.errors import InputError
from shelfspark.llm import queries, token_counts
from shelfspark.llm.prefix_bpe import PrefixCounter
from shelfspark.llm.vocabulary import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    load_reference_encoder,
    read_stored_texts,
    to_sorted_tuples,
    with_clashing_columns,
)

FRAGMENTS = [
    *"aaeinrst'.,!-=01 é日😀",
    *("the", "ing", "'re", "'ll", "'ve", "'s", "....", "<|endoftext|>", "<|end", "|>"),
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x85",
        "\x1c",
        "\N{EM SPACE}",
        "\0",
    ),
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def counter(path):
    return PrefixCounter(Path(path).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def encode():
    return load_reference_encoder(queries.COUNTING_TOKENIZER)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        max_size=4,
    )
)
def test_prefix_counts_match_encoding_each_prefix(counter, encode, texts):
    expected = [
        [len(encode(text[:end])) for end in range(len(text) + 1)] for text in texts
    ]
    assert [counts.tolist() for counts in counter.counts(texts)] == expected


def test_counts_match_reference_across_unicode_planes(counter, encode):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 29),
        *range(0xE000, sys.maxunicode, 29),
    ]
    texts = [
        f"the{chr(code_point)}'s 12{chr(code_point)}34" for code_point in code_points
    ]
    assert [counts[-1] for counts in counter.counts(texts)] == [
        len(encode(t)) for t in texts
    ]


@pytest.mark.parametrize("unit", ["a", "=", " ", "ab", "0"])
def test_counts_match_reference_for_long_repeated_sequences(counter, encode, unit):
    [counts] = counter.counts([text := unit * 20_001])
    assert [counts[end] for end in (777, -1)] == [
        len(encode(text[:777])),
        len(encode(text)),
    ]


def test_query_matches_reference_tokenizer(spark, small, encode):
    texts = read_stored_texts(small)
    rows = queries.prefix_token_counts(spark, small).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        n_tokens = len(encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            n_tokens,
            n_tokens > 1024,
        )
        if row.over_limit:
            cutoff = row.fitting_chars
            assert len(encode(text[:cutoff])) <= 1024 < len(encode(text[: cutoff + 1]))
        else:
            assert row.fitting_chars == len(text)


def test_stored_counts_support_truncation_and_prefix_lookups(spark, path, encode):
    text = "the international 😀"
    assert len(encode(text[:16])) > len(encode(text[:17])) == 2
    counts_df = token_counts.with_prefix_counts(
        documents(spark, [(1, text), (2, ""), (3, None)]), path
    )
    result = counts_df.select(
        "doc_id",
        token_counts.truncate_to_token_budget(2),
        token_counts.truncate_to_token_budget(0),
        token_counts.tokens_in_prefix(16),
        token_counts.tokens_in_prefix(999),
    )
    assert to_sorted_tuples(result) == [
        (1, "the international", "", len(encode(text[:16])), len(encode(text))),
        (2, "", "", 0, 0),
        (3, None, None, 0, 0),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, path, encode):
    counts_df = token_counts.count_tokens(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), path, 9
    )
    expected = [
        (i, len((text or "").encode()), len(encode(text))) for i, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(counts_df.drop("fitting_chars")) == sort_null_safe(expected)
    assert token_counts.count_tokens(documents(spark, []), path, 9).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(InputError, match="byte-level"):
        token_counts.count_tokens(
            documents(spark, []), tokenizer_path(queries.PACKING_TOKENIZER), 9
        )
