"""Sequence packing tests, using the tokenizer library's full-text encoding as the reference."""

from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm import packing, queries
from shelfspark.llm.encoding import Encoder
from shelfspark.llm.vocabulary import broadcast_tokenizer, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    load_reference_encoder,
    generate_text,
    read_stored_texts,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import assert_scalable_plan

FRAGMENTS = [
    *"aBe'.,!1 ΣİéK日\n\xa0\x1c",
    "\N{COMBINING ACUTE ACCENT}",
    "'s",
    "<|endoftext|>",
]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def encoders(spark):
    definition = broadcast_tokenizer(
        spark, tokenizer_path(queries.PACKING_TOKENIZER)
    ).value
    return Encoder(definition), load_reference_encoder(queries.PACKING_TOKENIZER)


def test_chunk_spans_follow_binary_decomposition():
    assert list(packing.binary_chunk_spans(43, 16)) == [
        (0, 16),
        (16, 16),
        (32, 8),
        (40, 2),
        (42, 1),
    ]
    assert list(packing.binary_chunk_spans(16, 16)) == [(0, 16)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    word_encoder, reference_encoder = encoders
    assert list(word_encoder(texts)) == [
        as_bytes(reference_encoder(text)) for text in texts
    ]


def test_encoding_matches_reference_across_unicode_scripts(encoders):
    word_encoder, reference_encoder = encoders
    letters = list(filter(str.isalpha, map(chr, range(0x20000))))
    characters = [*map(chr, range(0x300)), *letters[:3000], *letters[3000::17]]
    text = " ".join(f"A{char}b {char}'S1{char}!" for char in characters)
    assert list(word_encoder([text])) == [as_bytes(reference_encoder(text))]


def test_query_packs_each_token_into_exactly_one_unpadded_sequence(
    spark, small, encoders
):
    expected = []
    for doc_id, text in read_stored_texts(small).items():
        ids, start = [*encoders[1](text), 2], 0
        remainder_lengths = [
            1 << bit for bit in reversed(range(12)) if len(ids) >> bit & 1
        ]
        for length in [4096] * (len(ids) // 4096) + remainder_lengths:
            checksum = crc32(as_bytes(ids[start : start + length]))
            expected.append((doc_id, start, length, checksum, len(ids), 0))
            start += length
    result = queries.binary_packing(spark, small)
    assert to_sorted_tuples(result.drop("sequence_id", "batch_id")) == sort_null_safe(
        expected
    )
    assert sorted(row.sequence_id for row in result.collect()) == list(
        range(len(expected))
    )
    assert_scalable_plan(result)


def test_batches_have_uniform_sequence_length_and_are_independent_of_partitioning(
    spark,
):
    docs = documents(spark, [(i, generate_text(i, 5 + i)) for i in range(60)])
    chunks = packing.chunk_documents(
        docs, tokenizer_path(queries.PACKING_TOKENIZER), 2, max_length=32
    )
    packed, repartitioned = (
        packing.bucket_sequences(chunks.repartition(n), 64) for n in (1, 5)
    )
    assert to_sorted_tuples(packed) == to_sorted_tuples(repartitioned)
    batches = defaultdict(list)
    for row in packed.orderBy("sequence_id").collect():
        batches[row.batch_id].append(row.length)
    assert list(batches) == list(range(len(batches)))
    for batch_id, lengths in batches.items():
        is_last_in_bucket = batches.get(batch_id + 1, [0])[0] != lengths[0]
        assert len(set(lengths)) == 1 and (
            sum(lengths) == 64 or is_last_in_bucket and sum(lengths) < 64
        )


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_edge_case_rows_round_trip(spark, name):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    encode = load_reference_encoder(name)
    packed = packing.bucket_sequences(
        packing.chunk_documents(docs, tokenizer_path(name), 7)
    ).collect()
    expected = [
        (doc_id, start, as_bytes(ids[start : start + length]))
        for doc_id, ids in (
            (doc_id, [*encode(text), 7]) for doc_id, text in EDGE_CASE_ROWS
        )
        for start, length in packing.binary_chunk_spans(len(ids), 4096)
    ]
    assert sort_null_safe(
        (row.doc_id, row.start, bytes(row.ids)) for row in packed
    ) == sort_null_safe(expected)
    assert len({row.sequence_id for row in packed}) == len(expected)


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    docs = documents(spark, [])
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    assert packing.bucket_sequences(packing.chunk_documents(docs, path, 2)).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        packing.chunk_documents(docs, path, 2, max_length=1000)
