"""PII tests against reference regexes, brute force and held-out lines. All PII is synthetic."""

import re
import sysconfig
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path
from pydoc_data.topics import topics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfspark.errors import InputError
from shelfspark.llm import pii, queries
from shelfspark.llm.crf import WINDOW_OFFSETS, ChainCrf, PackedSequences
from shelfspark.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from shelfspark.llm.starter import models
from shelfspark.llm.starter.personal_data import SCHEMA, generate_labelled_lines
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_intact,
    documents,
    sort_null_safe,
    read_stored_texts,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import make_df

FRAGMENTS = [
    *"a@.-+ ()\né",
    "1",
    "255",
    "256",
    "007",
    "1.2.3",
    "x@y.z",
    "4111111111111111",
    "+1 555",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def is_luhn_valid(number: str) -> bool:
        doubled = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19
            and is_luhn_valid(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture
def tagger(spark):
    return models.tagger(spark)


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_long_runs_are_scanned_in_linear_time():
    text = "a" * 300_000 + " " + "1" * 300_000 + " " + "0" * 5000 + ".2.3.4 x@y.z"
    assert [span.kind for span in find_pattern_spans(text)] == ["email", "ip"]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_likelihood_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = [2, 5, 1, 4, 4]
    shapes = rng.integers(1, 6, (sum(lengths), 4), np.uint16).view(np.uint64).ravel()
    sequences = PackedSequences(
        shapes, np.isin(np.arange(len(shapes)), np.cumsum([0, *lengths]))
    )
    weights = rng.normal(0, 0.3, (len(WINDOW_OFFSETS), 3, 7)).astype(np.float32)
    crf = ChainCrf(np.arange(6), weights, rng.normal(0, 2, (3, 3)).astype(np.float32))
    scores = crf.scores(sequences)[:, sequences.place]

    expected_labels, expected_loss = [], 0.0
    for start, stop in pairwise(np.cumsum([0, *lengths])):
        path_scores = {
            path: scores[path, range(start, stop)].sum()
            + crf.transitions[path[:-1], path[1:]].sum()
            for path in product(range(3), repeat=stop - start)
        }
        expected_labels += max(path_scores, key=path_scores.get)
        expected_loss += np.logaddexp.reduce(list(path_scores.values())) - max(
            path_scores.values()
        )
    labels = crf.decode(sequences)
    assert labels.tolist() == expected_labels

    actual_loss, *gradients = crf.loss(sequences, labels)
    assert actual_loss == pytest.approx(expected_loss, abs=1e-3)
    for parameters, gradient in zip((crf.weights, crf.transitions), gradients):
        parameters.flat[4] += 0.01
        assert (crf.loss(sequences, labels)[0] - actual_loss) / 0.01 == pytest.approx(
            gradient.flat[4], abs=0.05
        )
        parameters.flat[4] -= 0.01


@pytest.mark.parametrize("block_tokens", [1, 3, 16])
@pytest.mark.parametrize("stickiness", [0, 30])
def test_blockwise_decoding_matches_full_decoding(block_tokens, stickiness):
    rng = np.random.default_rng(block_tokens)
    shapes = rng.integers(1, 60, (300, 4), np.uint16).view(np.uint64).ravel()
    start_mask = np.isin(np.arange(300), [0, 1, 17, 200])
    weights = rng.normal(0, 0.3, (len(WINDOW_OFFSETS), 4, 61)).astype(np.float32)
    transitions = rng.normal(0, 1, (4, 4)) - stickiness * (1 - np.eye(4))
    crf = ChainCrf(np.arange(60), weights, transitions.astype(np.float32))
    full_labels, blockwise_labels = (
        crf.decode(PackedSequences(shapes, start_mask, n)) for n in (None, block_tokens)
    )
    assert np.array_equal(full_labels, blockwise_labels)


def test_tagger_has_few_false_positives_on_manuals_and_number_sequences(tagger):
    manuals = list(topics.values())
    assert (
        sum(map(len, tagger.spans(manuals)))
        <= sum(len(t.split()) for t in manuals) / 10_000
    )
    non_pii_texts = [
        "The years 1914 1918 1939 1945",
        "Population: 100 250 3000",
        "Scores by round: 71 68 70 69 (278)",
        "The Games of 1896 1900 1904 1908 were small.",
        "x1 = 0.25 x2 = 1.50 P1 P2 P3",
    ]
    assert tagger.spans(non_pii_texts) == [[]] * len(non_pii_texts)


def test_tagger_detects_secrets_in_source_code_with_few_false_positives(tagger):
    modules = [
        file.read_text("utf-8")
        for file in Path(sysconfig.get_path("stdlib")).glob("*.py")
    ]
    assert (
        sum(map(len, tagger.spans(modules)))
        <= sum(len(t.split()) for t in modules) / 5_000
    )
    for secret in (
        "4f9c0e7a1b3d5f68a2c4e6b8d0f1a3c5",
        "4F9C0E7A1B3D5F68A2C4E6B8D0F1A3C5",
    ):
        text = f'size = read16(header[4:6])\nflags = 0x1F\ntoken = "{secret}"\n'
        assert [text[span.start : span.end] for span in tagger.spans([text])[0]] == [
            secret
        ]


def test_tagger_precision_and_recall_on_held_out_lines(tagger):
    lines = generate_labelled_lines(600, seed=2)
    predictions = tagger.spans([text for text, _ in lines])
    true_positives = sum(
        len(set(actual) & set(expected))
        for actual, (_, expected) in zip(predictions, lines)
    )
    assert true_positives >= 0.96 * sum(map(len, predictions))
    assert true_positives >= 0.96 * sum(len(expected) for _, expected in lines)


def test_masks_pii_in_hand_written_examples(spark, tagger):
    cases = {
        "😀 write to jo.doe@mail.example, or not.": "😀 write to [EMAIL], or not.",
        "ask Dr. Ada Example about it": "ask Dr. [NAME] about it",
        "so call (202) 555-0143 today": "so call [PHONE] today",
        "use password=0f3a9c7e5b1d2468ac here": "use password=[SECRET] here",
        "both +1 (202) 555-0143 4111111111111112 at once": "both [PHONE] [CARD] at once",
        "from a@10.0.0.1 we heard": "from [EMAIL] we heard",
        "In 1999 we sold 250 copies of version 2.0 to New York.": None,
    }
    docs = documents(spark, list(enumerate(cases))).withColumn("n_chars", lit(0))
    expected = [masked or text for text, masked in cases.items()]
    masked = pii.mask_pii(docs, tagger)
    assert to_sorted_tuples(masked) == [
        (i, text, len(text)) for i, text in enumerate(expected)
    ]


def test_query_includes_all_pattern_spans_and_rarely_flags_plain_prose(spark, small):
    texts = read_stored_texts(small)
    rows = queries.personal_data_spans(spark, small).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        base_spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in PATTERN_KINDS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
    prose_rows = [
        row for row in rows if not re.search("[0-9@]|[A-Z]{12}", texts[row.doc_id])
    ]
    assert sum(bool(row.spans) for row in prose_rows) <= 0.005 * len(prose_rows)
    assert any(row.n_tagged for row in rows)


def test_handles_edge_case_rows(spark, tagger):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (7, LONG_TEXT[:90_000] + " x@y.example")])
    )
    rows = pii.detect_pii(docs, tagger).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert [(row.doc_id, *span) for row in rows for span in row.spans] == [
        (7, "email", 90_001, 90_012, True)
    ]
    masked = pii.mask_pii(docs, tagger)
    expected = [*EDGE_CASE_ROWS, (7, LONG_TEXT[:90_000] + " [EMAIL]")]
    assert to_sorted_tuples(masked.select("doc_id", "text")) == sort_null_safe(expected)
    assert_clashing_columns_intact(masked)


def test_handles_empty_inputs(spark, tagger):
    assert pii.detect_pii(documents(spark, []), tagger).isEmpty()
    assert tagger.spans(["", " "]) == [[], []]
    with pytest.raises(InputError, match="no personal data"):
        pii.train_tagger(make_df(spark, SCHEMA, [{"text": "nothing", "spans": []}, {}]))
