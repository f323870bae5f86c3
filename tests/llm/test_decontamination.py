"""Decontamination tests using brute-force references and leaks injected into synthetic text."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm import decontamination, queries
from shelfspark.llm.benchmark_index import LeakCriteria, build_indexes, words_of
from shelfspark.llm.wand import BlockMaxIndex
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_intact,
    documents,
    sort_null_safe,
    generate_text,
    read_stored_rows,
    read_stored_texts,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, physical_plan

BENCHMARK_ITEMS = {
    number: generate_text(100 + number, words)
    for number, words in enumerate([16, 40, 64, 333])
}


def benchmark(spark, items):
    return make_df(
        spark,
        "item_id bigint, text string",
        ({"item_id": i, "text": t} for i, t in items),
    )


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 70), st.floats(0.1, 6))
def test_wand_matches_exhaustive_scoring(seed, num_entries, threshold):
    rng = np.random.default_rng(seed)
    weights = (
        rng.integers(1, 64, (30, num_entries))
        / 64
        * (rng.random((30, num_entries)) < 0.3)
    )
    weights[-1, -1] = 0.5
    query_terms = rng.random((25, 30)) < rng.random((25, 1))
    index = BlockMaxIndex(*weights.nonzero(), weights[weights > 0])
    scores = query_terms @ weights
    hits = index.search(*np.tile(query_terms.nonzero(), 2), threshold)
    assert sorted(hits) == [
        (q, e, scores[q, e]) for q, e in np.argwhere(scores >= threshold)
    ]


def test_scores_are_normalized_bm25(spark):
    items = [text.split() for text in list(BENCHMARK_ITEMS.values())[:3]]
    entries = items + [item[: len(item) * 3 // 4] for item in items]
    counts = Counter(items[1])
    avg_length = sum(map(len, entries)) / 6

    def bm25_weight(word: str) -> float:
        doc_freq = sum(word in entry for entry in entries)
        idf = math.log(1 + (6 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * counts[word]
            * 2.2
            / (counts[word] + 1.2 * (0.25 + 0.75 * 40 / avg_length))
        )

    [index] = build_indexes(benchmark(spark, list(BENCHMARK_ITEMS.items())[:3]))
    [prefix_leak], [suffix_leak] = index.leaks(
        [" ".join(items[1][:33]), " ".join(items[1][7:])], LeakCriteria()
    )
    expected = sum(map(bm25_weight, set(items[1][7:]))) / sum(map(bm25_weight, counts))
    assert prefix_leak == pytest.approx((1, 1.0, 33 / 40, 1.0, 0.3))
    assert suffix_leak == pytest.approx((1, expected, 33 / 40, 23 / 30, 1.0))


def test_detects_item_at_any_offset_but_not_across_documents(spark):
    [index] = build_indexes(benchmark(spark, BENCHMARK_ITEMS.items()))
    filler = generate_text(1, 300).split()
    for item_id, text in BENCHMARK_ITEMS.items():
        contaminated_texts = [
            " ".join([*filler[:i], text, *filler[i:]]) for i in range(0, 301, 3)
        ]
        results = index.leaks(contaminated_texts, LeakCriteria())
        assert {
            tuple((leak.item_id, leak.overlap) for leak in leaks) for leaks in results
        } == {((item_id, 1.0),)}
    thirds = [" ".join(BENCHMARK_ITEMS[1].split()[i : i + 14]) for i in (0, 14, 28)]
    assert index.leaks(thirds, LeakCriteria()) == [[], [], []]


def test_detects_near_duplicates_but_not_shuffled_words_regardless_of_index_sharding(
    spark,
):
    words = BENCHMARK_ITEMS[1].split()
    docs = documents(
        spark,
        [
            (1, "“" + ",\n".join(words).upper() + "”"),
            (
                2,
                " ".join(
                    "other" if i % 9 == 4 else word for i, word in enumerate(words)
                ),
            ),
            (3, f"{BENCHMARK_ITEMS[0]} and then {BENCHMARK_ITEMS[3]}"),
            (4, " ".join(sorted(words))),
            (5, f"{generate_text(5)} {' '.join(words[:9])}"),
        ],
    )
    items = benchmark(spark, BENCHMARK_ITEMS.items())
    leaks = decontamination.find_leaks(docs, items)
    assert to_sorted_tuples(leaks.select("doc_id", "item_id")) == [
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 3),
    ]
    assert_same_rows(decontamination.find_leaks(docs, items, index_words=50), leaks)
    clean_docs = decontamination.drop_contaminated(docs, items, index_words=50)
    assert to_sorted_tuples(clean_docs.select("doc_id")) == [(4,), (5,)]


def test_detects_leaked_question_without_its_long_answer(spark):
    items = make_df(
        spark,
        "item_id string, question string, answer string",
        [
            {
                "item_id": "long",
                "question": BENCHMARK_ITEMS[0],
                "answer": BENCHMARK_ITEMS[3],
            },
            {"item_id": "open", "question": BENCHMARK_ITEMS[1]},
            {"item_id": "tiny", "question": "Is it so?", "answer": "Yes"},
        ],
    )
    docs = documents(
        spark,
        [
            (1, f"{generate_text(1)} {BENCHMARK_ITEMS[0]}"),
            (2, BENCHMARK_ITEMS[1]),
            (3, "Is it so? Yes"),
        ],
    )
    leaks = decontamination.find_leaks(docs, items).drop("score", "overlap")
    assert to_sorted_tuples(leaks) == [
        (1, "long", 1.0, 0.0),
        (2, "open", 1.0, 0.0),
        (3, "tiny", 1.0, 1.0),
    ]


def is_contaminated_brute_force(
    text: list[str], question: list[str], answer: list[str]
) -> bool:
    """Return whether the text meets the n-gram overlap thresholds, skipping candidate retrieval."""
    item = question + answer
    n = min(4, len(item))
    ngrams = {tuple(text[i : i + n]) for i in range(len(text))}
    starts = [i for i in range(len(item) - n + 1) if tuple(item[i : i + n]) in ngrams]
    matched = {i + offset for i in starts for offset in range(n)}
    question_overlap = sum(i < len(question) for i in matched) / len(question)
    return len(matched) >= min(6, len(item)) and (
        len(matched) >= len(item) / 2 or question_overlap >= 0.8
    )


def test_find_leaks_matches_all_pairs_brute_force(spark):
    rng = Random(1)
    stem = "which of the following is the best description of the"
    items = [
        (
            f"{stem} w{n % 15} v{n // 15}",
            " ".join(f"a{n}x{i}" for i in range(1 + n % 30)),
        )
        for n in range(120)
    ]
    items += [
        ("Who wrote Hamlet?", "William Shakespeare"),
        ("Largest moon?", "Ganymede"),
        ("Onomatopoeia", ""),
        ("中国最长的河流是哪一条？它流经几个省？", "长江，十一个。"),
        *((generate_text(n, 30), generate_text(500 + n, 10)) for n in range(200, 210)),
    ]
    texts = []
    for i, (question, answer) in list(enumerate(items))[90:]:
        words = f"{question} {answer}".split()
        parts = (
            " ".join(words),
            question,
            " ".join(words[len(words) // 4 :]),
            words[0][:3],
        )
        prefix, suffix = generate_text(i, rng.randrange(1, 200)), generate_text(1, 9)
        texts += [f"{prefix} 据说{part}等等 {suffix}" for part in parts]
    tokenized_items = [tuple(map(words_of, item)) for item in items]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(map(words_of, texts))
        for item_id, item in enumerate(tokenized_items)
        if is_contaminated_brute_force(text, *item)
    ]
    rows = (
        {"item_id": n, "question": q, "answer": a} for n, (q, a) in enumerate(items)
    )
    items_df = make_df(spark, "item_id int, question string, answer string", rows)
    docs = documents(spark, list(enumerate(texts)))

    def find_leak_pairs(criteria: LeakCriteria) -> list[tuple]:
        return to_sorted_tuples(
            decontamination.find_leaks(docs, items_df, criteria).select(
                "doc_id", "item_id"
            )
        )

    # The shared stem makes up most of many questions, but its BM25 weight is too low to retrieve
    # them at the default min_score.
    assert find_leak_pairs(LeakCriteria(min_score=1e-6)) == sort_null_safe(expected)
    injected_pairs = {
        (doc_id, item_id) for doc_id, item_id in expected if item_id == 90 + doc_id // 4
    }
    assert injected_pairs <= set(find_leak_pairs(LeakCriteria())) <= set(expected)
    assert all((4 * i, 90 + i) in injected_pairs for i in range(len(items) - 90))


def test_query_matches_substring_search(spark, small):
    def normalize(text: str) -> str:
        return f" {' '.join(words_of(text))} "

    texts = {
        doc_id: normalize(text) for doc_id, text in read_stored_texts(small).items()
    }
    items = [
        (item["item_id"], normalize(item["text"]))
        for item in read_stored_rows(small, "benchmark")
    ]
    expected = [
        (doc_id, i)
        for doc_id, text in texts.items()
        for i, item in items
        if item in text
    ]
    result = queries.benchmark_leaks(spark, small)
    assert expected and to_sorted_tuples(
        result.select("doc_id", "item_id")
    ) == sort_null_safe(expected)
    assert "Exchange" not in physical_plan(result)


def test_handles_edge_case_documents_and_items(spark):
    contaminated_rows = [
        (7, f"{LONG_TEXT} {BENCHMARK_ITEMS[0]}"),
        (None, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[1]),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + contaminated_rows))
    items = benchmark(
        spark,
        [
            (0, BENCHMARK_ITEMS[0]),
            (0, BENCHMARK_ITEMS[0]),
            (9, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[1]),
            (2, None),
            (3, "?"),
        ],
    )
    leaks = decontamination.find_leaks(docs, items).select("doc_id", "item_id")
    assert to_sorted_tuples(leaks) == [(7, 0), (7, 9), (None, None), (None, None)]
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert to_sorted_tuples(clean_docs.select("doc_id", "text")) == sort_null_safe(
        EDGE_CASE_ROWS
    )
    assert_clashing_columns_intact(clean_docs)


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, BENCHMARK_ITEMS[0])])
    empty_benchmark = benchmark(spark, [])
    assert decontamination.find_leaks(docs, empty_benchmark).isEmpty()
    assert decontamination.drop_contaminated(docs, empty_benchmark).count() == 1
    assert decontamination.find_leaks(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items())
    ).isEmpty()
