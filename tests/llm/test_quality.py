"""Test the quality ledger against hand-computed metrics, reference SQL and labeled documents."""

import re
from collections import Counter

import pytest

from shelfspark.llm import quality, queries, queries_sql
from shelfspark.llm.quality import RULE_BITS
from tests.llm.support import (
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
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    physical_plan,
    query_duckdb,
)


def failed_rules(failure_mask: int) -> set[str]:
    return {name for name, bit in RULE_BITS.items() if failure_mask & bit}


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_ledger_and_ablation_queries_match_python_reference(spark, tiny):
    texts = read_stored_texts(tiny)
    ledger_rows = queries.quality_ledger(spark, tiny).collect()
    assert {row[0]: row[1:7] for row in ledger_rows} == {
        doc_id: reference_quality_metrics(text) for doc_id, text in texts.items()
    }
    failures = [failed_rules(row.failures) for row in ledger_rows]
    policy = set(quality.STANDARD_POLICY.rules)
    for row in queries.quality_ablations(spark, tiny).collect():
        n_changed = sum(
            bool(rules & policy) != bool(rules & (policy ^ {row.rule}))
            for rules in failures
        )
        assert row.failing_docs == sum(row.rule in rules for rules in failures)
        assert row.decisive_docs == n_changed


def test_metrics_match_hand_computed_values(spark):
    cases = {
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c A b c ab c d a bc d": (12, 14, 0, 0, 0),
        "x y\n\n \nx y\n \nx y \nx y": (8, 8, 0, 2, 8),
        "é😀\xa0#\v<b>|": (2, 8, 4, 0, 0),
    }
    ledger = quality.ledger(documents(spark, list(enumerate(cases)))).orderBy("doc_id")
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    assert [tuple(row) for row in ledger.select(columns).collect()] == list(
        cases.values()
    )


def test_each_standard_rule_flags_its_target_defect(spark):
    # Deliberately corrupt the text so that each variant violates one rule.
    words = generate_text(1, 100).split()
    bad_texts = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:74] + words[:26]),
        "many_symbols": " | ".join(words),
        "repeated_lines": " ".join(words) + "\nHome" * 4,
        "short_words": " ".join(word[:2] for word in words),
        "long_words": " ".join(word + "x" * 10 for word in words),
        "mostly_capitals": " ".join(words).upper(),
        "few_letters": " ".join(
            f"{word[:3]}{1000 + i}" for i, word in enumerate(words)
        ),
    }
    borderline = [" ".join(words[:50]), " ".join(words[:75] + words[:25])]
    ledger = quality.ledger(
        documents(spark, list(enumerate([*bad_texts.values(), *borderline])))
    )
    violations = (
        ledger.orderBy("doc_id").select(quality.STANDARD_POLICY.violations()).collect()
    )
    assert [failed_rules(mask) for (mask,) in violations] == [
        *({name} for name in bad_texts),
        set(),
        set(),
    ]


def test_query_matches_sql_without_python_udf_or_shuffle(spark, small):
    result = queries.quality_ledger(spark, small)
    assert_same_rows(result, query_duckdb(small, queries_sql.QUALITY_LEDGER_SQL))
    plan = physical_plan(result.filter("kept"))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("sort_array") == 1


def test_standard_policy_agrees_with_labels(spark, small):
    labels = {
        row["doc_id"]: row["quality"] == 1 for row in read_stored_rows(small, "labels")
    }
    ledger_rows = queries.quality_ledger(spark, small).filter("n_words >= 50").collect()
    matches = [
        row.kept == labels[row.doc_id] for row in ledger_rows if row.doc_id in labels
    ]
    assert sum(matches) >= 0.99 * len(matches) > 300


def test_ablations_and_policy_comparison_from_stored_ledger(spark):
    short_bit, symbols_bit, lines_bit = (
        RULE_BITS[name] for name in ("too_short", "many_symbols", "short_lines")
    )
    rows = [
        (0, 100),
        (short_bit, 10),
        (short_bit, 20),
        (short_bit | symbols_bit, 5),
        (lines_bit, 70),
        (short_bit | lines_bit, 1),
    ]
    ledger = make_df(
        spark,
        "failures bigint, n_words bigint",
        ({"failures": f, "n_words": n} for f, n in rows),
    )
    ablations = {
        row.pop("rule"): tuple(row.values())
        for row in collect_dicts(quality.compute_rule_ablations(ledger))
    }
    assert ablations.keys() == RULE_BITS.keys()
    assert ablations["too_short"] == (True, 4, 3, 31, 0)
    assert ablations["many_symbols"] == (True, 1, 0, 0, short_bit)
    assert ablations["short_lines"] == (False, 2, 1, 70, 0)
    assert ablations["too_long"] == (False, 0, 0, 0, None)
    assert to_sorted_tuples(quality.compare_policies(ledger)) == [
        ("base-1", 2, 170, 4),
        ("standard-1", 2, 170, 4),
        ("strict-1", 1, 100, 5),
    ]


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    ledger_rows = quality.ledger(docs).collect()
    assert len(ledger_rows) == len(EDGE_CASE_ROWS)
    blank_metrics = {row[1:] for row in ledger_rows if row.doc_id in (1, 2, 3)}
    assert blank_metrics == {(0,) * 8 + (RULE_BITS["too_short"],)}
    filtered = quality.filter_by_quality(docs)
    assert to_sorted_tuples(filtered.select("doc_id", "text")) == sort_null_safe(
        EDGE_CASE_ROWS[3:-1]
    )
    assert_clashing_columns_intact(filtered)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        quality.filter_by_quality(docs).isEmpty()
        and quality.compute_rule_ablations(quality.ledger(docs)).isEmpty()
    )


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_dull"):
        quality.Policy("mine-1", ("too_short", "too_dull"))
