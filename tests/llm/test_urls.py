"""Tests for URL rules and for the URL classifier on unseen URLs. All URLs are synthetic."""

import re
from itertools import product

import pytest

from shelfspark.errors import InputError
from shelfspark.llm import queries, urls
from shelfspark.llm.starter import models
from shelfspark.llm.starter.urls import generate_labelled_urls
from shelfspark.llm.urls import ALLOW, BLOCK, UrlRule
from tests.llm.support import (
    pages,
    read_stored_rows,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import make_df, physical_plan


def judged(spark, page_urls, rules=()):
    pages_df = pages(spark, list(enumerate(page_urls)))
    return (
        urls.classify_urls(pages_df, models.url_model(spark), rules)
        .orderBy("page_id")
        .collect()
    )


def test_parses_host_and_path_and_applies_rules(spark):
    cases = {
        "http://A.Example.COM/en/X?q=/1#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        "https://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://casino-poker.example.com/": (
            "casino-poker.example.com",
            "/",
            "com/",
            ALLOW,
        ),
        "https://casino-poker.example/": ("casino-poker.example", "/", None, BLOCK),
        "ftp://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", BLOCK),
        "http://Éa.example.com?next=http://x/": ("Éa.example.com", "", None, ALLOW),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, ALLOW),
        "example.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert [row[1:5] for row in judged(spark, cases, queries.URL_RULES)] == list(
        cases.values()
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule(BLOCK, "test", "/ab"),
        UrlRule(ALLOW, "a.test"),
        UrlRule(ALLOW, "b.test"),
        UrlRule(BLOCK, "b.test"),
    ]
    rows = judged(spark, ["http://a.test/ab", "http://b.test/"], rules)
    assert [(row.rule, row.verdict) for row in rows] == [
        ("a.test/", ALLOW),
        ("b.test/", BLOCK),
    ]


def test_rule_selection_matches_brute_force(spark):
    hosts = [
        "",
        "com",
        "xcom",
        "Example.com",
        "a.www.example.com",
        "wwww.example.com",
        "a.b.NET",
    ]
    paths = ["", "/", "/en", "/en/", "/es/x?y=/fr/", "/fr/#z", "?/en/"]
    page_urls = [f"x://{host}{path}" for host, path in product(hosts, paths)]
    rows = judged(spark, page_urls, queries.URL_RULES)
    for row, (host, path) in zip(rows, product(hosts, paths), strict=True):
        host, path = host.lower(), re.split("[?#]", path)[0]
        matches = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        longest_match = max(matches, key=len, default=None)
        model_verdict = BLOCK if row.block_probability >= 0.5 else ALLOW
        assert row[1:5] == (
            host,
            path,
            longest_match,
            matches.get(longest_match, model_verdict),
        )


def test_benign_urls_with_suspicious_keywords_are_allowed(spark):
    benign_urls = [
        "https://www.peaceprize.example.org/prizes/economics/",
        "https://agency.example.gov/drugs/clinical-pharmacology",
        "https://athletics.example.edu/track-and-field/results",
        "https://post.example/parcel-tracking",
        "https://aid.example.gov/student-loans/repayment",
        "https://software.example.org/philosophy/free-software.html",
        "https://daily.example/sport/rovers-win-the-cup",
        "https://college.example.ac.uk/essex/open-days",
    ]
    assert [
        row.host for row in judged(spark, benign_urls) if row.verdict == BLOCK
    ] == []


def test_model_is_accurate_on_held_out_urls(spark):
    held_out = dict(
        set(generate_labelled_urls(900, seed=2)) - set(generate_labelled_urls())
    )
    rows = judged(spark, held_out)
    correct = [
        (row.verdict == BLOCK) == blocked
        for row, blocked in zip(rows, held_out.values())
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_query_classifies_every_page_without_python_udfs_or_shuffle(spark, small):
    result = queries.url_verdicts(spark, small)
    rows = result.collect()
    assert sorted(row.page_id for row in rows) == sorted(
        p["page_id"] for p in read_stored_rows(small, "pages")
    )
    unmatched_rows = [row for row in rows if row.rule is None]
    is_spam = [
        bool(re.search("casino|bets|pills|adult|ads-", row.host))
        for row in unmatched_rows
    ]
    assert [row.verdict == BLOCK for row in unmatched_rows] == is_spam
    assert {row.verdict for row in rows} == {ALLOW, BLOCK}
    assert "Python" not in physical_plan(result) and "Exchange" not in physical_plan(
        result
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_url = "http://news.example/" + "story/" * 50_000
    pages_df = with_clashing_columns(
        pages(spark, [(None, None), (1, long_url), (1, long_url)])
    )
    result = urls.classify_urls(pages_df, models.url_model(spark))
    assert to_sorted_tuples(
        result.selectExpr("page_id", "length(path)", "verdict")
    ) == [
        (1, 300_001, ALLOW),
        (1, 300_001, ALLOW),
        (None, 0, ALLOW),
    ]
    assert urls.classify_urls(pages(spark, []), models.url_model(spark)).isEmpty()


def test_training_requires_both_classes(spark):
    labelled = [
        {"url": "http://a.test/", "blocked": True},
        {"url": None, "blocked": None},
    ]
    with pytest.raises(InputError, match="allowed and blocked"):
        urls.train_url_model(make_df(spark, "url string, blocked boolean", labelled))
