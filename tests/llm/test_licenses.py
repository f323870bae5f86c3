"""Tests for patience alignment (against brute force) and license detection in synthetic text."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfspark.llm import licenses, queries
from shelfspark.llm.licenses import Template
from shelfspark.llm.patience import align
from shelfspark.llm.starter.license_templates import TEMPLATES
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    generate_text,
    read_stored_texts,
    to_sorted_tuples,
    with_clashing_columns,
)

RESERVED = "LicenseRef-All-Rights-Reserved"
STATEMENTS = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": RESERVED,
}


def notices(text, templates=TEMPLATES):
    return licenses.find_notices([text], templates)[0]


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(pairs)
    )


@given(st.permutations(range(8)))
def test_alignment_of_unique_words_is_longest_common_subsequence(text):
    increasing_lengths = (
        n
        for n in range(9)
        for subseq in combinations(text, n)
        if list(subseq) == sorted(subseq)
    )
    assert len(align(text, range(8))) == max(increasing_lengths)


def test_repeated_words_align_when_unique_within_a_gap():
    text = "x a x ONE x a x TWO b b".split()
    template = "a ONE y a y TWO b b".split()
    assert align(text, template) == [(1, 0), (3, 1), (5, 3), (7, 5), (8, 6), (9, 7)]


def test_each_template_resolves_to_its_own_license():
    for template in TEMPLATES:
        prefix = generate_text(1, 30) + "\nLicense: Unlicense" * template.follows
        *preceding_notices, notice = notices(
            f"{prefix}\n{template.text}\n{generate_text(2, 30)}"
        )
        assert len(preceding_notices) == template.follows
        assert (notice.license, notice.coverage) == (template.license, 1.0)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Distributed under the Apache Licence, v2", ["Apache-2.0"]),
        ("available under the GNU Lesser General Public License v. 2.1", ["LGPL-2.1"]),
        ("licensed under the terms of the MIT license", ["MIT"]),
        ("All rights reserved. " * 3, [RESERVED] * 3),
        (" ".join(STATEMENTS), list(STATEMENTS.values())),
        ("Released under the Example License, mit Dank", []),
        ("Licensed under the GNU General Public License, version 9", []),
        ("License: CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("License: GPLv3", ["GPL-3.0"]),
        ('{"name": "x", "license": "MIT"}', ["MIT"]),
        ("SPDX-License-Identifier: MIT OR GPL-2.0-only", ["MIT", "GPL-2.0"]),
        (
            "SPDX-License-Identifier: (LGPL-2.1-or-later AND BSD-3-Clause) OR Apache-2.0",
            ["LGPL-2.1", "BSD-3-Clause", "Apache-2.0"],
        ),
        ("She studied at Harvard or MIT", []),
        ("All rights reserved. She studied at Harvard and MIT", [RESERVED]),
        ("reserved rights all", []),
        (f"all {generate_text(1, 20)} rights {generate_text(2, 20)} reserved", []),
    ],
)
def test_detects_licenses_in_hand_written_statements(text, expected):
    assert [notice.license for notice in notices(text)] == expected


def test_reports_coverage_and_offsets_for_reworded_notice_in_comments():
    words = TEMPLATES[0].words
    reworded = ["changed" if i % 10 == 5 else word for i, word in enumerate(words)]
    prefix, notice = f"😀 {generate_text(1)}\n# ", "\n# ".join(reworded).upper()
    coverage = 1 - reworded.count("changed") / len(words)
    assert notices(f"{prefix}{notice}\n{generate_text(2)}") == [
        (
            "MIT",
            "permissive",
            pytest.approx(coverage),
            len(prefix),
            len(prefix + notice),
        )
    ]


def test_ignores_licenses_mentioned_inside_full_license_text():
    mention = "available under the GNU Affero General Public License, Version 3.0"
    opening = "Mozilla Public License Version 2.0\n\n1. Definitions"
    body = generate_text(1)
    closing = "You may add additional accurate notices of copyright ownership."
    full_text = f"{opening} {body} {mention} {body} {closing}\nLicense: ISC"
    assert [notice.license for notice in notices(full_text)] == ["MPL-2.0", "ISC"]
    assert [notice.license for notice in notices(f"{opening} {mention}")] == [
        "MPL-2.0",
        "AGPL-3.0",
    ]


@given(st.text("abcdex", max_size=30).map(list), st.text("abcde", min_size=1).map(list))
def test_window_search_matches_exhaustive_alignment(words, template_words):
    template = Template("own", "own", " ".join(template_words))
    length = len(template_words)
    expected = [
        [start + i for i, _ in pairs]
        for width in (length, length + length // 4 + 4)
        for start, word in enumerate(words)
        if word in template_words
        and len(pairs := align(words[start : start + width], template_words))
        >= 0.75 * length
    ]
    assert [
        match.places for match in licenses._find_template_matches(words, template, 0.75)
    ] == expected


def test_heading_similar_to_closing_does_not_truncate_full_license_text():
    text = (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999. Copies are a matter of the"
        " terms and conditions below. You may instead use the GNU General Public License, version"
        " 2, for a given copy. END OF TERMS AND CONDITIONS"
    )
    [detected] = licenses.find_notices([text], TEMPLATES)
    assert [(notice.license, notice.start, notice.end) for notice in detected] == [
        ("LGPL-2.1", 0, len(text))
    ]


def test_ties_resolve_to_first_template():
    duplicates = [
        Template(name, "own", "for members only") for name in ("first", "second")
    ]
    assert [notice.license for notice in notices("For members only!", duplicates)] == [
        "first"
    ]


def test_query_matches_substring_search(spark, small):
    expected = []
    for doc_id, text in read_stored_texts(small).items():
        names = [
            name for line, name in STATEMENTS.items() for _ in range(text.count(line))
        ]
        expected += [(doc_id, name) for name in names or [None]]
    result = queries.license_notices(spark, small)
    assert to_sorted_tuples(result.select("doc_id", "license")) == sort_null_safe(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    licensed_rows = [
        (7, f"{LONG_TEXT} All rights reserved"),
        *[(None, "under the MIT license")] * 2,
    ]
    scanned = licenses.scan_licenses(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS + licensed_rows)),
        TEMPLATES,
    )
    expected = [(i, []) for i, _ in EDGE_CASE_ROWS] + [
        (7, [RESERVED]),
        (None, ["MIT"]),
        (None, ["MIT"]),
    ]
    assert to_sorted_tuples(
        scanned.select("doc_id", "notices.license")
    ) == sort_null_safe(expected)
    assert licenses.scan_licenses(documents(spark, []), TEMPLATES).isEmpty()
