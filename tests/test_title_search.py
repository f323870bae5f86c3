"""Test the similarity join and title search against brute force. All books are synthetic."""

import math
import re
from collections import defaultdict
from functools import cache
from random import Random

import pytest

from shelfspark.operators import similarity
from shelfspark.plans import relevance, spellings
from shelfspark.queries import enrichment
from shelfspark.schemas import (
    CATALOG_VOLUMES,
    TITLE_LOOKUPS,
    UNIQUE_BOOKS,
    VARIANT_VOLUMES,
)
from shelfspark.sources.readers import load
from tests.support import assert_scalable_plan, make_df
from tests.test_enrichment import book, volume


def edits(a: str, b: str) -> int:
    if a != b and any(
        a[:i] + a[i : i + 2][::-1] + a[i + 2 :] == b for i in range(len(a))
    ):
        return 1
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("letters_per_edit", [4, 16])
def test_the_join_finds_exactly_the_close_pairs(spark, letters_per_edit):
    rng = Random(letters_per_edit)
    stems = ["".join(rng.choices("abcdé😀", k=rng.randrange(24))) for _ in range(40)]

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            typo = rng.choice(
                ["", "x", text[pos : pos + 2][::-1], text[pos : pos + 2] + "a"]
            )
            text = text[:pos] + typo + text[pos + 2 :]
        return text

    left, right = (
        [
            (rng.randrange(2), add_typos(stem))
            for stem in [*stems, "", "ab", "a" * 20] * 5
        ]
        for _ in range(2)
    )
    expected = {
        (left_block, a, b, distance)
        for left_block, a in set(left)
        for right_block, b in set(right)
        if left_block == right_block
        and (distance := edits(a, b)) <= 1 + min(len(a), len(b)) // letters_per_edit
    }
    input_dfs = (
        make_df(
            spark,
            "part int, name string",
            [*({"part": p, "name": n} for p, n in side), {}],
        )
        for side in (left, right)
    )
    matches_df = similarity.similar_texts(
        *input_dfs, "name", ["part"], letters_per_edit
    )
    assert sorted(matches_df.collect()) == sorted(expected) and len(expected) > 80
    assert_scalable_plan(matches_df)


def test_common_titles_and_words_avoid_quadratic_candidate_pairs(spark):
    title_expr = (
        "if(id % 3 = 0, 'thesecretof', 'thesecretof' || left(md5(string(id)), 10))"
    )
    titles_df = spark.range(30_000).selectExpr(f"{title_expr} AS title")
    texts_df = similarity.distinct_texts(
        titles_df, titles_df, "title", [], letters_per_edit=100
    )
    assert texts_df.count() == 20_001
    assert 20_001 <= similarity.candidate_pairs(texts_df).count() < 20_001**2 / 100


def test_short_names_in_large_alphabet_avoid_quadratic_pairs(spark):
    names = [f"王{chr(0x4E00 + offset)}明" for offset in range(2000)]
    names_df = make_df(
        spark, "name string", ({"name": name} for name in [*names, "王明"])
    )
    exact = [(name, name, 0) for name in [*names, "王明"]]
    fuzzy = [(*pair, 34) for name in names for pair in ((name, "王明"), ("王明", name))]
    assert sorted(relevance.close_names(names_df, names_df).collect()) == sorted(
        exact + fuzzy
    )


def test_matches_series_numbers_in_words_and_subtitles(spark):
    catalog = {
        "harbor 2": ("Stone Harbor (Book Two)", None),
        "kings 2": ("Winter Kings", "Book 2"),
        "queens 2": ("Summer Queens", "Book 2"),
        "tides 3": ("Long Tides", "The Third Book of the Sea"),
        "player 9": ("The Last Ready Player Nine", None),
        "area 2": ("Area 51", "Volume II"),
        "nobody": ("No One Knows", None),
    }
    expected = {
        "Stone Harbor (Book One)": None,
        "Stone Harbor II": "harbor 2",
        "Stone Harbor, 2nd Volume": "harbor 2",
        "Winter Kings": None,
        "Summer Queens (Book 2)": "queens 2",
        "Sumer Queens: Part Two": "queens 2",
        "Long Tides": None,
        "Long Tides #3": "tides 3",
        "The Last Ready Player Five": None,
        "The Lost Ready Playr 9": "player 9",
        "Area 51: Book 2": "area 2",
        "Area 52: Book 2": None,
        "Area 51": None,
        "No One Knows": "nobody",
        "Knows": None,
    }
    books_df = make_df(
        spark, UNIQUE_BOOKS, (book(title, None, title, "Gil Moe") for title in expected)
    )
    volumes = (
        volume(i, title, ["Gil Moe"], subtitle=sub)
        for i, (title, sub) in catalog.items()
    )
    matches_df = relevance.find_volumes(
        books_df, make_df(spark, CATALOG_VOLUMES, volumes), "book_id"
    )
    assert dict(matches_df.select("title", "volume_id").collect()) == expected


def letter_cost(text: str) -> int:
    return math.ceil(100 / len(text))


@cache
def name_forms(name: str) -> dict[str, int]:
    deletion_positions = (i for i, char in enumerate(name) if char not in "0123456789")
    return {name[:i] + name[i + 1 :]: letter_cost(name) for i in deletion_positions} | {
        name: 0
    }


def name_cost(a: str, b: str) -> float:
    shared = name_forms(a).keys() & name_forms(b).keys()
    return min(
        (name_forms(a)[form] + name_forms(b)[form] for form in shared), default=math.inf
    )


def title_cost(a: str, b: str) -> float:
    (short, long), distance = sorted((a, b), key=len), edits(a, b)
    if distance > 1 + len(short) // 16 or re.findall("[0-9]", a) != re.findall(
        "[0-9]", b
    ):
        return math.inf
    return distance * letter_cost(long) + (
        distance - len(long) + len(short)
    ) * letter_cost(short)


def test_search_matches_brute_force_scoring(spark, small):
    lookups_df = load(spark, small, TITLE_LOOKUPS).withColumnRenamed(
        "lookup_id", "book"
    )
    catalog_df = load(spark, small, CATALOG_VOLUMES).union(
        load(spark, small, VARIANT_VOLUMES)
    )
    variants_by_name = defaultdict(list)
    candidates_by_lookup = defaultdict(list)
    for variant in (
        spellings.generate_volume_variants(catalog_df).filter("is_named").collect()
    ):
        variants_by_name[variant.name].append(variant)

    @cache
    def find_variants_by_author(name: str) -> list:
        costs = ((name_cost(name, author), author) for author in variants_by_name)
        return [
            (cost, variant)
            for cost, author in costs
            if cost <= 40
            for variant in variants_by_name[author]
        ]

    for query in (
        spellings.generate_book_variants(lookups_df).filter("is_named").collect()
    ):
        lookup_candidates = candidates_by_lookup[query.book]
        for cost, variant in find_variants_by_author(query.name):
            if (
                query.number == variant.number
                and not query.shortened & variant.shortened
            ):
                typo_cost = cost + title_cost(query.title, variant.title)
                if (penalty := query.penalty + variant.penalty + typo_cost) <= 40:
                    lookup_candidates.append(
                        (typo_cost > 0, penalty, variant.hit_rank, variant.volume_id)
                    )

    actual = {
        row.lookup_id: row
        for row in enrichment.match_title_lookups(spark, small).collect()
    }
    for lookup_id, candidates in candidates_by_lookup.items():
        _, penalty, _, best_volume_id = min(candidates, default=[None] * 4)
        expected = best_volume_id, best_volume_id and (100 - penalty) / 100
        assert (actual[lookup_id].volume_id, actual[lookup_id].relevance) == expected
    assert (
        sum(
            min(candidates)[0]
            for candidates in candidates_by_lookup.values()
            if candidates
        )
        > 30
    )


def test_author_misspellings_do_not_fan_out_title_comparisons(spark, monkeypatch):
    left_row_counts = []

    def spy_similar_texts(left_df, *args):
        left_row_counts.append(left_df.count())
        return similarity.similar_texts(left_df, *args)

    monkeypatch.setattr(relevance, "similar_texts", spy_similar_texts)
    letters = "abcdefghjklm"
    books = (
        book(letter, None, f"Stone Harbr {letter * 4}", "Moberlyson")
        for letter in letters
    )
    volumes = (
        volume(letter, f"Stone Harbor {letter * 4}", [f"Moberlyson{letter}"])
        for letter in letters
    )
    matches_df = relevance.find_volumes(
        make_df(spark, UNIQUE_BOOKS, books),
        make_df(spark, CATALOG_VOLUMES, volumes),
        "book_id",
    )
    assert sorted((row.title[-1], row.volume_id) for row in matches_df.collect()) == [
        (letter, letter) for letter in letters
    ]
    assert left_row_counts == [len(letters)]
