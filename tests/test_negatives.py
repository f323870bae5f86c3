"""Tests for screening, sampling and summarizing the search catalog. All data is synthetic."""

import re
from collections import Counter

import pytest

from shelfspark.jobs import negatives as jobs
from shelfspark.plans import screening
from shelfspark.plans.negatives import YEARLY_QUOTAS
from shelfspark.queries import negatives as queries
from shelfspark.queries import negatives_sql
from shelfspark.queries.sql_fragments import clean_items, leaks, valid_isbns
from shelfspark.schemas import LABELED_BOOKS, LIST_ENTRIES, SCREEN_PHRASES, SEARCH_DOCS
from shelfspark.sources.readers import load, table_path
from tests.support import assert_same_rows, collect_dicts, make_df, query_duckdb


def isbn(number: int) -> str:
    return f"970{number:010}"


def document(
    isbns=(9,), title="Quiet", author=None, year=2025, languages=("eng",)
) -> dict:
    return {
        "isbns": ["0123456789", *map(isbn, isbns)],
        "title": title,
        "author_names": [author, "Jo Doe"],
        "first_publish_year": year,
        "languages": languages,
    }


ELIGIBILITY_CASES = [
    (document(languages=["ENG", None], year=None), "not_english"),
    (document(languages=None), "not_english"),
    (document([], year=None), "no_year"),
    (document([], author="Jo Doe"), "no_isbn"),
    (document([9, 1], "Café", "Jo Doe"), "listed_isbn"),
    (document(title="CAFE!", author="jo  doe"), "listed_book"),
    (document(title="Workbooks", author="Jo Doe"), "listed_author"),
    (document(title="Workbooks", author="Made-Up Press"), "title_phrase"),
    (document(author="Made-Up Press"), "author_phrase"),
    (document(title="Up Press", author="Мир"), "accepted"),
    (document(), "repeat"),
    (document([8, 9], title=None), "accepted"),
]


@pytest.mark.parametrize("more_phrases", [0, 1000])
def test_first_matching_rule_applies_and_deduplication_ignores_rejected_rows(
    spark, more_phrases
):
    listed_df = make_df(
        spark,
        LIST_ENTRIES,
        [
            {"primary_isbn13": isbn(1), "title": "Café", "author": "Jo Doe"},
            {"author": "Дом"},
        ],
    )
    blocklist = [
        ("workbook", "title"),
        ("up press", "author"),
        ("up press", "author"),
        ("", "title"),
        ("Quiet", "title"),
    ]
    phrases_df = make_df(
        spark,
        SCREEN_PHRASES,
        ({"phrase": phrase, "applies_to": field} for phrase, field in blocklist),
    )
    phrases_df = phrases_df.union(
        spark.range(more_phrases).selectExpr("'unused ' || id", "'title'")
    )
    rules = screening.Screen.of(screening.build_match_keys(listed_df), phrases_df)
    documents_df = make_df(
        spark,
        SEARCH_DOCS,
        (row | {"candidate_id": n} for n, (row, _) in enumerate(ELIGIBILITY_CASES)),
    )
    verdicts_df = screening.assign_verdicts(
        screening.screen_documents(documents_df, rules)
    )
    expected = [verdict for _, verdict in ELIGIBILITY_CASES]
    assert [row.verdict for row in sorted(verdicts_df.collect())] == expected


def assert_valid_sample(
    sample: list[dict], pool: list[dict], quotas: dict[int, int]
) -> None:
    """Assert that sampled rows are unique, come from the pool and fill quotas where possible."""
    by_id = {row["candidate_id"]: row for row in pool}
    assert all(
        row == by_id[row["candidate_id"]] | {"draw_no": row["draw_no"]}
        for row in sample
    )
    assert len({row["primary_isbn13"] for row in sample}) == len(sample) > 0
    available = Counter(row["publish_year"] for row in pool)
    expected = [
        (year, n + 1)
        for year, size in available.items()
        for n in range(min(size, quotas.get(year, 0)))
    ]
    assert sorted((row["publish_year"], row["draw_no"]) for row in sample) == sorted(
        expected
    )


def test_sampling_fills_the_yearly_quotas(spark, roughened):
    pool = query_duckdb(roughened, negatives_sql.ACCEPTED_CANDIDATES)
    assert_valid_sample(
        collect_dicts(queries.sample_negatives(spark, roughened)), pool, YEARLY_QUOTAS
    )
    assert sum(YEARLY_QUOTAS.values()) == 5500


def test_resumed_sampling_keeps_existing_rows_and_fills_remaining_quota(
    spark, tiny, tmp_path
):
    input_paths = [
        table_path(tiny, table) for table in (SEARCH_DOCS, LIST_ENTRIES, SCREEN_PHRASES)
    ]

    def run(folder: str, quota: int, seed: int = 42) -> list[dict]:
        stats = jobs.sample_negatives(
            spark, *input_paths, str(tmp_path / folder), {2025: quota}, seed
        )
        assert stats == {"rows_per_year": {2025: quota}}
        return collect_dicts(
            spark.read.parquet(str(tmp_path / folder / "negatives")).orderBy("draw_no")
        )

    initial_sample = run("resumed", 4)
    assert run("resumed", 9)[:4] == initial_sample
    assert run("resumed", 9) == run("at once", 9) != run("other seed", 9, seed=1)
    skipped = query_duckdb(
        tiny, f"SELECT * FROM ({negatives_sql.VERDICTS}) WHERE verdict <> 'accepted'"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "resumed" / "skipped")), skipped)


def test_top_up_fills_shortfalls_and_is_idempotent(spark, roughened, tmp_path):
    labeled_df = load(spark, roughened, LABELED_BOOKS)
    shortfalls, existing_isbns = Counter(), set()
    for row in labeled_df.collect():
        shortfalls[row.publish_year] += 3 if row.is_bestseller else -1
        if not row.is_bestseller:
            existing_isbns.add(re.sub("[^0-9]", "", row.isbn13_clean or ""))
    pool = [
        row
        for row in query_duckdb(roughened, negatives_sql.ACCEPTED_CANDIDATES)
        if row["primary_isbn13"] not in existing_isbns
    ]
    input_paths = [
        table_path(roughened, table)
        for table in (SEARCH_DOCS, LIST_ENTRIES, SCREEN_PHRASES)
    ]

    stats = jobs.top_up_negatives(
        spark, table_path(roughened, LABELED_BOOKS), *input_paths, str(tmp_path)
    )
    assert_valid_sample(
        collect_dicts(spark.read.parquet(str(tmp_path / "drawn"))), pool, shortfalls
    )
    combined_df = labeled_df.filter("is_bestseller = 1").union(
        spark.read.parquet(str(tmp_path / "negatives"))
    )
    assert collect_dicts(labeled_df.exceptAll(combined_df)) == []
    assert (
        combined_df.select("row_id").distinct().count()
        == labeled_df.count() + stats["drawn"]
    )

    combined_df.write.parquet(str(tmp_path / "grown"))
    rerun_stats = jobs.top_up_negatives(
        spark, str(tmp_path / "grown"), *input_paths, str(tmp_path)
    )
    assert rerun_stats == {"drawn": 0}


def test_edition_families_match_local_connected_components(spark, medium):
    family_by_isbn = {}
    for row in query_duckdb(
        medium, f"SELECT {valid_isbns('isbns')} AS isbns FROM search_docs"
    ):
        merged = set().union(
            *(family_by_isbn.get(member, {member}) for member in row["isbns"])
        )
        family_by_isbn |= dict.fromkeys(merged, merged)
    listed = {
        row["isbn"]
        for row in query_duckdb(
            medium,
            f"SELECT unnest({valid_isbns('[primary_isbn13]')}) AS isbn FROM list_entries",
        )
    }
    expected = [
        {
            "isbn13": member,
            "family_isbn": min(family),
            "family_size": len(family),
            "family_listed": bool(family & listed),
        }
        for member, family in family_by_isbn.items()
    ]
    assert_same_rows(queries.group_isbn_editions(spark, medium), expected)


def test_isbn_prescreen_has_no_false_negatives(spark, roughened):
    catalog = {
        row["isbn"]
        for row in query_duckdb(
            roughened, f"SELECT unnest({valid_isbns('isbns')}) AS isbn FROM search_docs"
        )
    }
    listed = catalog & {
        row["match_key"]
        for row in query_duckdb(roughened, negatives_sql.BLOCKED_KEYS)
        if row["kind"] == "isbn"
    }
    screened = queries.approx_isbn_prescreen(spark, roughened).collect()
    flagged = {row.isbn13 for row in screened if row.maybe_listed}
    assert sorted(row.isbn13 for row in screened) == sorted(catalog)
    assert listed <= flagged and len(flagged - listed) <= 0.01 * len(catalog - listed)


def test_frequent_subjects_are_within_error_bounds(spark, roughened):
    tags_sql = f"""SELECT * FROM (SELECT unnest({clean_items("subjects")}) AS tag FROM search_docs)
               WHERE NOT {leaks("tag")}"""
    exact_counts = Counter(row["tag"] for row in query_duckdb(roughened, tags_sql))
    total = exact_counts.total()
    estimates = queries.approx_frequent_subjects(spark, roughened).collect()
    assert {row.subject for row in estimates} >= {
        tag for tag, count in exact_counts.items() if count >= 0.005 * total
    }
    for row in estimates:
        assert row.total_tags == total and exact_counts[row.subject] >= 0.004 * total
        assert abs(row.approx_occurrences - exact_counts[row.subject]) <= 0.001 * total
