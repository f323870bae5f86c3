"""Check reports against hand-computed results, covering ties, thresholds and empty classes."""

from datetime import date

import pytest

from shelfspark.queries import analysis, lists, modeling
from shelfspark.schemas import (
    LABELED_BOOKS,
    LIBRARY_RECORDS,
    LIST_ENTRIES,
    VOLUME_RECORDS,
)
from tests.support import save


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that saves rows with sequential IDs and returns a query's sorted result."""

    def run_query(query, volumes=(), library=(), labeled=(), entries=()) -> list[tuple]:
        schemas = (VOLUME_RECORDS, LIBRARY_RECORDS, LABELED_BOOKS, LIST_ENTRIES)
        for schema, rows in zip(schemas, (volumes, library, labeled, entries)):
            rows_with_ids = (
                row | {schema.row_id: row_id} for row_id, row in enumerate(rows)
            )
            save(tmp_path / f"{schema.name}.parquet", schema, rows_with_ids)
        return sorted(map(tuple, query(spark, str(tmp_path)).collect()))

    return run_query


def make_isbn_rows(*isbns: str | None, **fields) -> list[dict]:
    return [{"primary_isbn13": isbn, **fields} for isbn in isbns]


def test_overview_counts_nulls_as_one_unmatched_isbn(run):
    volumes = make_isbn_rows("1", "1.0", "2", None, "nan")
    library = make_isbn_rows("1", "1", "1", "3", None, None)
    assert run(analysis.dataset_overview, volumes, library) == [
        ("library_records", 6, 28, 2, 3),
        ("merged", 9, 76, 2, 6),
        ("volume_records", 5, 41, 2, 2),
    ]
    assert {row[1] for row in run(analysis.dataset_overview)} == {0}


def test_missingness_rounds_half_to_even_and_breaks_ties_by_name(run):
    volumes = [{"list_title": "", "list_author": "nan"}] * 31 + [{}]
    report = {name: stats for name, *stats in run(analysis.missingness_report, volumes)}
    assert len(report) == 76 and report["author_birth_date"] == [32, 100.0, 1]
    assert report["list_author"][:2] == report["list_title"][:2] == [1, 3.12]
    assert report["list_author"][2] + 1 == report["list_title"][2]


def test_quality_audit_distinguishes_zero_from_null_page_count(run):
    volumes = [{"page_count": pages} for pages in (0, 100, 300, None)]
    report = {name: stats for name, *stats in run(analysis.quality_audit, volumes)}
    assert report["page_count"][:5] == [1, 25.0, 75.0, 1, 25.0]
    assert report["page_count_clean"] == pytest.approx(
        [2, 50, 50, None, None, 200, 141.4213562, 100, 150, 200, 250, 300]
    )
    assert report["ol_subjects"][:3] == [4, 100.0, 0.0]


def test_crosstab_selects_top_genres_before_dropping_null_months(run):
    volumes = [{"categories": genre} for genre in "ABCDEF"]
    volumes += make_isbn_rows("1", categories="G", volume_published_date="2020-03-01")
    rows = run(analysis.month_genre_crosstab, volumes, make_isbn_rows("1", "1"))
    assert rows == [
        (g, month, 2 * ((g, month) == ("G", 3)))
        for g in "ABCDEG"
        for month in range(1, 13)
    ]


def test_long_run_rates_require_ten_books_and_52_weeks(run):
    weeks = {"A": [52] + [51] * 9, "B": [60] * 2 + [None] * 18, "C": [99] * 9}
    volumes = [
        {"categories": genre, "weeks_on_list": n}
        for genre in weeks
        for n in weeks[genre]
    ]
    volumes += make_isbn_rows("1", categories="D", weeks_on_list=70)
    assert run(
        analysis.long_run_rate_by_genre, volumes, make_isbn_rows(*["1"] * 10)
    ) == [
        ("A", 2, 10, 1, 0.1),
        ("B", 3, 20, 2, 0.1),
        ("D", 1, 10, 10, 1.0),
    ]


def test_paired_observations_require_both_values(run):
    volumes = make_isbn_rows(
        "1", "1", page_count=100, weeks_on_list=4
    ) + make_isbn_rows("2", page_count=900)
    library = make_isbn_rows(
        "1", ol_number_of_pages=120, ol_edition_count=3
    ) + make_isbn_rows("2", author_total_works=5)
    assert run(analysis.paired_observations, volumes, library) == [
        ("editions", 3, 4, 2, None),
        ("pages", 100, 120, 2, 120),
    ]


def test_longevity_target_thresholds_are_inclusive(run):
    books = [(25, 6), (26, 5), (52, None), (None, 1)]
    volumes = [{"weeks_on_list": weeks, "list_rank": rank} for weeks, rank in books]
    assert run(analysis.longevity_targets, volumes) == [
        (0, False, False, False, False),
        (1, False, True, True, True),
        (2, True, True, True, False),
        (3, False, False, False, True),
    ]


def test_coverage_includes_empty_class(run):
    labeled = [
        {"is_bestseller": 1, "title": title, "page_count": 0}
        for title in ("A", " nan", "[]")
    ]
    rows = [
        row
        for row in run(analysis.coverage_by_class, labeled=labeled)
        if row[0] in ("title", "page_count")
    ]
    assert rows == [
        ("page_count", "negative_non_bestseller", 0, 0, None),
        ("page_count", "positive_bestseller", 3, 3, 100.0),
        ("title", "negative_non_bestseller", 0, 0, None),
        ("title", "positive_bestseller", 1, 3, 33.33),
    ]


def test_leakage_audit_counts_tags_and_books_with_only_leaking_tags(run):
    subjects = [
        "['LIST:a', 'Cats', ' ']",
        "['A Best Seller', 'bestsellers']",
        "['best-seller']",
        None,
    ]
    labeled = [{"is_bestseller": 1, "ol_subjects": tags} for tags in subjects]
    assert run(analysis.leakage_tag_audit, labeled=labeled) == [(1, 4, 5, 3, 2, 1)]


def test_top_books_break_ties_by_title_and_exclude_null_authors(run):
    entries = [
        {"title": f"T{n:02}", "author": "Jo", "weeks_on_list": 5} for n in range(21)
    ]
    entries += [{"title": "Z", "author": "Jo"}] * 2 + [
        {"title": "Unsigned", "weeks_on_list": 99}
    ] * 3
    assert run(lists.most_frequent_books, entries=entries) == [
        (1, "Z", "Jo", 2),
        *((n + 2, f"T{n:02}", "Jo", 1) for n in range(19)),
    ]
    longest_running = run(lists.longest_running_books, entries=entries)
    assert longest_running == [(n + 1, f"T{n:02}", "Jo", 5) for n in range(20)]


def test_category_cap_keeps_top_50_publishers_including_unknown(run):
    publishers = [f"P{n:02}" for n in range(52)] + [None, " "]
    rows = run(
        modeling.cap_rare_categories,
        labeled=[{"publisher": name} for name in publishers],
    )
    assert rows == [
        ("author", "Unknown", 54),
        ("publisher", "Other", 3),
        *(("publisher", f"P{n:02}", 1) for n in range(49)),
        ("publisher", "Unknown", 2),
    ]


def test_gap_over_seven_days_starts_new_list_run(run):
    ranks_by_day = [(1, None), (8, 4), (8, 2), (15, 2), (23, None)]
    entries = [
        {
            "primary_isbn13": "1",
            "list_name_encoded": "a",
            "published_date": date(2026, 1, day),
            "list_rank": rank,
        }
        for day, rank in ranks_by_day
    ]
    assert run(lists.list_run_history, entries=entries) == [
        (
            "1",
            "a",
            1,
            date(2026, 1, 1),
            date(2026, 1, 15),
            3,
            None,
            2,
            date(2026, 1, 8),
            None,
            False,
        ),
        (
            "1",
            "a",
            2,
            date(2026, 1, 23),
            date(2026, 1, 23),
            1,
            None,
            None,
            None,
            None,
            True,
        ),
    ]


def test_author_history_excludes_same_book_and_publication_year(run):
    appearances = [
        ("Own", 2020, "x", 1),
        ("Own", 2022, "y", 1),
        ("Other", 2021, "x", 7),
        ("", 2019, "z", 1),
    ]
    entries = [
        {
            "author": "Jo",
            "title": title,
            "published_date": date(year, 6, 1),
            "list_name": list_name,
            "list_rank": rank,
        }
        for title, year, list_name, rank in appearances
    ]
    books = [("OWN", 2021), ("OWN", 2023), ("New", 2023), ("New", None)]
    labeled = [
        {"author": "JO", "title": title, "publish_year": year} for title, year in books
    ]
    assert run(modeling.author_history_features, labeled=labeled, entries=entries) == [
        (0, 0, 0, 0, None, None),
        (1, 1, 1, 1, 7, date(2021, 6, 1)),
        (2, 2, 3, 2, 1, date(2022, 6, 1)),
        (3, 0, 0, 0, None, None),
    ]
