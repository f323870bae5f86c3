"""Tests for matching books to volumes and library records. All books and ISBNs are synthetic."""

import logging
from random import Random

import pytest
from pyspark.sql.functions import col, lit, size

from shelfspark.errors import ReconciliationError
from shelfspark.jobs import enrichment as jobs
from shelfspark.jobs.reporting import warn_if_unreconciled
from shelfspark.plans import library, relevance, volumes
from shelfspark.queries import enrichment as queries
from shelfspark.queries import enrichment_sql
from shelfspark.schemas import (
    CATALOG_VOLUMES,
    DECODED_LIBRARY_RECORDS,
    LIBRARY_AUTHORS,
    LIBRARY_EDITIONS,
    LIBRARY_RECORDS,
    LIBRARY_WORKS,
    LIST_ENTRIES,
    SEARCH_DOCS,
    UNIQUE_BOOKS,
    VOLUME_RECORDS,
)
from shelfspark.sources.readers import load, read_csv, read_table, table_path
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    collect_dicts,
    make_df,
    query_duckdb,
)


def volume(
    volume_id, title=None, authors=(), isbns=(), pages=None, rank=1, subtitle=None
) -> dict:
    info = {
        "title": title,
        "subtitle": subtitle,
        "authors": list(authors),
        "page_count": pages,
        "industry_identifiers": [{"identifier": isbn} for isbn in isbns],
    }
    return {"volume_id": volume_id, "hit_rank": rank, "volume_info": info}


def book(book_id, isbn=None, title=None, author=None) -> dict:
    return {
        "book_id": book_id,
        "primary_isbn13": isbn,
        "title": title,
        "author": author,
    }


def test_isbn_match_takes_priority_and_page_count_fallback_requires_same_isbn(spark):
    catalog = [
        volume("ranked second", isbns=["1"], pages="9", rank=2),
        volume("ranked first", isbns=[" 1-"], pages="10"),
        volume("pageless", isbns=["2", "3"], pages="0"),
        volume("same edition", "Café", ["Jo Doe"], ["2"], "20", rank=5),
        volume("unspellable", "Мир", ["Jo Doe"], [""], "30"),
        {"volume_id": "void", "hit_rank": 0},
    ]
    books = [
        book("a", "1", "CAFE", "jo doe"),
        book("b", "2", "CAFE", "jo doe"),
        book("c", "3", "CAFE", "jo doe"),
        book("d", None, "CAFE!", "Jo\xa0Doe"),
        book("e", "-", "Дом", "Jo Doe"),
        book("f"),
    ]
    matched_df = volumes.match_volumes(
        make_df(spark, UNIQUE_BOOKS, books),
        make_df(spark, CATALOG_VOLUMES, catalog * 2),
    )
    matches = matched_df.select(
        "book_id", "match_method", "volume_id", "page_count"
    ).collect()
    assert sorted(matches) == [
        ("a", "isbn", "ranked first", 10),
        ("b", "title_author_same_isbn_page_count_fallback", "same edition", 20),
        ("c", "isbn", "pageless", None),
        ("d", "title_author", "same edition", 20),
        ("e", "not_found", None, None),
        ("f", "not_found", None, None),
    ]


def test_cache_reuses_latest_record_only_if_confirmed_with_page_count(spark):
    cached_records = [
        {"record_id": 1, "primary_isbn13": "1", "page_count": 5},
        {"record_id": 2, "primary_isbn13": " 1", "page_count": 0},
        {
            "record_id": 3,
            "primary_isbn13": "2",
            "page_count": 5,
            "match_method": "title_author",
        },
        {
            "record_id": 4,
            "primary_isbn13": "nan",
            "list_title": "A/B: C?" + "x" * 60,
            "page_count": 5,
        },
    ]
    books = [
        book("a", "1"),
        book("b", "2"),
        book("c", None, " a\\b c" + "X" * 50),
        book("d"),
    ]
    cache = volumes.build_cache(make_df(spark, VOLUME_RECORDS, cached_records))
    actions_df = volumes.assign_cache_actions(
        make_df(spark, UNIQUE_BOOKS, books), cache
    ).orderBy("book_id")
    assert actions_df.select("cache_key", "saved.record_id", "action").collect() == [
        ("book_1", 2, "refetch"),
        ("book_2", 3, "refetch"),
        ("book_a-b_c" + "x" * 45, 4, "reuse"),
        ("book_", None, "new"),
    ]


CANDIDATE_VOLUMES = [
    volume("plain", "The Salt Lantern", ["Mira Quillon"], ["1"], rank=2),
    volume("advance", "The Salt Lantern (Advance Copy)", ["Mira Quillon"]),
    volume("namesake", "The Salt Lantern", ["Otto Brandvik"], rank=0),
    volume(
        "shared",
        "Harbour Lights",
        ["Ann Tessaly", "Jørgen O'Dell"],
        subtitle="A Memoir",
    ),
    volume("numbered", "Night Ledger 1", ["Mira Quillon"]),
    volume("sequel", "Tidewater: The Ebb", ["Mira Quillon"]),
    volume("second", "Iron Harbor (Book 2)", ["Mira Quillon"]),
    volume("third", "Winter Kings Part III", ["Mira Quillon"]),
    volume("jane", "Homecoming", ["Jane Smith"]),
    volume("ampersand", "Salt and Stone", ["Mira Quillon"]),
    volume("first author", "Glass Orchard", ["Gil Moe"]),
    volume("short", "Hope", ["Gil Moe"]),
    volume("five letters", "Ember", ["Gil Moe"]),
    volume("cyrillic", "Тихий берег", ["Ива Лесова"]),
]
EXPECTED_MATCHES = {
    ("THE SALT LANTERN", "Mira Quillon"): ("plain", 1.0),
    ("The Salt Lantern", "Quillon, Mira"): ("plain", 1.0),
    ("The Salt Lantern", "Mira Quillon with Bo Lind"): ("plain", 1.0),
    ("Salt Lantern", "Mira Quillon"): ("plain", 0.95),
    ("The Salt Lantern", "M. Quillon"): ("plain", 0.92),
    ("The Salt Lantern", "Mira Quilon"): ("plain", 0.9),
    ("The Salt Lantern: A Novel", "Mira Quillon"): ("plain", 0.95),
    ("The Salt Lantern: Tales of the Coast", "Mira Quillon"): ("plain", 0.85),
    ("The Salt Latnern", "Mira Quilon"): ("plain", 0.74),
    ("Harbour Lights: A Memoir", "Ann Tessaly"): ("shared", 1.0),
    ("Harbour Lights", "Jorgen O’Dell"): ("shared", 0.97),
    ("Harbor Lights", "Ann Tessaly"): ("shared", 0.92),
    ("Harbor Lights: A Novel", "Ann Tessaly"): ("shared", 0.87),
    ("Iron Harbor (Book 1)", "Mira Quillon"): (None, None),
    ("Iron Harbor", "Mira Quillon"): (None, None),
    ("Iron Harbor, Vol. II (Large Print)", "Mira Quillon"): ("second", 0.95),
    ("Winter Kings Part II", "Mira Quillon"): (None, None),
    ("Winter Kings 3", "Mira Quillon"): ("third", 1.0),
    ("Homecoming", "John Smith"): (None, None),
    ("Homecoming", "J. Smith"): ("jane", 0.92),
    ("Salt & Stone", "Mira Quillon"): ("ampersand", 1.0),
    ("Glass Orchard", "Gil Moe, Hal Roe"): ("first author", 1.0),
    ("Home", "Gil Moe"): (None, None),
    ("Emberr", "Gil Moe"): ("five letters", 0.83),
    ("Harbour Lights", None): ("shared", 0.6),
    ("ТИХИЙ БЕРЕГ", "Ива Лесова"): ("cyrillic", 1.0),
    ("The Salt Lantern", None): (None, None),
    ("The Salt Lantern", "Someone Else"): (None, None),
    ("Tidewater", "Mira Quillon"): ("sequel", 0.85),
    ("Tidewater: The Flood", "Mira Quillon"): (None, None),
    ("Night Ledger 2", "Mira Quillon"): (None, None),
    (None, "Mira Quillon"): (None, None),
}


def test_title_search_matches_variants_and_rejects_different_books(spark):
    books = [
        book(str(index), None, *search) for index, search in enumerate(EXPECTED_MATCHES)
    ]
    isbn_matched_book = book("has an ISBN hit", "1", "Harbour Lights", "Ann Tessaly")
    result_df = relevance.search_by_title(
        make_df(spark, UNIQUE_BOOKS, [*books, isbn_matched_book]),
        make_df(spark, CATALOG_VOLUMES, CANDIDATE_VOLUMES * 2),
    )
    assert {
        (row.title, row.author): (row.volume_id, row.relevance)
        for row in result_df.collect()
    } == EXPECTED_MATCHES
    assert_scalable_plan(result_df)


def test_title_search_finds_volumes_when_isbn_is_masked(spark, small):
    catalog = load(spark, small, CATALOG_VOLUMES)
    books = (
        queries.match_volumes(spark, small)
        .filter("match_method = 'isbn'")
        .select("book_id", col("volume_id").alias("truth"))
    )
    entries = load(spark, small, LIST_ENTRIES).selectExpr(
        "primary_isbn13 AS book_id", "title", "author"
    )
    with_titles_df = books.join(entries.dropna().dropDuplicates(["book_id"]), "book_id")
    masked_df = with_titles_df.withColumn("primary_isbn13", lit(""))
    isbns = {
        row[0]: row[1]
        for row in catalog.select("volume_id", volumes.volume_isbns()).collect()
    }
    results = relevance.search_by_title(masked_df, catalog).collect()
    correct_matches = [
        row
        for row in results
        if row.book_id.replace("-", "") in (isbns.get(row.volume_id) or [])
    ]
    assert len(correct_matches) > 0.8 * len(results) > 400


def test_title_search_precision_and_recall_with_hard_negatives(spark):
    # Each synthetic book has hard negatives, including a sequel, the same title by another
    # author, a reader's guide and a book by an author with the same surname.
    rng = Random(1)

    def random_word() -> str:
        return "".join(
            rng.choice("bdgklmnrst") + rng.choice("aeiou") for _ in range(3)
        ).title()

    def maybe_add_typo(text: str) -> str:
        pos = rng.choice([pos for pos, letter in enumerate(text) if letter.isalpha()])
        return (
            text[:pos]
            + rng.choice(["", "y", text[pos] * 2, text[pos]])
            + text[pos + 1 :]
        )

    books, catalog = [], []
    for index in range(300):
        title = f"{random_word()} {random_word()}"
        given_name = random_word()
        surname = random_word()
        author = f"{given_name} {surname}"
        hard_negatives = [
            (f"{title} (Book 3)", author),
            (f"{title} Part II", f"{random_word()} {random_word()}"),
            (f"{title} Part II", f"{given_name[0]}yzywy {surname}"),
            (f"{title} 2: A Reader's Guide", f"{random_word()} {random_word()}"),
            (f"{title} {random_word()} 2", author),
        ]
        catalog += [
            volume(f"decoy {index} {n}", t, [a], rank=0)
            for n, (t, a) in enumerate(hard_negatives)
        ]
        if index % 3:
            catalog.append(
                volume(
                    str(index),
                    f"{title}, Vol. 2",
                    [f"{random_word()} {random_word()}", author],
                )
            )
        query_title = maybe_add_typo(title) + rng.choice(
            [" II", ": Book 2", " (Book 2): A Novel"]
        )
        books.append(
            book(
                str(index),
                None,
                query_title.upper(),
                f"{maybe_add_typo(author)} & {random_word()} {random_word()}",
            )
        )
    result_df = relevance.find_volumes(
        make_df(spark, UNIQUE_BOOKS, books),
        make_df(spark, CATALOG_VOLUMES, catalog),
        "book_id",
    )
    matches = result_df.filter("volume_id IS NOT NULL").collect()
    assert all(row.volume_id == row.book_id for row in matches)
    assert len(matches) >= 0.95 * 200


def test_both_title_searches_return_one_row_per_key(spark, roughened):
    volume_columns = [
        ("volume_id", "string"),
        ("volume_title", "string"),
        ("volume_authors", "array<string>"),
    ]
    columns = [
        ("title", "string"),
        ("author", "string"),
        *volume_columns,
        ("relevance", "double"),
    ]
    for query, key in (
        (queries.relevance_title_search, ("book_id", "string")),
        (queries.match_title_lookups, ("lookup_id", "bigint")),
    ):
        result_df = query(spark, roughened)
        rows = result_df.collect()
        assert result_df.dtypes == [key, *columns]
        assert len({row[0] for row in rows}) == len(rows)
        assert sum(row.volume_id is not None for row in rows) > 100


def test_volume_enrichment_rerun_reuses_cached_matches(spark, tiny, tmp_path):
    inputs = (
        table_path(tiny, LIST_ENTRIES),
        table_path(tiny, CATALOG_VOLUMES),
        str(tmp_path),
    )
    metrics = jobs.enrich_from_volumes(spark, *inputs, table_path(tiny, VOLUME_RECORDS))
    assert metrics == {
        row["measure"]: row["row_count"]
        for row in query_duckdb(tiny, enrichment_sql.ENRICHMENT_RECONCILIATION)
    }
    assert (
        read_csv(spark, str(tmp_path / "not_found.csv")).count() == metrics["not_found"]
    )
    assert (
        read_csv(spark, str(tmp_path / "without_pages.csv")).count()
        == metrics["without_pages"]
    )
    is_reusable = "match_method = 'isbn' AND page_count > 0"
    first_run_rows = collect_dicts(
        spark.read.parquet(str(tmp_path / "enriched")).filter(is_reusable)
    )
    assert {row["source"] for row in first_run_rows} == {"cache", "catalog"}

    assert jobs.enrich_from_volumes(spark, *inputs) == metrics
    second_run_df = spark.read.parquet(str(tmp_path / "enriched")).filter(is_reusable)
    assert_same_rows(
        second_run_df, [row | {"source": "cache"} for row in first_run_rows]
    )


def test_trial_run_writes_nothing_when_reconciliation_fails(
    spark, tiny, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        volumes,
        "enrich",
        lambda *inputs, enrich=volumes.enrich: enrich(*inputs).limit(4),
    )
    with pytest.raises(ReconciliationError, match="of 5"):
        jobs.enrich_from_volumes(
            spark,
            table_path(tiny, LIST_ENTRIES),
            table_path(tiny, CATALOG_VOLUMES),
            str(tmp_path),
            trial_limit=5,
        )
    assert not (tmp_path / "enriched").exists()


def test_reconciliation_mismatch_logs_warning(spark, caplog):
    outcomes = make_df(
        spark,
        "source string, match_method string, page_count int",
        [{"source": "cache"}],
    )
    with caplog.at_level(logging.WARNING):
        metrics_df = warn_if_unreconciled(volumes.reconcile(spark.range(2), outcomes))
    assert "1 books found and 0 not found, of 2" in caplog.text
    assert dict(metrics_df.collect())["method:"] == 1


def test_dangling_references_leave_fields_empty(spark):
    def make_work(key, *authors, **fields):
        return {
            "work_key": key,
            "authors": [
                {"author": {"key": f"/authors/{author}"}} for author in authors
            ],
            **fields,
        }

    editions = [
        {
            "isbn13": "1",
            "works": [{"key": "w1"}],
            "authors": [],
            "languages": [{"key": "/languages/"}, None],
        },
        {
            "isbn13": "2",
            "works": [{"key": "w1"}],
            "authors": [{"key": None}],
            "languages": [{"key": "/languages/fre"}],
        },
        {
            "isbn13": "3",
            "works": [{"key": "lost"}],
            "authors": [{"key": "/authors/unrecorded"}],
        },
    ]
    subjects = ["LIST:series=1", *"abcdefghij", "A Trilogy"]
    works = [
        make_work(
            "w1",
            "a",
            "a",
            subjects=subjects,
            first_publish_year=0,
            first_publish_date="May 1999",
        ),
        make_work("w2", "unrecorded", "a"),
        make_work("w3", "a"),
    ]
    documents = [
        {"candidate_id": 2, "isbns": ["1"], "languages": ["ger"]},
        {
            "candidate_id": 1,
            "isbns": ["1-"],
            "languages": ["eng"],
            "first_publish_year": 0,
        },
    ]
    catalog = library.Library(
        make_df(spark, LIBRARY_EDITIONS, editions * 2),
        make_df(spark, LIBRARY_WORKS, works * 2),
        make_df(
            spark,
            LIBRARY_AUTHORS,
            [{"author_key": "a", "author_name": "", "personal_name": "Doe, Jo"}] * 2,
        ),
        make_df(spark, SEARCH_DOCS, documents),
    )
    records = library.library_records(catalog, works_counted=2).orderBy(
        "primary_isbn13"
    )
    columns = [
        "ol_author_name",
        "author_total_works",
        "ol_languages",
        "series_name",
        "ol_first_publish_year",
        size("ol_subjects"),
    ]
    assert records.select(columns).collect() == [
        ("Doe, Jo", 2, ["eng"], "A Trilogy", 1999, 10),
        (None, 0, ["fre"], "A Trilogy", 1999, 10),
        (None, 1, [], None, None, 0),
    ]


def test_interrupted_library_enrichment_resumes_with_same_result(
    spark, tiny, tmp_path, monkeypatch
):
    schemas = (
        VOLUME_RECORDS,
        LIBRARY_EDITIONS,
        LIBRARY_WORKS,
        LIBRARY_AUTHORS,
        SEARCH_DOCS,
    )
    arguments = [
        *(table_path(tiny, schema) for schema in schemas),
        str(tmp_path),
        table_path(tiny, LIBRARY_RECORDS),
    ]
    expected = query_duckdb(tiny, enrichment_sql.NEW_LIBRARY_RECORDS)

    def append_partial_and_interrupt(df, location, original_append=jobs.append_table):
        original_append(df.limit(3), location)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(jobs, "append_table", append_partial_and_interrupt)
        jobs.enrich_from_library(spark, *arguments)
    resumed_metrics = jobs.enrich_from_library(spark, *arguments)
    assert resumed_metrics["added"] == len(expected) - 3
    assert jobs.enrich_from_library(spark, *arguments) == {
        "pending": resumed_metrics["not_found"],
        "added": 0,
        "not_found": resumed_metrics["not_found"],
    }

    existing_df = load(spark, tiny, LIBRARY_RECORDS)
    output_df = spark.read.parquet(str(tmp_path / "library_records"))
    assert collect_dicts(existing_df.exceptAll(output_df)) == []
    assert output_df.count() == existing_df.count() + len(expected)
    assert output_df.count() == output_df.select("library_record_id").distinct().count()
    assert_same_rows(
        read_table(spark, str(tmp_path / "new_records.jsonl"), DECODED_LIBRARY_RECORDS),
        expected,
    )
    assert (
        read_csv(spark, str(tmp_path / "not_found.csv")).count()
        == resumed_metrics["not_found"]
    )
