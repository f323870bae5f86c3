"""Tests for jobs that ingest external files: raw list responses, blocklists and book records."""

import json
import os
import re

import pytest

from shelfspark.errors import InputError
from shelfspark.jobs.blocklist import import_blocklists
from shelfspark.jobs.inputs import read_screen
from shelfspark.plans import screening
from shelfspark.schemas import SCREEN_PHRASES, SEARCH_DOCS, SUBMISSIONS
from shelfspark.sources.readers import load
from shelfspark.streaming.lists import current_entries, ingest_lists
from tests.support import physical_plan, save


def make_response(list_code: str) -> str:
    book_list = {
        "list_name_encoded": list_code,
        "books": [{"rank": 1, "title": f"Café {list_code}"}],
    }
    results = {"published_date": "2026-05-03", "lists": [book_list]}
    return json.dumps({"results": results}, indent=1, ensure_ascii=False) + " \r\n"


def test_import_blocklists_resolves_columns_per_file(spark, tmp_path, caplog):
    isbn_a, isbn_b = "9780000000001", "9780000000002"
    files = {
        "a.csv": (
            f'primary_isbn13,isbn_13,name,book_title,contributor\n{isbn_a},{isbn_a},Unused,"A, b",Jo\n'
        ),
        "b.csv": f"isbn13,primary_isbn13,title\n{isbn_b},{isbn_a},Other\n",
        "c.csv": f"isbn13,title\n{isbn_b},Other\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    *valid_paths, invalid_path = (str(tmp_path / name) for name in files)
    keys_path = str(tmp_path / "keys")
    assert import_blocklists(spark, valid_paths, keys_path) == {
        "isbn": 2,
        "author": 1,
        "book": 1,
    }
    assert "b.csv has no author column" in caplog.text
    expected = [
        ("author", "jo", 1),
        ("book", "a b|jo", 1),
        ("isbn", isbn_a, 2),
        ("isbn", isbn_b, 1),
    ]
    assert sorted(spark.read.parquet(keys_path).collect()) == expected

    rules = read_screen(
        spark, keys_path, save(tmp_path / "phrases.parquet", SCREEN_PHRASES, [])
    )
    assert sorted(rules.keys.collect()) == [
        (k, key, f"listed_{k}") for k, key, _ in expected
    ]
    with pytest.raises(InputError, match="primary_isbn13"):
        import_blocklists(spark, [invalid_path], keys_path)


def test_screening_plan_does_not_grow_with_phrase_count(spark, tiny):
    def get_plan_operators(num_phrases: int) -> list[str]:
        blocked_phrases_df = spark.range(num_phrases).selectExpr(
            "'barred ' || id AS phrase", "'title' AS applies_to"
        )
        rules = screening.Screen.of(
            spark.range(1).selectExpr("'' AS kind", "'' AS match_key"),
            blocked_phrases_df,
        )
        plan = physical_plan(
            screening.screen_documents(load(spark, tiny, SEARCH_DOCS), rules)
        )
        return re.findall(r"(?m)^\W*(\w+)", plan)

    assert get_plan_operators(1000) == get_plan_operators(98)


def collect_scored_and_quarantined(spark, output_dir) -> tuple[dict, list]:
    scored_df, quarantine_df = (
        spark.read.parquet(str(output_dir / name)) for name in ("scored", "quarantine")
    )
    return {row.id: row for row in scored_df.collect()}, quarantine_df.collect()
