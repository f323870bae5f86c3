"""Tests for weekly payloads and the list archive. All payloads, valid or not, are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest
from shelfspark.jobs.blocklist import WeekCheckpoint, build_blocklist
from shelfspark.plans import archive
from shelfspark.queries import lists as queries
from shelfspark.queries import lists_sql
from shelfspark.schemas import LIST_ENTRIES, WEEKLY_PAYLOADS
from shelfspark.sources.readers import load, read_csv, table_path
from shelfspark.sources.writers import write_table
from tests.support import assert_same_rows, make_df, physical_plan, save, query_duckdb


def week(week_index: int) -> date:
    return date(2000, 1, 2) + timedelta(weeks=week_index)


def make_response(
    fetch_id: int,
    week_index: int,
    previous_week_index: int | None = None,
    lists=(),
    hour: int = 0,
) -> dict:
    results = {
        "published_date": str(week(week_index)),
        "previous_published_date": (
            "" if previous_week_index is None else str(week(previous_week_index))
        ),
        "lists": [
            {
                "list_name_encoded": list_code,
                "books": [{"title": title} for title in titles],
            }
            for list_code, titles in lists
        ],
    }
    fetched_at = datetime(2026, 1, 1, hour, tzinfo=UTC)
    return {
        "fetch_id": fetch_id,
        "fetched_at": fetched_at,
        "payload": json.dumps({"results": results}),
    }


DATED_PAYLOAD_TEMPLATE = '{"results": {"published_date": "2026-05-03"%s}}'
EXPECTED_STATUSES = {
    None: "empty",
    " \xa0\n": "empty",
    "<html>": "malformed",
    "null": "malformed",
    f"[{DATED_PAYLOAD_TEMPLATE % ''}]": "malformed",
    (DATED_PAYLOAD_TEMPLATE % "")[:-1]: "malformed",
    DATED_PAYLOAD_TEMPLATE % "" + " and more": "malformed",
    DATED_PAYLOAD_TEMPLATE % "" + "}": "malformed",
    DATED_PAYLOAD_TEMPLATE % "" + "]}": "malformed",
    DATED_PAYLOAD_TEMPLATE % "" + DATED_PAYLOAD_TEMPLATE % "": "malformed",
    DATED_PAYLOAD_TEMPLATE % "" + "," + DATED_PAYLOAD_TEMPLATE % "": "malformed",
    (DATED_PAYLOAD_TEMPLATE % "").replace('"', "'"): "malformed",
    DATED_PAYLOAD_TEMPLATE % ",": "malformed",
    DATED_PAYLOAD_TEMPLATE % ', "x": NaN': "malformed",
    DATED_PAYLOAD_TEMPLATE % ', "lists": [{"books": [{"rank": 1 2}]}]': "malformed",
    DATED_PAYLOAD_TEMPLATE % ', "lists": [{"books": [{"rank": oops}]}]': "malformed",
    DATED_PAYLOAD_TEMPLATE
    % ', "lists": [{"books": [{"title": "raw\ttab"}]}]': "malformed",
    DATED_PAYLOAD_TEMPLATE
    % ', "lists": [{"books": [{"title": "bad \\q"}]}]': "malformed",
    "{}": "no_date",
    '{"results": []}': "no_date",
    '{"results": "none"}': "no_date",
    '{"results": {"published_date": 20260503}}': "no_date",
    '{"results": {"published_date": "2026-02-30"}}': "no_date",
    "\n " + DATED_PAYLOAD_TEMPLATE % "" + "\n": "usable",
    DATED_PAYLOAD_TEMPLATE % ', "lists": null': "usable",
    DATED_PAYLOAD_TEMPLATE % ', "lists": [{"books": [{"rank": "first"}]}]': "usable",
}


def test_payload_is_parsed_once(spark, tiny):
    assert (
        physical_plan(queries.flatten_list_payloads(spark, tiny)).count("from_json")
        == 1
    )


def test_unique_books_keeps_entry_with_most_weeks_on_list(spark):
    entries = [
        {"entry_id": 1, "primary_isbn13": "970", "list_rank": 1, "list_name": "A"},
        {
            "entry_id": 3,
            "primary_isbn13": "970 ",
            "weeks_on_list": 5,
            "list_rank": 2,
            "list_name": "B",
        },
        {"entry_id": 2, "primary_isbn13": "970", "weeks_on_list": 5, "list_rank": 9},
        {"entry_id": 4, "primary_isbn13": "NaN", "title": " T"},
    ]
    books = archive.unique_books(make_df(spark, LIST_ENTRIES, entries))
    actual = books.select(
        "book_id", "primary_isbn13", "list_rank", "num_lists_appeared"
    ).collect()
    assert sorted(actual) == [(" T - nan", None, None, 0), ("970", "970", 9, 2)]


def test_interrupted_blocklist_run_resumes_then_resets_checkpoint(
    spark, tiny, tmp_path, monkeypatch
):
    output = str(tmp_path / "blocklist")

    def run():
        return build_blocklist(
            spark, table_path(tiny, WEEKLY_PAYLOADS), output, weeks_per_step=20
        )

    def save_and_interrupt(checkpoint, weeks, df, original_save=WeekCheckpoint.save):
        original_save(checkpoint, weeks, df)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(WeekCheckpoint, "save", save_and_interrupt)
        run()
    assert run()["weeks_resumed"] == 20
    assert_same_rows(
        spark.read.parquet(output), query_duckdb(tiny, lists_sql.BLOCKLIST_OF_PAYLOADS)
    )
    assert run()["weeks_resumed"] == 0


def test_cardinality_estimates_are_within_five_percent(spark, medium):
    exact_counts = query_duckdb(
        medium,
        """SELECT coalesce(period, 'all') AS period, count(*) AS entries,
                  count(DISTINCT title) AS titles, count(DISTINCT author) AS authors,
                  count(DISTINCT primary_isbn13) AS isbns
           FROM (SELECT *, coalesce(year(published_date)::VARCHAR, 'unknown') AS period
                 FROM list_entries)
           GROUP BY ROLLUP (period)""",
    )
    estimates = {
        row.period: row
        for row in queries.approx_list_cardinalities(spark, medium).collect()
    }
    assert len(estimates) == len(exact_counts)
    for period, entry_count, *distinct_counts in (row.values() for row in exact_counts):
        assert estimates[period].entry_count == entry_count
        assert list(estimates[period][2:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
