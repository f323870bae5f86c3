"""Tests for the cleaning and profiling jobs and the data passed between jobs."""

import pandas as pd
import pytest

from shelfspark.jobs import analysis as jobs
from shelfspark.jobs import blocklist, negatives
from shelfspark.ml.learners import LOGISTIC
from shelfspark.queries import analysis as queries
from shelfspark.queries import analysis_sql
from shelfspark.schemas import LIBRARY_RECORDS, VOLUME_RECORDS, TableSchema
from shelfspark.sources.readers import read_csv, read_table
from tests.support import assert_same_rows, physical_plan, save, query_duckdb


def test_cleaning_scores_completeness_and_flags_missing_values_before_imputing(
    spark, tmp_path
):
    books = [
        {"record_id": n, "primary_isbn13": "nan", "page_count": pages}
        for n, pages in enumerate([1, 2, 3, 4])
    ]
    books.append(
        {"record_id": 4, "primary_isbn13": "970.0", "page_count": 0, "categories": "[]"}
    )
    library_records = [
        {"library_record_id": 2, "primary_isbn13": "970", "ol_publisher": "Later"},
        {
            "library_record_id": 1,
            "primary_isbn13": " 970",
            "ol_publisher": "First",
            "is_series": "yes",
        },
        {"library_record_id": 3, "primary_isbn13": "nan"},
    ]
    metrics = jobs.clean_combined_sources(
        spark,
        save(tmp_path / "books.parquet", VOLUME_RECORDS, books),
        save(tmp_path / "facts.parquet", LIBRARY_RECORDS, library_records),
        str(tmp_path / "cleaned"),
    )
    assert (metrics["matched_rows"], metrics["unmatched_rows"]) == (1, 4)
    assert metrics["rows_per_completeness_score"] == {1: 4, 3: 1}
    assert metrics["missing_before"]["page_count_clean"] == 1
    assert metrics["missing_after"]["page_count_clean"] == 0
    assert metrics["missing_after"]["ol_edition_count"] == 5
    row = spark.read.parquet(str(tmp_path / "cleaned")).where("record_id = 4").first()
    assert (row.page_count_clean, row.page_count_clean_missing) == (2.5, True)
    assert (row.final_publisher, row.is_series) == ("First", False)


def test_profile_query_prunes_unused_columns(spark, tiny):
    plan = physical_plan(queries.long_run_rate_by_genre(spark, tiny))
    assert "categories" in plan
    assert not any(
        unused in plan for unused in ("volume_description", "ol_subjects", "Subquery")
    )


def test_profile_report_overwrites_existing_tables(spark, tiny, small, tmp_path):
    for data_dir, with_charts in ((small, False), (tiny, True)):
        paths = (
            f"{data_dir}/{name}.parquet"
            for name in ("volume_records", "library_records", "labeled_books")
        )
        metrics = jobs.write_profile_report(
            spark, *paths, str(tmp_path), chart_tables=with_charts
        )
    assert len(list(tmp_path.glob("*.csv"))) == 16
    schema = TableSchema("summary", dict(queries.numeric_summary(spark, tiny).dtypes))
    assert_same_rows(
        read_table(spark, str(tmp_path / "numeric_summary.csv"), schema),
        query_duckdb(tiny, analysis_sql.NUMERIC_SUMMARY),
    )
    balance_df = read_csv(spark, str(tmp_path / "class_balance.csv"))
    class_counts = dict(balance_df.select("class_label", "row_count").collect())
    assert int(class_counts["positive_bestseller"]) == metrics["merged_rows"]


def test_approx_quartiles_are_within_one_percent_rank_error(spark, medium):
    books = pd.read_parquet(f"{medium}/labeled_books.parquet")
    estimates = queries.approx_class_quartiles(spark, medium).collect()
    assert len(estimates) == 8
    for row in estimates:
        values = books.loc[
            books.is_bestseller == row.is_bestseller, row.feature
        ].dropna()
        assert row.value_count == len(values)
        for q, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert estimate in values.to_numpy()
            assert (
                (values < estimate).mean() - 0.01
                <= q
                <= (values <= estimate).mean() + 0.01
            )
