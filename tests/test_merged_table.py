"""Tests that merged table profiles are exact without materializing the join."""

import pytest

from shelfspark.jobs.analysis import write_profile_report
from shelfspark.operators import statistics
from shelfspark.plans import class_profiles, labeling, merging
from shelfspark.plans.merged_table import MergedTable
from shelfspark.queries import analysis
from shelfspark.schemas import LABELED_BOOKS, LIBRARY_RECORDS, VOLUME_RECORDS
from shelfspark.sources.readers import load, read_csv, table_path
from shelfspark.storage import stored
from tests.support import assert_same_rows, save

ROWS_PER_SIDE = 60_000
NUM_PAIRS = ROWS_PER_SIDE * ROWS_PER_SIDE


@pytest.fixture(scope="module")
def one_isbn(tmp_path_factory) -> str:
    """Write skewed tables that join to 3.6 billion rows on one ISBN, plus one unmatched book."""
    data_dir = tmp_path_factory.mktemp("one-isbn")
    volume_rows = [
        {
            "primary_isbn13": "1",
            "page_count": 100 + 100 * (n % 2),
            "weeks_on_list": n % 2,
        }
        for n in range(ROWS_PER_SIDE)
    ]
    library_rows = [
        {"primary_isbn13": "1", "ol_number_of_pages": 50 + 100 * (n % 2)}
        for n in range(ROWS_PER_SIDE)
    ]
    for schema, rows in (
        (VOLUME_RECORDS, [*volume_rows, {}]),
        (LIBRARY_RECORDS, library_rows),
    ):
        rows_with_ids = (
            row | {schema.row_id: row_id} for row_id, row in enumerate(rows)
        )
        save(data_dir / f"{schema.name}.parquet", schema, rows_with_ids)
    return str(data_dir)


def test_page_count_gap_summary_covers_all_pairs(spark, one_isbn):
    gap = (
        analysis.numeric_summary(spark, one_isbn)
        .where("column_name = 'page_count_gap'")
        .first()
    )
    assert (gap.value_count, gap.mean, gap.min_value, gap.max_value) == (
        NUM_PAIRS,
        50,
        -50,
        150,
    )


def test_unmatched_book_is_counted_once(spark, one_isbn):
    counts = analysis.categorical_summary(spark, one_isbn)
    matches = counts.where("column_name = 'has_library_match'").select(
        "value", "row_count"
    )
    assert dict(matches.collect()) == {"true": NUM_PAIRS, "false": 1}
    report = analysis.missingness_report(spark, one_isbn)
    missing = dict(report.select("column_name", "missing_count").collect())
    assert missing["ol_number_of_pages"] == missing["page_count_gap"] == 1
    assert missing["year_gap"] == missing["ol_publisher"] == NUM_PAIRS + 1


def test_correlations_cover_all_pairs(spark, one_isbn):
    rows = {
        row.feature: row
        for row in analysis.target_correlations(spark, one_isbn).collect()
    }
    expected = {"page_count": 1, "ol_number_of_pages": 0, "page_count_gap": 0.5**0.5}
    assert {name: rows[name].correlation for name in expected} == pytest.approx(
        expected, abs=1e-9
    )
    assert {rows[name].pair_count for name in expected} == {NUM_PAIRS}


def test_join_correlation_is_numerically_stable_and_null_for_constants(spark):
    left = spark.range(90).selectExpr(
        "nullif(int(sqrt(id)), 9) AS key",
        "1e9 + nullif(id, 17) AS large",
        "4.1D AS same",
    )
    right = spark.range(40).selectExpr(
        "nullif(id % 7, 2) AS key", "id % 7 * 3 + id % 5 AS other"
    )
    pairs = [("other", "large"), ("same", "other")]
    observations = statistics.joined_observations(left, right, "key", pairs)
    varying, constant = sorted(statistics.correlations(observations, pairs).collect())
    joined = left.join(right, "key").dropna().toPandas()
    assert varying.pair_count == len(joined)
    assert varying.correlation == pytest.approx(
        joined.large.corr(joined.other), abs=1e-7
    )
    assert constant.correlation is None


def test_profile_report_covers_all_pairs(spark, one_isbn, tmp_path):
    input_paths = (
        table_path(one_isbn, schema) for schema in (VOLUME_RECORDS, LIBRARY_RECORDS)
    )
    negative_row = {"row_id": 1, "is_bestseller": 0}
    negatives_path = save(tmp_path / "negatives.parquet", LABELED_BOOKS, [negative_row])
    metrics = write_profile_report(
        spark, *input_paths, negatives_path, str(tmp_path / "report")
    )
    assert (metrics["positives"], metrics["negatives"]) == (NUM_PAIRS + 1, 1)
    coverage = read_csv(spark, str(tmp_path / "report" / "coverage_by_class.csv"))
    page_coverage = coverage.where(
        "feature = 'page_count' AND class_label LIKE 'positive%'"
    ).first()
    assert int(page_coverage.populated_count) == NUM_PAIRS


def test_weighted_class_profiles_match_materialized_join(spark, roughened):
    records = [
        load(spark, roughened, schema) for schema in (VOLUME_RECORDS, LIBRARY_RECORDS)
    ]
    negatives = load(spark, roughened, LABELED_BOOKS).where("is_bestseller = 0")
    joined_df = stored(
        labeling.labeled_books(merging.merged_features(*records), negatives), "listed"
    )
    weighted_df = labeling.weighted_labeled_books(
        MergedTable.of_records(*records), negatives
    )
    weighted_df = stored(weighted_df, "weighted")
    for name in ("class_balance", "coverage_by_class", "distribution_by_class"):
        profile_fn = getattr(class_profiles, name)
        assert_same_rows(profile_fn(weighted_df), profile_fn(joined_df))
