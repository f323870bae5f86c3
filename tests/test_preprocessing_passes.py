"""Tests for the execution cost of fitting the preprocessor. All data is synthetic."""

from shelfspark.ml.features import NUMERIC_FEATURES
from shelfspark.ml.preprocessing import compute_scaling_stats
from shelfspark.ml.stages.items import top_items


def test_scaling_stats_are_computed_in_a_single_pass(spark):
    reads = spark.sparkContext.accumulator(0)
    width = len(NUMERIC_FEATURES)
    rdd = spark.sparkContext.range(5, numSlices=2).map(
        lambda n: reads.add(1) or [n] * width
    )
    features_df = spark.createDataFrame(
        rdd, ", ".join(f"{name} int" for name in NUMERIC_FEATURES)
    )
    assert [row.fill_value for row in compute_scaling_stats(features_df).collect()] == [
        2.0
    ] * width
    assert reads.value == 5


def test_top_items_counts_without_interpreted_lambdas(spark, capsys):
    tag_lists = [["b", "a", "b"], ["b"], [], None, ["c"] * 50_000]
    df = spark.createDataFrame([[items] for items in tag_lists], "tags array<string>")
    top_items_df = top_items(df, "tags", 5, "tag_").select(
        "item", "occurrences", "row_count"
    )
    assert sorted(top_items_df.collect()) == [
        ("a", 1, 1),
        ("b", 3, 2),
        ("c", 50_000, 1),
    ]
    top_items_df.explain()
    assert "lambda" not in capsys.readouterr().out
