"""Tests comparing the generic operators with brute-force results on small, skewed inputs."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, rand, spark_partition_id, xxhash64

from shelfspark.errors import InputError
from shelfspark.operators import sampling, sketches, statistics
from shelfspark.operators.components import connected_components
from shelfspark.operators.dedup import deduplicate_by_key, lowest, require_unique
from shelfspark.operators.joins import lookup_join, salted_left_join
from shelfspark.operators.ranking import most_common, value_counts
from tests.support import assert_same_rows, collect_dicts, make_df, physical_plan


def test_deduplicate_keeps_top_row_intact_and_ranks_nulls_last(spark):
    rows = [
        {"key": "a", "weeks": None, "id": 1, "note": "unknown run"},
        {"key": "a", "weeks": 0, "id": 3, "note": "later"},
        {"key": "a", "weeks": 0, "id": -(2**63), "note": None},
        {"key": None, "weeks": None, "id": 4, "note": "alone"},
    ]
    df = make_df(spark, "key string, weeks int, id bigint, note string", rows)
    assert_same_rows(deduplicate_by_key(df, ["key"], ["weeks", lowest("id")]), rows[2:])


def test_require_unique_rejects_duplicate_keys_but_allows_nulls(spark):
    require_unique(make_df(spark, "key string", [{}, {}, {"key": "a"}]), "key", "facts")
    with pytest.raises(InputError, match="'a' 2 times"):
        require_unique(make_df(spark, "key string", [{"key": "a"}] * 2), "key", "facts")


def test_lookup_join_enables_skew_join_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup = (
        spark.range(120_000)
        .groupBy(expr("id div 2 AS key"))
        .agg(F.max("id").alias("value"))
    )
    summaries = [
        joined_df.groupBy("key").agg(F.max("text"), F.sum("value"))
        for joined_df in (
            lookup_join(df, lookup, "key"),
            df.join(lookup, "key", "left"),
        )
    ]
    assert_same_rows(*summaries)
    assert ["skew=true" in physical_plan(summary) for summary in summaries] == [
        True,
        False,
    ]


@pytest.mark.parametrize("rows_per_salt", [1, 7, 1000])
def test_salted_join_matches_plain_left_join(spark, rows_per_salt):
    left = make_df(
        spark,
        "key string, a int",
        (
            {"key": key, "a": a}
            for a, key in enumerate(["hot"] * 2 + ["few", "none", None] * 9)
        ),
    )
    keys = ["hot"] * 40 + ["few", "few", "unasked", None, None]
    right = make_df(
        spark, "key string, b int", ({"key": key, "b": b} for b, key in enumerate(keys))
    )
    salted_df = salted_left_join(left, right, "key", ("a", "b"), rows_per_salt)
    assert_same_rows(salted_df, left.join(right, "key", "left"))


@pytest.mark.parametrize(("left_every", "right_every"), [(3, 200), (200, 3)])
def test_salted_join_balances_partitions_with_high_fanout(
    spark, configure, left_every, right_every
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left, right = (
        spark.range(60_000).selectExpr(
            f"if(id % {interval} = 0, 0, id) AS key", f"id AS {name}"
        )
        for name, interval in (("a", left_every), ("b", right_every))
    )
    joined_df = salted_left_join(left, right, "key", ("a", "b"))
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) > 6_000_000
        and max(partition_sizes) < 2 * sum(partition_sizes) / 8
    )


def test_most_common_breaks_ties_and_limits_before_shuffle(spark):
    df = make_df(
        spark,
        "genre string",
        ({"genre": genre} for genre in ["b", "a", None, "Z", "c", "c"]),
    )
    ranked_df = most_common(value_counts(df, ["genre"]), 4)
    assert [row.value for row in sorted(ranked_df.collect())] == ["c", "Z", "a", "b"]
    assert "row_number(), 4, Partial" in physical_plan(ranked_df)


@pytest.fixture(scope="module")
def measurements(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "wide": rng.standard_cauchy(1000) * 1e3,
            "ties": rng.integers(-3, 4, 1000).astype(float),
            "narrow": 1e6 + rng.random(1000),
            "constant": 0.1,
            "single": [7.0] + [np.nan] * 999,
            "absent": np.nan,
        }
    )
    pdf.loc[rng.random(1000) < 0.3, "ties"] = np.nan
    records = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    schema = ", ".join(f"{name} double" for name in pdf)
    return pdf, make_df(spark, schema, records).repartition(5)


def test_describe_is_exact(measurements):
    pdf, df = measurements
    summary_pdf = statistics.describe(df, list(pdf)).toPandas()
    summary_pdf = summary_pdf.set_index("feature").loc[list(pdf)]
    np.testing.assert_allclose(
        summary_pdf[["value_count", *statistics.STATISTICS]],
        pdf.describe().T,
        rtol=1e-8,
        atol=1e-12,
    )
    assert summary_pdf.loc["constant", ["mean", "std"]].tolist() == [0.1, 0.0]


def test_correlations_use_pairwise_complete_rows(measurements):
    pdf, df = measurements
    pairs = [(a, b) for a in pdf for b in pdf]
    observations = statistics.observations(df, pairs)
    matrix = (
        statistics.correlations(observations, pairs)
        .toPandas()
        .pivot(index="feature_a", columns="feature_b")
    )
    columns = sorted(pdf)
    np.testing.assert_allclose(matrix["correlation"], pdf[columns].corr(), atol=1e-7)
    non_null_mask = pdf[columns].notna().astype(int)
    np.testing.assert_array_equal(matrix["pair_count"], non_null_mask.T @ non_null_mask)


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    df = make_df(spark, "x int", ({"x": x} for x in [1, 1, 1, 100, None]))
    (box_stats,) = collect_dicts(
        statistics.box_statistics(statistics.tally(df, ["x"]), [])
    )
    assert list(box_stats.values()) == ["x", 4, 1, 1, 1, 25.75, 25.75]


@pytest.mark.parametrize(
    "values, edges, counts",
    [
        ([-4, -2, -1, 4, None], [-4, -2, 0, 2], [1, 2, 0, 1]),
        (
            [-(2**31), 2**31 - 1],
            [-(2**31) + step * (2**32 - 1) / 4 for step in range(4)],
            [1, 0, 0, 1],
        ),
        ([3, 3], [2.5, 2.75, 3, 3.25], [0, 0, 2, 0]),
        ([None], [], []),
    ],
)
def test_histogram(spark, values, edges, counts):
    bins = sorted(
        statistics.histogram(
            make_df(spark, "x int", ({"x": x} for x in values)), "x", 4
        ).collect()
    )
    assert [row.bin_low for row in bins] == edges
    assert [row.row_count for row in bins] == counts


def test_stratified_split_is_exact_random_and_independent_of_partitioning(spark):
    df = spark.range(3008).selectExpr(
        "id", "CASE WHEN id < 2 THEN 2 WHEN id < 1005 THEN 1 ELSE 0 END AS label"
    )
    split_df = sampling.stratified_split(df, ["label"], "id")
    assert_same_rows(
        split_df,
        sampling.stratified_split(df.orderBy(rand(1)).repartition(7), ["label"], "id"),
    )
    pdf = split_df.toPandas()
    test_pdf = pdf[pdf.split == "test"]
    assert test_pdf.label.value_counts().to_dict() == {0: 401, 1: 201}
    assert test_pdf.fold.isna().all()
    assert abs(test_pdf[test_pdf.label == 0].id.mean() - 2006) < 90
    sizes = pdf[pdf.label < 2].groupby("label").fold.value_counts().unstack()
    assert sizes.shape == (2, 5) and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    assert collect_dicts(
        split_df.exceptAll(sampling.stratified_split(df, ["label"], "id", seed=1))
    )


@pytest.mark.parametrize("partitions", ["3", "300"])
def test_quota_sample_selects_rows_with_lowest_hashes(spark, configure, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    df = spark.range(50_000).selectExpr(
        "id", "CASE WHEN id < 9 THEN id div 3 ELSE 3 END AS year"
    )
    quotas = {0: 10, 1: 0, 3: 700, 4: 5}
    quotas_df = make_df(
        spark,
        "year bigint, quota int",
        ({"year": year, "quota": quota} for year, quota in quotas.items()),
    )
    expected, sampled_counts = [], Counter()
    for row in df.orderBy(xxhash64(lit(42), "id")).collect():
        if sampled_counts[row.year] < quotas.get(row.year, 0):
            sampled_counts[row.year] += 1
            expected.append(row.asDict() | {"draw_no": sampled_counts[row.year]})
    assert_same_rows(sampling.quota_sample(df, "year", "id", quotas_df), expected)


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = [(node, node + 1) for node in range(199)]
    star = [(node, 1000) for node in range(1000, 1100)]
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        ({"a": a, "b": b} for a, b in [*chain, *star, *star, (-1, -1)]),
    )
    labels_pdf = connected_components(edges_df).toPandas()
    components = sorted(
        sorted(nodes) for _, nodes in labels_pdf.groupby("component").node
    )
    assert components == [[-1], list(range(200)), list(range(1000, 1100))]


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, "a bigint, b bigint", [])).isEmpty()


def test_distinct_estimates_count_empty_strings_but_not_nulls(spark):
    df = spark.range(90_003).selectExpr(
        "if(id < 3, 'few', 'many') AS kind",
        "CASE id WHEN 0 THEN '' WHEN 1 THEN NULL ELSE string(id % 60000) END AS text",
    )
    estimates = {
        row.kind: row
        for row in sketches.estimate_distinct_counts(
            df, "kind", {"texts": "text"}, "all"
        ).collect()
    }
    assert estimates["few"].texts == 2
    assert estimates["all"].row_count == 90_003
    assert estimates["all"].texts == pytest.approx(60_001, rel=0.05)


def test_frequent_items_are_within_error_bounds(spark):
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 198 = 1 THEN 'just in'"
        " WHEN id % 252 = 2 THEN 'just out' ELSE string(id) END AS tag"
    )
    estimates = {
        row.item: row.estimate
        for row in sketches.frequent_items(df, "tag", 0.005, 0.001).collect()
    }
    assert estimates == pytest.approx({"hot": 66_667, "just in": 1011}, abs=200)
    assert (
        collect_dicts(
            sketches.frequent_items(df.where("tag = ''"), "tag", 0.005, 0.001)
        )
        == []
    )


@pytest.mark.parametrize("members", [0, 1, 20_000])
def test_bloom_filter_has_no_false_negatives(spark, members):
    probes = spark.range(100_000)
    known = spark.range(members)
    flagged = sketches.flag_with_bloom_filter(
        probes, known, "id", members, "maybe"
    ).where("maybe")
    assert flagged.where(col("id") < members).count() == members
    assert flagged.where(col("id") >= members).count() < 400


def test_distribution_distances_match_hand_computed_values(spark):
    cells = [
        *(
            ("tied", value, None, a, b)
            for value, a, b in ((1, 2, 0), (2, 1, 1), (9, 1, 3))
        ),
        ("tied", None, None, 5, 0),
        *(
            ("named", None, name, a, b)
            for name, a, b in (("x", 3, 1), ("y", 1, 0), ("z", 0, 1))
        ),
        ("one-sided", 1, None, 2, 0),
        ("one-sided", None, None, 0, 3),
    ]
    rows = (
        dict(zip(("feature", "value", "category", "a", "b"), cell)) for cell in cells
    )
    counts = make_df(
        spark, "feature string, value double, category string, a long, b long", rows
    )
    assert sorted(statistics.distribution_distances(counts, ["feature"]).collect()) == [
        ("named", 4, 2, 0, 0, 0.5),
        ("one-sided", 2, 3, 0, 3, None),
        ("tied", 9, 4, 5, 0, 0.5),
    ]
