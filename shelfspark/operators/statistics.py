"""Exact descriptive statistics.

Spark's ``percentile`` collects all distinct values of a group in one task. Here the rows are first
aggregated to value counts, and quantiles are computed from distributed cumulative sums.
A ``weight`` is a SQL expression for the positive number of rows that each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from shelfspark.functions.literals import create_literal_df
from shelfspark.functions.numbers import percent
from shelfspark.operators.joins import lookup_join
from shelfspark.operators.ranking import running_totals
from shelfspark.storage import checkpoint_rows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")

# Log-scale buckets: each spans a relative difference of about 1/1,024.
_VALUE_BUCKET_SQL = "zeroifnull(floor(sign(value) * log1p(abs(double(value))) * 1024))"

# Maximum whisker length of a box plot, as a multiple of the interquartile range (IQR).
_WHISKER_IQR_MULTIPLIER = 1.5


def tally(
    rows: DataFrame,
    columns: Sequence[str],
    groups: Sequence[str] = (),
    weight: str = "1L",
) -> DataFrame:
    """Count each ``value`` of numeric columns, including null, per group and ``feature``."""
    values = _unpivot_features(
        rows.selectExpr(*groups, *columns, f"{weight} AS n"), columns, [*groups, "n"]
    )
    return values.groupBy(*groups, "feature", "value").agg(
        expr("sum(n) AS occurrences")
    )


def _unpivot_features(
    rows: DataFrame, columns: Sequence[str], id_columns: list[str]
) -> DataFrame:
    doubles = rows.selectExpr(
        *id_columns, *(f"double({column}) AS {column}" for column in columns)
    )
    return doubles.unpivot(id_columns, None, "feature", "value")


def describe_value_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute summary statistics per group and feature from value counts.

    Returns the non-null, null and zero counts, and :data:`STATISTICS`. ``std`` is the sample
    standard deviation. Quantile p is linearly interpolated at position p(n - 1) of the n sorted
    values.
    """
    keys = [*groups, "feature"]
    weighted = counts.selectExpr(
        "*", "if(value IS NULL, 0, occurrences) AS n", "value * occurrences AS amount"
    )
    cumulative = running_totals(
        weighted, keys, ["value"], expr(_VALUE_BUCKET_SQL), ["n", "amount"]
    )

    mean = "try_divide(amount_total, n_total)"
    # Special-case constants so that floating-point error cannot alter their mean or zero variance.
    is_constant = "min(value) = max(value)"
    sum_of_squares = f"if({is_constant}, 0, sum(n * pow(value - {mean}, 2)))"
    agg_exprs = [
        "sum(n) AS value_count",
        "sum(occurrences - n) AS missing_count",
        "sum(if(value = 0, n, 0)) AS zero_count",
        f"if({is_constant}, min(value), max({mean})) AS mean",
        f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS std",
        "min(value) AS min_value",
        *(
            f"{_quantile_sql(probability)} AS {name}"
            for name, probability in QUARTILES.items()
        ),
        "max(value) AS max_value",
    ]
    return cumulative.groupBy(keys).agg(*map(expr, agg_exprs))


def _quantile_sql(probability: float) -> str:
    position = f"((n_total - 1) * {probability}D)"
    lower = f"max(value) FILTER (WHERE n_before <= floor({position}))"
    upper = f"max(value) FILTER (WHERE n_before <= ceil({position}))"
    return f"{lower} + (double({upper}) - {lower}) * max({position} % 1)"


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one :func:`describe_value_counts` row per column, even if the input is empty."""
    return describe_features(tally(rows, columns), columns)


def describe_features(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one :func:`describe_value_counts` row per feature, even if absent from ``counts``."""
    placeholders = create_literal_df(
        counts.sparkSession,
        [{"feature": feature, "occurrences": 0} for feature in features],
        "feature string, value double, occurrences bigint",
    )
    return describe_value_counts(counts.unionByName(placeholders))


def medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``median`` per ``feature``, averaging the middle values for even counts."""
    return describe_value_counts(tally(rows, columns)).select("feature", "median")


def median_subquery(rows: DataFrame, column: str, weight: str = "1L") -> Column:
    """Return the exact median of a column as a scalar subquery, evaluated only if used."""
    non_null = rows.filter(isnotnull(column))
    counts = non_null.groupBy(column).agg(expr(f"sum({weight})")).toDF("value", "n")
    cumulative = running_totals(counts, [], ["value"], expr(_VALUE_BUCKET_SQL), ["n"])
    return cumulative.selectExpr(_quantile_sql(0.5)).scalar()


def box_statistics(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute box plot quartiles and whiskers per group and feature from :func:`tally` output.

    A whisker ends at the furthest value within 1.5 interquartile ranges of the box.
    """
    keys = ["feature", *groups]
    counts = checkpoint_rows(counts.filter("value IS NOT NULL"))
    quartiles = describe_value_counts(counts, groups).select(
        *keys, "value_count", *QUARTILES
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker = (q3 - q1) * _WHISKER_IQR_MULTIPLIER
    return (
        lookup_join(counts, quartiles, keys, "inner")
        .groupBy(quartiles.columns)
        .agg(
            least(F.min(when(value >= q1 - max_whisker, value)), q1).alias(
                "whisker_low"
            ),
            greatest(F.max(when(value <= q3 + max_whisker, value)), q3).alias(
                "whisker_high"
            ),
        )
        .select(*keys, "value_count", "whisker_low", *QUARTILES, "whisker_high")
    )


def histogram(rows: DataFrame, column: str, bins: int, weight: str = "1L") -> DataFrame:
    """Compute an equal-width histogram over an integer column's range, including empty bins.

    Each bin includes its lower edge, and the last also includes the maximum. A constant column's
    range is widened by 0.5 on each side. Binning uses integer arithmetic, so edges are exact.
    """
    non_null = rows.filter(isnotnull(column))
    counts = checkpoint_rows(
        non_null.groupBy(column).agg(expr(f"sum({weight}) AS count"))
    )
    min_value, max_value = counts.agg(F.min(column), F.max(column)).first()
    # Scale by 2 so that a range widened by 0.5 still has integer bounds.
    low, high = 2 * (min_value or 0), 2 * (max_value or 0)
    if low == high:
        low, high = low - 1, high + 1
    bin_index = expr(
        f"least((2L * {column} - {low}) * {bins} div {high - low}, {bins - 1})"
    )
    bin_counts = counts.groupBy(bin_index.alias("id")).agg(F.sum("count").alias("n"))
    all_bins = rows.sparkSession.range(
        0 if min_value is None else bins, numPartitions=1
    )

    def bin_edge(index: Column) -> Column:
        return (index * (high - low) + low * bins) / (2 * bins)

    return all_bins.join(bin_counts, "id", "left").select(
        (col("id") + 1).cast("int").alias("bin_no"),
        bin_edge(col("id")).alias("bin_low"),
        bin_edge(col("id") + 1).alias("bin_high"),
        coalesce("n", lit(0)).alias("row_count"),
    )


def observations(
    rows: DataFrame, pairs: Sequence[tuple[str, str]], weight: str = "1L"
) -> DataFrame:
    """Build the :func:`correlations` input for column pairs, where both values are non-null."""
    unique_pairs = sorted({tuple(sorted(pair)) for pair in pairs})
    structs = ", ".join(
        f"struct('{a} {b}' AS pair, double({a}) AS x, double({b}) AS y)"
        for a, b in unique_pairs
    )
    return rows.selectExpr(
        f"inline(array({structs}))",
        f"{weight} AS n",
        "0D AS x_variance",
        "0D AS y_variance",
    ).filter("x IS NOT NULL AND y IS NOT NULL")


def joined_observations(
    left: DataFrame, right: DataFrame, join_key: str, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build the :func:`correlations` input for pairs with one column on each side of a join.

    The row-level join is never materialized. Within a key it is a Cartesian product, so the two
    sides are uncorrelated there, and each side's count, mean and variance are sufficient.
    """
    columns = {column for pair in pairs for column in pair}

    def compute_moments(df: DataFrame, axis: str) -> DataFrame:
        values = _unpivot_features(
            df, sorted(columns.intersection(df.columns)), [join_key]
        )
        agg_exprs = (
            f"count(*) AS {axis}_count",
            f"if(min(value) = max(value), min(value), avg(value)) AS {axis}",
            f"if(min(value) = max(value), 0, var_pop(value)) AS {axis}_variance",
        )
        non_null = values.filter("value IS NOT NULL").withColumnRenamed(
            "feature", f"{axis}_name"
        )
        return non_null.groupBy(join_key, f"{axis}_name").agg(*map(expr, agg_exprs))

    return (
        compute_moments(left, "x")
        .join(compute_moments(right, "y"), join_key)
        .withColumns(
            {"pair": _pair_name("x_name", "y_name"), "n": expr("x_count * y_count")}
        )
        .select("pair", "x", "y", "n", "x_variance", "y_variance")
    )


def correlations(
    observations_df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute Pearson's r per column pair from :func:`observations` or :func:`joined_observations`.

    Returns ``feature_a, feature_b, pair_count, correlation``; r is null if either side is constant.
    Spark's moment aggregates are numerically stable but do not support weights, so moments are
    computed per distinct weight and then pooled around the overall mean.
    """
    agg_exprs = ["sum(n) AS size", "covar_pop(x, y) AS xy"]
    for axis in "xy":
        agg_exprs += [
            f"avg({axis}) AS {axis}_mean",
            f"var_pop({axis}) + avg({axis}_variance) AS {axis}{axis}",
            f"min({axis} - sqrt({axis}_variance)) AS {axis}_low",
            f"max({axis} + sqrt({axis}_variance)) AS {axis}_high",
        ]
    per_weight = observations_df.groupBy("pair", "n").agg(*map(expr, agg_exprs))
    size = col("size")
    pair_window = Window.partitionBy("pair")

    def center(mean: Column) -> Column:
        return mean - F.sum(size * mean).over(pair_window) / F.sum(size).over(
            pair_window
        )

    def comoment(a: str, b: str) -> Column:
        return F.sum(size * (col(a + b) + col(f"{a}_shift") * col(f"{b}_shift")))

    has_variance = expr("min(x_low) < max(x_high) AND min(y_low) < max(y_high)")
    pearson = try_divide(
        comoment("x", "y"), sqrt(comoment("x", "x") * comoment("y", "y"))
    )
    clamped = greatest(lit(-1.0), least(lit(1.0), pearson))
    pair_stats = (
        per_weight.withColumns(
            {f"{axis}_shift": center(col(f"{axis}_mean")) for axis in "xy"}
        )
        .groupBy("pair")
        .agg(F.sum(size).alias("n"), when(has_variance, clamped).alias("correlation"))
    )
    requested_pairs = create_literal_df(
        observations_df.sparkSession,
        [{"feature_a": a, "feature_b": b} for a, b in pairs],
        "feature_a string, feature_b string",
    )
    return (
        requested_pairs.withColumn("pair", _pair_name("feature_a", "feature_b"))
        .join(pair_stats, "pair", "left")
        .select(
            "feature_a", "feature_b", zeroifnull("n").alias("pair_count"), "correlation"
        )
    )


def _pair_name(a: str, b: str) -> Column:
    return concat_ws(" ", least(a, b), greatest(a, b))


def distribution_distances(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the ``distance`` (0 to 1) between two samples per group, and both sample sizes.

    ``counts`` holds the frequency of each ``value`` or ``category`` in samples ``a`` and ``b``;
    ``value`` and ``category`` are both null for missing data. Numeric values use the
    Kolmogorov-Smirnov statistic and categories use total variation distance. The distance is null
    if either sample has only missing values.
    """
    is_non_null = "(value IS NOT NULL OR category IS NOT NULL)"
    sample_counts = counts.selectExpr(
        "*", *(f"if({is_non_null}, {sample}, 0) AS known_{sample}" for sample in "ab")
    )
    bucket = expr(
        f"if(category IS NULL, {_VALUE_BUCKET_SQL}, pmod(hash(category), 1024))"
    )
    cumulative = running_totals(
        sample_counts, groups, ["value"], bucket, ["known_a", "known_b"]
    )

    def proportion_diff_sql(template: str) -> str:
        proportions = (
            f"try_divide({template.format(sample)}, known_{sample}_total)"
            for sample in "ab"
        )
        return f"abs({' - '.join(proportions)})"

    ks_statistic = f"max({proportion_diff_sql('known_{0}_before + known_{0}')}) FILTER (WHERE value IS NOT NULL)"
    agg_exprs = [
        *(f"sum({sample}) AS {sample}_rows" for sample in "ab"),
        *(f"sum({sample} - known_{sample}) AS {sample}_missing" for sample in "ab"),
        f"coalesce({ks_statistic}, sum({proportion_diff_sql('known_{0}')}) / 2) AS distance",
    ]
    return cumulative.groupBy(*groups).agg(*map(expr, agg_exprs))


def missing_values(
    rows: DataFrame,
    columns: Sequence[str] = (),
    *,
    decimals: int = 2,
    weight: str = "1L",
) -> DataFrame:
    """Count nulls in ``columns`` (default: all columns) in a single pass.

    Returns ``column_name, missing_count, missing_percent``.
    """
    non_null_counts = (
        f"zeroifnull(sum({weight}) FILTER (WHERE {name} IS NOT NULL)) AS {name}"
        for name in columns or rows.columns
    )
    counts = rows.selectExpr(f"zeroifnull(sum({weight})) AS all_rows", *non_null_counts)
    missing = col("all_rows") - col("present")
    return counts.unpivot("all_rows", None, "column_name", "present").select(
        "column_name",
        missing.alias("missing_count"),
        percent(missing, col("all_rows"), decimals).alias("missing_percent"),
    )
