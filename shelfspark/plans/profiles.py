"""Summary tables and chart data for the merged analysis table.

None of them materializes the full join. Those that read only volume columns take ``weighted`` rows,
which are the ``volume_side`` of a :class:`MergedTable`.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bround,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfspark.operators import statistics
from shelfspark.operators.ranking import most_common, top_k, value_counts
from shelfspark.plans.class_profiles import numeric_value_counts_by_class
from shelfspark.plans.merged_table import ISBN, MergedTable
from shelfspark.plans.merging import RECORD_IDS, with_agreement_columns
from shelfspark.storage import checkpoint_rows

CATEGORICAL_COLUMNS = (
    "list_name",
    "match_method",
    "primary_genre",
    "volume_language",
    "maturity_rating",
    "ol_ebook_access",
    "primary_ol_language",
    "is_series",
    "has_library_match",
)

# Numeric features screened for correlation with weeks on list.
CANDIDATE_FEATURES = (
    "list_rank",
    "num_lists_appeared",
    "page_count",
    "average_rating",
    "ratings_count",
    "volume_pub_year",
    "volume_pub_month",
    "num_categories",
    "description_word_count",
    "ol_edition_count",
    "ol_number_of_pages",
    "num_ol_subjects",
    "num_ol_languages",
    "num_archive_ids",
    "author_total_works",
    "ol_first_publish_year",
    "years_since_volume_pub",
    "years_since_first_publish",
    "year_gap",
    "page_count_gap",
)

# Numeric features included in the correlation matrix.
MATRIX_FEATURES = (
    "weeks_on_list",
    "list_rank",
    "num_lists_appeared",
    "page_count",
    "average_rating",
    "ratings_count",
    "volume_pub_year",
    "description_word_count",
    "ol_edition_count",
    "ol_number_of_pages",
    "author_total_works",
    "ol_first_publish_year",
    "num_ol_subjects",
    "num_ol_languages",
)

# The (x, y) columns of each scatter plot.
COMPARISONS = {
    "pages": ("page_count", "ol_number_of_pages"),
    "author_works": ("author_total_works", "weeks_on_list"),
    "editions": ("ol_edition_count", "weeks_on_list"),
}


def dataset_overview(merged: MergedTable) -> DataFrame:
    """Report row counts, column counts and ISBN uniqueness before and after the merge.

    Null ISBNs count as duplicates of each other. The merged row count is derived from each side's
    row counts per ISBN, without running the join.
    """
    volumes, library = merged.volumes, merged.library
    all_isbns = volumes.selectExpr("isbn13_clean", "true AS is_volume").union(
        library.selectExpr("isbn13_clean", "false")
    )
    volume_count = count_if("is_volume")
    library_count = count_if(~col("is_volume"))
    fan_out = greatest(when(isnotnull("isbn13_clean"), library_count), lit(1))
    per_isbn = all_isbns.groupBy("isbn13_clean").agg(
        volume_count.alias("volume_records"),
        library_count.alias("library_records"),
        (volume_count * fan_out).alias("merged"),
    )
    columns = {
        "volume_records": volumes.columns,
        "library_records": library.columns,
        "merged": list(merged.types),
    }

    def build_overview(dataset: str) -> Column:
        row_count = zeroifnull(F.sum(dataset))
        is_present = col(dataset) > 0
        return struct(
            lit(dataset).alias("dataset"),
            row_count.alias("row_count"),
            lit(len(set(columns[dataset]) - set(RECORD_IDS))).alias("column_count"),
            count_if(is_present & isnotnull("isbn13_clean")).alias("unique_isbn13"),
            (row_count - count_if(is_present)).alias("duplicate_isbn13_rows"),
        )

    return per_isbn.agg(array(*map(build_overview, columns)).alias("all")).select(
        inline("all")
    )


def missingness_report(merged: MergedTable) -> DataFrame:
    """Rank all columns by null count."""
    missing = merged.summarize(merged.types, statistics.missing_values)
    ranked = top_k(missing, [desc("missing_count"), "column_name"], len(merged.types))
    return ranked.select(*missing.columns, "place")


def numeric_summary(merged: MergedTable) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    numeric_columns = [
        name
        for name, dtype in merged.types.items()
        if dtype in ("int", "bigint", "double")
    ]
    counts = checkpoint_rows(merged.summarize(numeric_columns, statistics.tally))
    return statistics.describe_features(counts, numeric_columns).select(
        col("feature").alias("column_name"),
        "value_count",
        *(bround(name, 2).alias(name) for name in statistics.STATISTICS),
    )


def categorical_summary(merged: MergedTable, k: int = 15) -> DataFrame:
    """Return the ``k`` most common values of each categorical column, counting null as a value."""
    return most_common(merged.summarize(CATEGORICAL_COLUMNS, value_counts), k)


def top_lists_and_genres(weighted: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` lists and genres by book count."""
    counts = value_counts(weighted, ["list_name", "primary_genre"], "copies")
    return most_common(counts.dropna(), k)


def target_correlations(merged: MergedTable) -> DataFrame:
    """Compute each candidate feature's correlation with weeks on list, strongest first."""
    pairs = [(feature, "weeks_on_list") for feature in CANDIDATE_FEATURES]
    correlations = _compute_correlations(merged, pairs).selectExpr(
        "feature_a AS feature",
        "pair_count",
        "correlation",
        "abs(correlation) AS strength",
    )
    return correlations.orderBy(desc("strength"), "feature").limit(len(pairs))


def correlation_matrix(merged: MergedTable) -> DataFrame:
    """Return correlations for all ordered feature pairs. One triangle is computed, then mirrored."""
    triangle = _compute_correlations(
        merged, list(combinations_with_replacement(MATRIX_FEATURES, 2))
    )
    mirrored_pairs = array_distinct(
        array(array("feature_a", "feature_b"), array("feature_b", "feature_a"))
    )
    return triangle.withColumn("names", explode(mirrored_pairs)).selectExpr(
        "names[0] AS feature_a", "names[1] AS feature_b", "pair_count", "correlation"
    )


def _compute_correlations(
    merged: MergedTable, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    merged = merged.stored_for({feature for pair in pairs for feature in pair})
    sides = [
        with_agreement_columns(side, merged.as_of_year)
        for side in (merged.volumes, merged.library)
    ]
    cross_side_pairs = [
        pair for pair in pairs if all(set(pair) & set(side.columns) for side in sides)
    ]
    other_pairs = [pair for pair in pairs if pair not in cross_side_pairs]
    observations = merged.summarize(other_pairs, statistics.observations).unionByName(
        statistics.joined_observations(*sides, ISBN, cross_side_pairs)
    )
    return statistics.correlations(observations, pairs)


def weeks_histogram(weighted: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a histogram of weeks on list."""
    return statistics.histogram(weighted, "weeks_on_list", bins, "copies")


def month_genre_crosstab(weighted: DataFrame, genres: int = 6) -> DataFrame:
    """Count books per publication month for the most common genres, including empty months."""
    month = col("volume_pub_month")
    per_genre = weighted.groupBy("primary_genre").agg(
        F.sum("copies").alias("books"),
        array(*(_weighted_count_if(month == number) for number in range(1, 13))).alias(
            "months"
        ),
    )
    top_genres = per_genre.orderBy(desc("books"), "primary_genre").limit(genres)
    cells = top_genres.select(
        "primary_genre", posexplode("months").alias("index", "row_count")
    )
    return cells.selectExpr(
        "primary_genre", "index + 1 AS volume_pub_month", "row_count"
    )


def long_run_rate_by_genre(
    weighted: DataFrame, min_books: int = 10, k: int = 15
) -> DataFrame:
    """Return the top ``k`` genres by share of 52-week runs, among those with at least ``min_books``."""
    per_genre = weighted.groupBy("primary_genre").agg(
        F.sum("copies").alias("book_count"),
        _weighted_count_if(col("long_run_52_weeks")).alias("long_run_count"),
    )
    rates = per_genre.filter(col("book_count") >= min_books).withColumn(
        "long_run_rate", col("long_run_count") / col("book_count")
    )
    ranked = top_k(rates, [desc("long_run_rate"), "primary_genre"], k)
    return ranked.select(
        "primary_genre", "place", "book_count", "long_run_count", "long_run_rate"
    )


def _weighted_count_if(condition: Column) -> Column:
    return F.sum(when(condition, col("copies")).otherwise(0))


def paired_observations(merged: MergedTable) -> DataFrame:
    """Return each scatter plot's distinct points. ``joint_max`` bounds the ``pages`` diagonal."""

    def aggregate_points(comparison: str) -> DataFrame:
        x, y = COMPARISONS[comparison]
        group_columns = (
            lit(comparison).alias("comparison"),
            col(x).alias("x"),
            col(y).alias("y"),
        )
        return (
            merged.weighted(x, y)
            .groupBy(*group_columns)
            .agg(F.sum("copies").alias("row_count"))
        )

    points = checkpoint_rows(
        reduce(DataFrame.union, map(aggregate_points, COMPARISONS)).dropna()
    )
    is_pages = col("comparison") == "pages"
    max_pages = points.filter(is_pages).agg(F.max(greatest("x", "y"))).scalar()
    return points.withColumn("joint_max", when(is_pages, max_pages))


def box_plots(merged: MergedTable, labeled: DataFrame) -> DataFrame:
    """Compute box plots of weeks on list by series status, and pages, editions and years by class."""
    group_name = when(col("is_series"), "series").otherwise("not_series")
    with_series_flag = merged.weighted("weeks_on_list", "is_series").filter(
        isnotnull("is_series")
    )
    grouped = with_series_flag.withColumn("group_name", group_name)
    week_counts = statistics.tally(grouped, ["weeks_on_list"], ["group_name"], "copies")
    return statistics.box_statistics(
        week_counts.unionByName(numeric_value_counts_by_class(labeled)), ["group_name"]
    )


def compute_key_metrics(weighted: DataFrame) -> DataFrame:
    """Return a single row of library match and weeks-on-list metrics."""
    row_count = zeroifnull(F.sum("copies"))
    matched_count = zeroifnull(_weighted_count_if(col("has_library_match")))
    return weighted.agg(
        row_count.alias("merged_rows"),
        matched_count.alias("matched_rows"),
        try_divide(matched_count, row_count).alias("match_rate"),
        statistics.median_subquery(weighted, "weeks_on_list", "copies").alias(
            "median_weeks"
        ),
        try_divide(_weighted_count_if(col("long_run_26_weeks")), row_count).alias(
            "share_26_weeks"
        ),
        try_divide(_weighted_count_if(col("long_run_52_weeks")), row_count).alias(
            "share_52_weeks"
        ),
    )
