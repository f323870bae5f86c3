"""Negative sampling of books that were never on a bestseller list, stratified by year."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from shelfspark.defaults import SEED
from shelfspark.functions.isbn import digits
from shelfspark.functions.literals import create_literal_df
from shelfspark.operators.sampling import quota_sample
from shelfspark.plans.screening import fetch_candidates

# Target number of negatives per publication year. The quotas follow the year distribution of the
# bestsellers, so that the year alone does not separate the classes.
YEARLY_QUOTAS = {
    1980: 3,
    1987: 6,
    1998: 3,
    1999: 3,
    2000: 6,
    2001: 9,
    2003: 6,
    2004: 9,
    2006: 6,
    2007: 9,
    2008: 12,
    2009: 3,
    2010: 15,
    2011: 25,
    2012: 9,
    2013: 15,
    2014: 25,
    2015: 52,
    2016: 52,
    2017: 49,
    2018: 67,
    2019: 70,
    2020: 85,
    2021: 86,
    2022: 95,
    2023: 122,
    2024: 323,
    2025: 3015,
    2026: 1320,
}

NEGATIVES_PER_POSITIVE = 3


def compute_remaining_quotas(
    spark: SparkSession, quotas: Mapping[int, int], sampled: DataFrame
) -> DataFrame:
    """Return each year's ``quota`` minus the rows already sampled, and its ``last_draw`` number."""
    rows = [
        {"publish_year": int(year), "quota": quota} for year, quota in quotas.items()
    ]
    target_counts = create_literal_df(spark, rows, "publish_year int, quota bigint")
    sampled_counts = sampled.groupBy("publish_year").agg(
        count("*").alias("held"), F.max("draw_no").alias("last_draw")
    )
    return target_counts.join(sampled_counts, "publish_year", "left").select(
        "publish_year",
        (col("quota") - zeroifnull("held")).alias("quota"),
        zeroifnull("last_draw").alias("last_draw"),
    )


def compute_negative_shortfalls(
    labeled_books: DataFrame, ratio: int = NEGATIVES_PER_POSITIVE
) -> DataFrame:
    """Return yearly quotas of the additional negatives needed to reach ``ratio`` per positive."""
    quota_delta = when(col("is_bestseller") == 1, ratio).otherwise(-1)
    return labeled_books.groupBy("publish_year").agg(
        F.sum(quota_delta).alias("quota"), lit(0).alias("last_draw")
    )


def get_negative_isbns(labeled_books: DataFrame) -> DataFrame:
    """Return the ``primary_isbn13`` of the negatives in a training table."""
    return labeled_books.filter("is_bestseller = 0").select(
        digits("isbn13_clean").alias("primary_isbn13")
    )


def exclude_existing_negatives(accepted: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop accepted candidates whose ``primary_isbn13`` is among the existing negatives."""
    return accepted.join(
        existing.select("primary_isbn13").distinct(), "primary_isbn13", "left_anti"
    )


def draw(
    pool: DataFrame, search_docs: DataFrame, quotas: DataFrame, seed: int = SEED
) -> DataFrame:
    """Sample from a candidate pool to fill the yearly quotas.

    Sampling uses only ids and years; the other columns are fetched for the selected rows.
    """
    candidate_keys = pool.select("candidate_id", "publish_year")
    sampled = quota_sample(candidate_keys, "publish_year", "candidate_id", quotas, seed)
    numbered = sampled.selectExpr("candidate_id", "int(last_draw + draw_no) AS draw_no")
    return fetch_candidates(numbered, search_docs)
