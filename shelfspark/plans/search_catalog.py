"""Catalog-wide analysis of library search documents: edition families and frequent subjects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_min, col, count, explode, lpad

from shelfspark.functions.isbn import strict_isbn, strict_isbns
from shelfspark.functions.subjects import has_label_leakage
from shelfspark.functions.text import strip
from shelfspark.operators.components import connected_components
from shelfspark.operators.joins import lookup_join
from shelfspark.operators.sketches import flag_with_bloom_filter, frequent_items
from shelfspark.plans.screening import get_listed_isbns
from shelfspark.storage import checkpoint_rows


def group_edition_families(
    search_docs: DataFrame, listed_books: DataFrame
) -> DataFrame:
    """Group ISBNs into families: the connected components of ISBNs that share a document.

    A family is identified by its smallest ISBN and is flagged as listed if any edition is listed.
    """
    numeric_isbns = search_docs.select(
        strict_isbns("isbns").cast("array<bigint>").alias("isbns")
    )
    # Linking each ISBN to the document's smallest gives the same components as linking all pairs.
    edges = numeric_isbns.withColumn("b", array_min("isbns")).select(
        explode(array_distinct("isbns")).alias("a"), "b"
    )
    listed_nodes = get_listed_isbns(listed_books, ("primary_isbn13",)).selectExpr(
        "CAST(isbn13 AS bigint) AS node", "true AS listed"
    )
    members = checkpoint_rows(
        connected_components(edges).join(listed_nodes, "node", "left")
    )
    families = members.groupBy("component").agg(
        F.min("node").alias("smallest"),
        count("*").alias("family_size"),
        (count("listed") > 0).alias("family_listed"),
    )
    return lookup_join(members, families, "component", "inner").select(
        lpad("node", 13, "0").alias("isbn13"),
        lpad("smallest", 13, "0").alias("family_isbn"),
        "family_size",
        "family_listed",
    )


def prescreen_isbns(search_docs: DataFrame, listed_books: DataFrame) -> DataFrame:
    """Flag catalog ISBNs that may be listed, using a Bloom filter (no false negatives)."""
    listed_isbns = checkpoint_rows(get_listed_isbns(listed_books))
    raw_isbns = search_docs.select(explode("isbns").alias("isbn"))
    isbns = raw_isbns.select(strict_isbn("isbn").alias("isbn13")).dropna().distinct()
    return flag_with_bloom_filter(
        isbns, listed_isbns, "isbn13", listed_isbns.count(), "maybe_listed"
    )


def find_frequent_subjects(
    search_docs: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Estimate which subjects make up at least ``min_share`` of the tags without label leakage."""
    tags = search_docs.select(explode("subjects").alias("tag"))
    tags = tags.select(strip("tag").alias("subject"))
    usable_tags = tags.filter(
        (col("subject") != "") & ~has_label_leakage(col("subject"))
    )
    return frequent_items(usable_tags, "subject", min_share, max_error).toDF(
        "subject", "approx_occurrences", "total_tags"
    )
