"""Near-duplicate detection using SimHash.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002). Texts
are read once. Fingerprints are deduplicated before the search, and all later steps shuffle only a
few numbers per document.
"""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number
from xxhash import xxh64_intdigest

from shelfspark.llm.corpus import document_key, tiebreaker_key, unique_column_name
from shelfspark.llm.hamming_trie import BITS, MAX_SUBTREE_LEAVES, link_fingerprints
from shelfspark.llm.workers import map_texts
from shelfspark.operators.components import connected_components
from shelfspark.operators.joins import lookup_join
from shelfspark.storage import checkpoint_rows, stored

SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_SIZE) -> int:
    """Compute a text's signed 64-bit SimHash: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a
    shingle is treated as one shingle, and a text without words has a fingerprint of zero.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    subtree_leaves: int = MAX_SUBTREE_LEAVES,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicate rows.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null and empty texts have a fingerprint of zero and are linked like any other. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, max_distance, subtree_leaves
    )
    return lookup_join(fingerprints, representatives, "fingerprint").select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    subtree_leaves: int = MAX_SUBTREE_LEAVES,
) -> DataFrame:
    """Keep exactly one row from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash and
    then by the remaining columns, so the result never depends on row order.
    Texts are shuffled only if the list of rows to drop is too large for Spark to broadcast.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, max_distance, subtree_leaves
    )
    key_counts = lookup_join(
        fingerprints.groupBy("key", "fingerprint").count(),
        representatives,
        "fingerprint",
    )
    flagged_keys = key_counts.selectExpr("key", "key = leader AS wins", "count")
    duplicate_keys = stored(flagged_keys.filter("count > 1 OR NOT wins"), "copies")

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(
            keys.select(col("key").alias(key_col)), document_key() == col(key_col), how
        )

    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("wins")
    if tied_keys.isEmpty():
        return unique_docs
    # Spark reduces duplicates to one row per key in each task before this shuffle.
    rank = row_number().over(
        Window.partitionBy(document_key()).orderBy(tiebreaker_key(docs))
    )
    ranked = filter_by_keys(tied_keys, "left_semi").withColumn(rank_col, rank)
    return unique_docs.union(ranked.filter(col(rank_col) == 1).drop(rank_col))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: list[str]) -> list[int]:
        return [fingerprint(text, shingle_words) for text in texts]

    fingerprints = map_texts(docs.sparkSession, fingerprint_batch, "bigint")
    return checkpoint_rows(
        docs.select(document_key().alias("key"), fingerprints.alias("fingerprint"))
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, subtree_leaves: int
) -> DataFrame:
    """Return each distinct fingerprint's minimum key (``first``) and its group's (``leader``)."""
    distinct = checkpoint_rows(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    edges = link_fingerprints(distinct, max_distance, subtree_leaves).distinct()
    members = connected_components(edges).toDF("fingerprint", "component")
    member_keys = members.join(distinct, "fingerprint")
    representatives = member_keys.groupBy("component").agg(
        F.min("first").alias("lowest")
    )
    return distinct.join(
        lookup_join(members, representatives, "component"), "fingerprint", "left"
    ).select("fingerprint", "first", coalesce("lowest", "first").alias("leader"))
