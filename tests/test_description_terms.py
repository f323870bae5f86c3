"""Tests for bounded-memory term counting and TF-IDF weighting of synthetic descriptions."""

from collections import Counter
from itertools import pairwise

import pytest

from shelfspark.ml import descriptions
from shelfspark.schemas import CATALOG_VOLUMES
from tests.support import make_df, physical_plan


def test_counts_terms_per_row_without_aggregation(spark):
    texts = ["b a b a b c", "a", "a a a", "", None]
    rows = [
        {"volume_id": str(n), "volume_info": {"description": t}}
        for n, t in enumerate(texts)
    ]
    counts = descriptions.count_terms(make_df(spark, CATALOG_VOLUMES, rows * 2))
    assert "count(1)" not in physical_plan(counts)
    expected = Counter(
        (str(volume_id), term)
        for volume_id, words in enumerate((text or "").split() for text in texts)
        for term in [*words, *map(" ".join, pairwise(words))]
    )
    assert sorted(counts.collect()) == sorted((*key, n) for key, n in expected.items())


def test_tfidf_partition_count_scales_with_term_count(spark, monkeypatch):
    monkeypatch.setattr(descriptions, "TERMS_PER_TASK", 100)
    monkeypatch.setattr(descriptions, "_MOST_BROADCAST_TERMS", 1)
    counts = spark.range(2000).selectExpr(
        "string(id DIV 4) AS volume_id", "string(id % 4) AS term", "1L AS term_count"
    )
    weights = descriptions.compute_tfidf(counts, descriptions.fit_vocabulary(counts))
    assert weights.rdd.getNumPartitions() > 20 and "ShuffledHashJoin" in physical_plan(
        weights
    )
    assert [row.weight for row in weights.collect()] == pytest.approx([0.5] * 2000)
