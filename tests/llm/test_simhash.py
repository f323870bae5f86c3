"""Test SimHash near-duplicate groups against a brute-force pairwise fingerprint comparison."""

import re
from collections import Counter
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from shelfspark.llm import hamming_trie, queries, simhash, trie_walk
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_intact,
    documents,
    sort_null_safe,
    generate_text,
    read_stored_texts,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import assert_scalable_plan, physical_plan, save


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_component_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, updated := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = updated
    return labels


def hamming_adjacency_matrix(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def generate_clustered_fingerprints(
    seed: int, n_centers: int, size: int, n_noise_bits: int
) -> np.ndarray:
    """Generate distinct fingerprints by flipping up to six of `n_noise_bits` bits in random centers."""
    rng = np.random.default_rng(seed)
    bit_masks = np.uint64(1) << rng.choice(64, n_noise_bits, replace=False).astype(
        np.uint64
    )
    noise = np.bitwise_xor.reduce(
        rng.choice(bit_masks, (size, 6)) * (rng.random((size, 6)) < 0.8), 1
    )
    return np.unique(
        rng.choice(rng.integers(0, 2**64, n_centers, np.uint64), size) ^ noise
    )


@given(st.text("aAbÄä \t\n\v\x1c\xa0", max_size=40))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text) % 2**64 == reference_fingerprint(text)


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 7), st.sampled_from([8, 20, 64]))
def test_trie_join_finds_each_close_pair_once_and_only_within_a_trie(
    seed, max_distance, n_noise_bits
):
    leaves = generate_clustered_fingerprints(seed, 4, 150, n_noise_bits)
    trie_ids = np.arange(len(leaves)) // 100
    tries = trie_walk.CompressedTries(leaves, np.diff(trie_ids, prepend=-1) > 0)
    adjacency = hamming_adjacency_matrix(leaves, max_distance) & (
        trie_ids[:, None] == trie_ids
    )
    with patch.object(trie_walk, "PAIRS_PER_STEP", 50):
        pairs = np.concatenate(list(tries.close_pairs(max_distance)), axis=1)
        assert np.array_equal(
            tries.lowest_linked(max_distance), connected_component_labels(adjacency)
        )
    assert (
        sorted(np.sort(pairs.T).tolist()) == np.argwhere(np.triu(adjacency, 1)).tolist()
    )


def test_splitting_oversized_subtrees_preserves_components_without_quadratic_edges(
    spark,
):
    fingerprints = np.union1d(
        generate_clustered_fingerprints(1, 1, 900, 13),
        generate_clustered_fingerprints(2, 300, 1200, 64),
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    )
    partitioned = (
        hamming_trie._partition_into_subtrees(fingerprints_df, 4, 128)
        .distinct()
        .collect()
    )
    assert max(Counter((row.mask, row.prefix) for row in partitioned).values()) <= 128

    edges = hamming_trie.link_fingerprints(fingerprints_df, 4, 128).distinct().toArrow()
    a, b = (
        np.searchsorted(fingerprints, edges[column].to_numpy().view(np.uint64))
        for column in "ab"
    )
    adjacency = np.eye(len(fingerprints), dtype=bool)
    adjacency[a, b] = adjacency[b, a] = True
    assert np.array_equal(
        connected_component_labels(adjacency),
        connected_component_labels(hamming_adjacency_matrix(fingerprints, 4)),
    )
    assert len(edges) < hamming_adjacency_matrix(fingerprints, 4).sum() / 8


def test_many_near_duplicates_are_shuffled_once_per_trie(spark, tmp_path):
    rng = Random(1)
    original = generate_text(3, 300).split()
    rows = []
    for doc_id in range(60_000):
        words = original.copy()
        for i in rng.sample(range(300), 3):
            words[i] = str(doc_id)
        rows.append({"doc_id": doc_id, "text": " ".join(words)})
    docs = spark.read.parquet(
        save(tmp_path / "docs.parquet", "doc_id bigint, text string", rows)
    )
    groups = simhash.find_near_duplicate_groups(docs.repartition(4))
    distinct = groups.select("fingerprint", "component_id").distinct().toArrow()
    fingerprints, components = (column.to_numpy() for column in distinct.columns)
    fingerprints_df = spark.createDataFrame(distinct)
    partitioned = hamming_trie._partition_into_subtrees(
        fingerprints_df, 4, hamming_trie.MAX_SUBTREE_LEAVES
    )
    assert partitioned.count() == 5 * len(fingerprints) > 50_000

    unvisited = np.arange(len(fingerprints))
    seen_components = []
    while len(unvisited):
        reached, unvisited = [unvisited[0]], unvisited[1:]
        for node in reached:
            is_neighbor = (
                np.bitwise_count(
                    (fingerprints[unvisited] ^ fingerprints[node]).view(np.uint64)
                )
                <= 4
            )
            reached += unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
        [component] = set(components[reached])
        seen_components.append(component)
    assert len(set(seen_components)) == len(seen_components)


def test_query_matches_brute_force(spark, small):
    texts = dict(sorted(read_stored_texts(small).items()))
    ids = list(texts)
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    labels = connected_component_labels(
        hamming_adjacency_matrix(np.array(fingerprints, np.uint64), 4)
    )
    expected = [
        (i, f"{value:016x}", ids[label])
        for i, value, label in zip(ids, fingerprints, labels)
    ]
    result = queries.simhash_groups(spark, small)
    assert to_sorted_tuples(result) == sort_null_safe(expected)
    assert len(set(labels)) < len(set(fingerprints)) < len(ids)
    assert_scalable_plan(result)


def test_groups_include_all_edge_case_rows(spark):
    groups = simhash.find_near_duplicate_groups(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (i, reference_fingerprint(text), 1 if i in (2, 3) else i)
        for i, text in EDGE_CASE_ROWS
    ]
    assert sort_null_safe(
        (i, value % 2**64, c) for i, value, c in groups.collect()
    ) == sort_null_safe(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(9, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (12, long_text.upper()),
        (11, long_text + " more"),
        (None, long_text),
    ]
    deduplicated = simhash.drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (2, 3)} | {
        (11, long_text + " more")
    }
    assert to_sorted_tuples(deduplicated.select("doc_id", "text")) == sort_null_safe(
        expected
    )
    assert_clashing_columns_intact(deduplicated)


def test_deduplication_skips_window_when_rows_are_unique(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id % 3)) for doc_id in range(6)]
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert "Window" not in physical_plan(deduplicated)
    assert to_sorted_tuples(deduplicated.select("doc_id")) == [(0,), (1,), (2,)]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="shingle"):
        simhash.find_near_duplicate_groups(documents(spark, []), shingle_words=0)
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_groups(documents(spark, []), max_distance=64)
