"""Test that the Feistel shuffle is invertible and produces the expected shards."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm import queries, sharding
from shelfspark.llm.numbering import add_row_numbers
from shelfspark.llm.sharding import ShardLayout
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    read_stored_texts,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import assert_scalable_plan


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(1, 30), st.integers(-(2**63), 2**63))
def test_layout_is_an_invertible_permutation(size, n_shards, seed):
    layout = ShardLayout(size, n_shards, seed)
    rows = np.arange(size)
    assert np.array_equal(np.sort(layout.positions(rows)), rows)
    assert np.array_equal(layout.rows_at(*layout.locate(rows)), rows)


def test_locates_rows_in_huge_corpus_without_lookup_table():
    layout = ShardLayout(10**15 + 3, 50_000)
    rows = [0, 12345, 10**15 + 2]
    assert layout.rows_at(*layout.locate(rows)).tolist() == rows
    with pytest.raises(ValueError, match="only"):
        layout.locate([10**15 + 3])


def test_positions_are_uncorrelated_across_adjacent_rows_and_seeds():
    rows = np.arange(20_000)
    first, second = (ShardLayout(len(rows), 8, seed).positions(rows) for seed in (1, 2))
    correlations = np.corrcoef([rows, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_query_matches_shard_layout(spark, small):
    texts = sorted(read_stored_texts(small).items())
    shards, slots = ShardLayout(len(texts), 24).locate(range(len(texts)))
    expected = [
        (
            doc_id,
            len(text.encode()) + 8,
            crc32(text.encode()),
            "rows",
            shard,
            slot,
            None,
            row_number,
        )
        for row_number, ((doc_id, text), shard, slot) in enumerate(
            zip(texts, shards.tolist(), slots.tolist())
        )
    ]
    result = queries.feistel_shards(spark, small)
    assert to_sorted_tuples(result) == sort_null_safe(expected)
    sizes = Counter(shards.tolist())
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(
        sorted(slots[shards == shard]) == list(range(size))
        for shard, size in sizes.items()
    )
    assert_scalable_plan(result)


def test_row_numbers_are_contiguous_across_range_partitions_with_skewed_key(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = (
        spark.range(5000).selectExpr("if(id % 3 = 0, id, 77) AS key").repartition(5)
    )
    numbered = add_row_numbers(skewed_df, "n", ["key"]).rows.orderBy("n").collect()
    assert [row.n for row in numbered] == list(range(5000))
    assert [row.key for row in numbered] == sorted(
        row.key for row in skewed_df.collect()
    )


def test_writes_edge_case_rows_in_slot_order_for_any_input_order_or_partitioning(
    spark, tmp_path
):
    def write_and_read_shards(
        name: str, rows: list[tuple], n_partitions: int
    ) -> list[list[dict]]:
        docs = with_clashing_columns(documents(spark, rows)).repartition(n_partitions)
        sharding.write_shards(docs, str(tmp_path / name), 3)
        shard_files = (
            sorted((tmp_path / name).glob(f"shard={shard}/*.parquet"))
            for shard in range(3)
        )
        return [
            [row for file in files for row in pq.read_table(file).to_pylist()]
            for files in shard_files
        ]

    shards = write_and_read_shards("first", EDGE_CASE_ROWS, 1)
    assert shards == write_and_read_shards("second", EDGE_CASE_ROWS[::-1], 4)
    assert [[row["slot"] for row in rows] for rows in shards] == [
        [0, 1, 2, 3],
        [0, 1, 2],
        [0, 1, 2],
    ]
    actual = [(row["doc_id"], row["text"]) for rows in shards for row in rows]
    assert sort_null_safe(actual) == sort_null_safe(EDGE_CASE_ROWS)
    assert {row["section"] for rows in shards for row in rows} == {"section"}


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert sharding.assign_shards(documents(spark, []), 4, ["doc_id"]).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        sharding.assign_shards(documents(spark, []), 0, ["doc_id"])


@given(st.integers(1, 300), st.integers(0, 2**64 - 1))
def test_layout_matches_scalar_feistel_reference(size, seed):
    def mix(value: int) -> int:
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    radix = next(2**bits for bits in range(64) if 4**bits >= size)
    round_keys = [mix((mix(seed) + i) % 2**64) for i in range(1, 9)]

    def permute(index: int) -> int:
        left, right = divmod(index, radix)
        for key in round_keys:
            left, right = right, left ^ mix(right ^ key) % radix
        return (
            permuted if (permuted := left * radix + right) < size else permute(permuted)
        )

    shards, slots = ShardLayout(size, 7, seed).locate(range(size))
    assert list(zip(slots, shards)) == [divmod(permute(row), 7) for row in range(size)]
