"""Test the conversation trie against a brute-force prefix enumeration. All turns are synthetic."""

import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from shelfspark.llm import prefix_trie
from shelfspark.llm.corpus import load
from shelfspark.llm.range_minimum import RangeMinimum
from shelfspark.llm.turns import number_turns, split_into_segments
from tests.llm.support import (
    LONG_TEXT,
    sort_null_safe,
    read_stored_rows,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import assert_scalable_plan, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def as_turns(rows: list[tuple]) -> list[dict]:
    return [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]


def reference_conversations(turns: list[dict]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for row in turns:
        sort_key = (row["turn"] is not None, row["turn"] or 0)
        turns_by_conv[row["conv_id"]].append(
            (sort_key, row["role"] or "", row["text"] or "")
        )
    turns_by_conv.pop(None, None)
    return {
        conv_id: tuple(turn[1:] for turn in sorted(rows))
        for conv_id, rows in turns_by_conv.items()
    }


def reference_conv_ids_by_prefix(
    conversations: dict[int, tuple],
) -> dict[tuple, list[int]]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    return ids_by_prefix


def reference_nodes(conversations: dict[int, tuple]) -> dict[tuple, tuple]:
    ids_by_prefix = reference_conv_ids_by_prefix(conversations)
    children = defaultdict(list)
    nodes = {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        conv_ids, child_nodes = ids_by_prefix[prefix], children[prefix]
        n_leaves = sum(child[5] for child in child_nodes) or 1
        saved_tokens = (len(conv_ids) - 1) * n_words + sum(
            child[6] for child in child_nodes
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes[prefix] = (
            conv_ids[0],
            len(prefix),
            parent,
            len(conv_ids),
            len(child_nodes),
            n_leaves,
            saved_tokens,
        )
        children[prefix[:-1]].append(nodes[prefix])
    return nodes


def generate_branching_turns(seed: int, n_conversations: int) -> list[dict]:
    """Generate short conversations from a few phrases, about a third of them identical."""
    rng, rows = Random(seed), []
    for conv_id in rng.sample(range(-5000, 5000), n_conversations):
        length = rng.randint(1, 9)
        texts = rng.choices(["hi", "how are you", "so so", ""], [9, 3, 1, 1], k=length)
        texts = ["hi", "so so"] if conv_id % 3 == 0 else texts
        rows += [
            (conv_id, turn, "ab"[turn % 2], text) for turn, text in enumerate(texts)
        ]
    rng.shuffle(rows)
    return as_turns(rows)


def assert_trie_matches(
    trie: prefix_trie.PrefixTrie, conversations: dict[int, tuple]
) -> None:
    nodes = trie.nodes.collect()
    members = trie.members.collect()
    actual_nodes = (tuple(node[name] for name in NODE_COLUMNS) for node in nodes)
    assert sort_null_safe(actual_nodes) == sort_null_safe(
        reference_nodes(conversations).values()
    )
    lengths = {conv_id: len(turns) for conv_id, turns in conversations.items()}
    terminal_members = [row for row in members if row.is_last]
    assert sorted((row.conv_id, row.depth) for row in terminal_members) == sorted(
        lengths.items()
    )
    conv_id_by_node = {(node.first_place, node.depth): node.conv_id for node in nodes}
    for row in terminal_members:
        assert (
            conversations[conv_id_by_node[row.place, row.depth]][: row.depth]
            == conversations[row.conv_id]
        )
    ids_by_prefix = reference_conv_ids_by_prefix(conversations)
    conv_ids, positions = (
        np.array([row[name] for row in members]) for name in ("conv_id", "place")
    )
    for node in nodes:
        subtree_ids = conv_ids[
            (positions >= node.first_place) & (positions <= node.last_place)
        ]
        assert (
            sorted(subtree_ids)
            == ids_by_prefix[conversations[node.conv_id][: node.depth]]
        )


@given(st.lists(st.integers(0, 4), max_size=40), st.integers(-1, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = RangeMinimum(np.array(values, np.int64))
    positions = np.arange(len(values) + 1)
    low_indices = [i for i, value in enumerate(values) if value < threshold]
    right = [
        min([i for i in low_indices if i >= pos], default=len(values))
        for pos in positions
    ]
    left = [
        max([i + 1 for i in low_indices if i < pos], default=0) for pos in positions
    ]
    assert table.reach_right(positions, threshold).tolist() == right
    assert table.reach_left(positions, threshold).tolist() == left
    starts, stops = np.triu_indices(len(positions), 1)
    minima = [min(values[start:stop]) for start, stop in zip(starts, stops)]
    assert table.minimum(starts, stops).tolist() == minima


@pytest.mark.parametrize("block_turns", [1, 23, prefix_trie.TURNS_PER_BLOCK])
def test_trie_is_independent_of_block_size_and_partitioning(
    spark, configure, block_turns
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = generate_branching_turns(block_turns, 700)
    numbered = number_turns(make_df(spark, TURNS_SCHEMA, turns))
    assert_trie_matches(
        prefix_trie.build_trie(numbered, block_turns), reference_conversations(turns)
    )


@pytest.mark.parametrize("segment_turns, block_turns", [(1, 7), (2, 1000), (4, 23)])
def test_trie_is_independent_of_segment_size(
    spark, configure, segment_turns, block_turns
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = generate_branching_turns(segment_turns, 400)
    numbered = number_turns(make_df(spark, TURNS_SCHEMA, turns))
    trie = prefix_trie.build_trie(numbered, block_turns, segment_turns)
    assert_trie_matches(trie, reference_conversations(turns))


@pytest.mark.parametrize("task_turns", [0, 4, 1000])
def test_turn_numbering_is_consistent_for_short_and_long_conversations(
    spark, task_turns
):
    # Most turn numbers are tied or null, and each phrase has a distinct word count.
    turns = [
        row | {"turn": row["turn"] // 3 or None}
        for row in generate_branching_turns(5, 300)
    ]
    expected = [
        (conv_id, position, len(text.split()))
        for conv_id, conv_turns in reference_conversations(turns).items()
        for position, (_, text) in enumerate(conv_turns)
    ]
    numbered = number_turns(make_df(spark, TURNS_SCHEMA, turns), task_turns)
    assert to_sorted_tuples(
        numbered.select("conv_id", "position", "words")
    ) == sort_null_safe(expected)


def test_very_long_conversations_are_split_into_bounded_segments(spark):
    # Three conversations with two words per turn, identical except for one turn in the last.
    # The first consists of duplicate rows with null turn numbers.
    length, fork_depth = 100_000, 70_000
    turns = spark.range(3 * length).selectExpr(
        "id % 3 AS conv_id",
        "if(id % 3 = 0, NULL, id DIV 3) AS turn",
        "'a' AS role",
        f"if(id = {3 * fork_depth + 2}, 'now stop', 'go on') AS text",
    )
    numbered = number_turns(turns)
    for segments in split_into_segments(numbered, prefix_trie.TURNS_PER_SEGMENT):
        assert (
            segments.agg(F.max(size("words"))).first()[0]
            == prefix_trie.TURNS_PER_SEGMENT + 1
        )

    branch_length = length - fork_depth
    shared_nodes = [
        (
            0,
            d,
            0 if d else None,
            3,
            1 + (d == fork_depth),
            2,
            4 * (fork_depth + 1 - max(d, 1)) + 2 * branch_length,
        )
        for d in range(fork_depth + 1)
    ]
    branch_depths = range(fork_depth + 1, length + 1)
    pair_branch = [
        (0, d, 0, 2, int(d < length), 1, 2 * (length + 1 - d)) for d in branch_depths
    ]
    single_branch = [
        (2, d, 0 if d == fork_depth + 1 else 2, 1, int(d < length), 1, 0)
        for d in branch_depths
    ]
    nodes = prefix_trie.build_trie(numbered).nodes
    assert to_sorted_tuples(nodes.select(NODE_COLUMNS)) == sort_null_safe(
        shared_nodes + pair_branch + single_branch
    )


def test_trie_and_node_texts_match_stored_conversations(spark, small):
    turns = load(spark, small, "conversations")
    conversations = reference_conversations(read_stored_rows(small, "conversations"))
    trie = prefix_trie.build_trie(number_turns(turns))
    assert_trie_matches(trie, conversations)
    assert_scalable_plan(trie.nodes)
    for node in prefix_trie.with_last_turns(trie.nodes, turns).collect():
        assert (node.role, node.text) == [(None, None), *conversations[node.conv_id]][
            node.depth
        ]


def test_handles_edge_case_rows(spark):
    turns = as_turns(
        [
            *[
                (1, 0, None, None),
                (2, 0, "", ""),
                (3, None, "", None),
                (3, -7, "a", "late"),
            ],
            *[(4, 0, "a", "b:c"), (5, 0, "a:b", "c"), (None, 0, "a", "b:c")],
            *[(6, 1, "a", "twice said")] * 2,
            *[(7, 0, "a", "twice said"), (7, 5, "a", "twice said")],
            *[(8, None, "a", f"{LONG_TEXT} 2"), (8, None, "a", f"{LONG_TEXT} 1")],
            (8, None, "b", "x"),
            *[(9, 0, "a", f"{LONG_TEXT} 1"), (9, 1, "a", f"{LONG_TEXT} 2")],
            *(
                (c, turn, "a", f"no\xa0break {turn}")
                for c in (10, 11)
                for turn in range(290 + c)
            ),
        ]
    )
    turns_df = with_clashing_columns(make_df(spark, TURNS_SCHEMA, turns)).withColumn(
        "digest", lit(1)
    )
    numbered = number_turns(turns_df)
    empty_conversation = make_df(spark, numbered.schema.toDDL(), [{"conv_id": 0}])
    trie = prefix_trie.build_trie(
        with_clashing_columns(numbered.union(empty_conversation))
    )
    assert_trie_matches(trie, reference_conversations(turns) | {0: ()})
    root_only = prefix_trie.build_trie(empty_conversation).nodes
    assert to_sorted_tuples(root_only.select(NODE_COLUMNS)) == [
        (0, 0, None, 1, 0, 1, 0)
    ]


def test_empty_input_has_no_root_node(spark):
    trie = prefix_trie.build_trie(number_turns(make_df(spark, TURNS_SCHEMA, [])))
    assert trie.nodes.isEmpty() and trie.members.isEmpty()
