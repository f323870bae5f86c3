"""Build a conversation trie to find shared prefixes and measure the savings from reusing them.

Conversations are split into segments of turn digests, which are deduplicated and then sorted. The
sort avoids skew by distributing even a prefix shared by all conversations across all tasks; such a
node reshuffles only one partial node per block. Later segments of long conversations form separate
tries, whose totals are rolled up into their ancestor nodes.
"""

from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    get,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    substring,
    transform,
    when,
)

from shelfspark.functions.literals import constant
from shelfspark.llm.prefix_intervals import (
    DIGEST_BYTES,
    NO_NEIGHBOR,
    PARTIAL_NODE_SCHEMA,
    BlockBoundaries,
    pieces_of_range,
)
from shelfspark.llm.turns import digest, split_into_segments, normalize_turns
from shelfspark.llm.workers import prepare_workers
from shelfspark.operators.joins import lookup_join
from shelfspark.storage import checkpoint_rows, stored

# Approximate number of turns a task processes at a time. Does not affect results.
TURNS_PER_BLOCK = 1 << 18

# Maximum number of conversation turns per row. Does not affect node statistics.
TURNS_PER_SEGMENT = 1 << 12

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "digest", "words")
_DESCENDANT_TOTAL_COLUMNS = ("children_below", "leaves_below", "saved_below")


class PrefixTrie(NamedTuple):
    """The ``nodes`` of a trie and each conversation's position in it.

    A node is a distinct prefix of ``depth`` turns; the root is the empty prefix. Each node is keyed
    by ``depth`` and ``conv_id``, the smallest ID among its member conversations, and has:

    * ``parent_conv_id``, which identifies its parent and is null for the root;
    * ``n_convs`` members, ``n_children`` children, and ``n_leaves`` leaf nodes in its subtree;
    * ``saved_tokens``, the words saved in its subtree by processing each node only once;
    * the ``digest`` and ``words`` of its last turn;
    * ``first_place`` and ``last_place``, the interval containing one ``place`` per member.

    ``members`` has one row per segment of each ``conv_id``, with its sort position (``place``), its
    end ``depth`` and an ``is_last`` flag. A conversation ends at the node whose ``depth`` and
    ``first_place`` match its last segment's ``depth`` and ``place``.
    """

    nodes: DataFrame
    members: DataFrame


def build_trie(
    numbered_turns: DataFrame,
    block_turns: int = TURNS_PER_BLOCK,
    segment_turns: int = TURNS_PER_SEGMENT,
) -> PrefixTrie:
    """Build a trie from :func:`shelfspark.llm.turns.number_turns` output. IDs must be integers.

    A row with a null ``position`` is a placeholder for its conversation, which ends at the root if
    it has no other rows. Conversations may have any length and extra columns are ignored. Empty
    input produces no root node.
    """
    if min(block_turns, segment_turns) < 1:
        raise ValueError("block_turns and segment_turns must be positive")
    prepare_workers(numbered_turns.sparkSession)
    segments = _with_descendant_totals(
        *split_into_segments(numbered_turns, segment_turns), block_turns
    )
    segment_nodes, path_positions = _build_segment_nodes(segments, block_turns)

    # The first segments' anchor is the root. Other anchors duplicate nodes of earlier segments.
    is_turn = col("depth") > 1
    nodes = segment_nodes.filter(is_turn | (col("before") == 0)).withColumns(
        {
            "depth": col("before") + col("depth") - 1,
            **{name: when(is_turn, col(name)) for name in ("parent_conv_id", "digest")},
        }
    )
    segment_depths = segments.filter("before = 0 OR size(words) > 1").selectExpr(
        "conv_id", "path", "before + size(words) - 1 AS depth", "is_last"
    )
    members = lookup_join(segment_depths, path_positions, "path", "inner")
    return PrefixTrie(
        nodes.select(*_NODE_COLUMNS, "first_place", "last_place"),
        members.select("conv_id", "place", "depth", "is_last"),
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn; null for the root."""
    texts = normalize_turns(turns).select(digest().alias("digest"), "role", "text")
    node_texts = lookup_join(
        texts, nodes.select("digest").distinct(), "digest", "left_semi"
    ).distinct()
    return lookup_join(nodes, node_texts, "digest").select(
        *nodes.columns, "role", "text"
    )


def _with_descendant_totals(
    first_segments: DataFrame, later_segments: DataFrame, block_turns: int
) -> DataFrame:
    """Return all segments with ``is_last`` and their contributions to the descendant totals.

    The subtree under each anchor is attributed to its smallest ``conv_id``, so summing over a
    node's members counts each descendant subtree exactly once.
    """
    defaults = {"is_last": lit(True)} | dict.fromkeys(
        _DESCENDANT_TOTAL_COLUMNS, lit(0).cast("bigint")
    )
    later_segments = stored(later_segments, "later-segments")
    if later_segments.isEmpty():
        return first_segments.withColumns(defaults)
    join_keys = ["conv_id", "before"]
    anchors = _build_segment_nodes(later_segments.withColumns(defaults), block_turns)[
        0
    ].filter("depth = 1")
    segment_window = Window.partitionBy("conv_id").orderBy(desc("before"))
    descendant_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    first_segment_keys = later_segments.selectExpr("conv_id", "0L", "false").distinct()
    segment_keys = later_segments.selectExpr(
        *join_keys, "size(words) = 1 AS is_bare"
    ).union(first_segment_keys)
    totals = segment_keys.join(anchors, join_keys, "left").select(
        *join_keys,
        lag("is_bare").over(segment_window).alias("is_last"),
        lag("n_children").over(segment_window).alias("children_below"),
        # Subtract 1 because the anchor already counts as a leaf in the preceding segment's trie.
        F.sum(col("n_leaves") - 1).over(descendant_window).alias("leaves_below"),
        F.sum("saved_tokens").over(descendant_window).alias("saved_below"),
    )
    segments = first_segments.union(later_segments).join(
        stored(totals, "totals-below"), join_keys, "left"
    )
    return segments.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def _build_segment_nodes(
    segments: DataFrame, block_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segments' trie nodes, including anchors, and each path's ``place``."""
    distinct_paths = segments.groupBy("path", "words", "before").agg(
        count("*").alias("copies"),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _DESCENDANT_TOTAL_COLUMNS),
    )
    sorted_paths = checkpoint_rows(
        distinct_paths.orderBy("path").select(
            "*",
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("row"),
        )
    )
    ranges, position = _compute_range_boundaries(sorted_paths)
    build_nodes = partial(pieces_of_range, ranges=ranges, block_turns=block_turns)
    partial_nodes = stored(
        sorted_paths.mapInArrow(build_nodes, PARTIAL_NODE_SCHEMA).filter("depth > 0"),
        "trie-pieces",
    )
    return _merge_partial_nodes(partial_nodes), sorted_paths.select(
        "path", position.alias("place")
    )


def _compute_range_boundaries(
    sorted_paths: DataFrame,
) -> tuple[dict[int, BlockBoundaries], Column]:
    """Return each range partition's boundaries and a column with each row's global position.

    Collects four numbers per partition to the driver.
    """
    stats = sorted_paths.groupBy("part").agg(
        F.min("row").alias("first_row"),
        count("*").alias("size"),
        F.min("path").alias("head"),
        F.max("path").alias("tail"),
    )
    lagged_stats = stats.withColumn(
        "previous", lag("tail").over(Window.orderBy("part"))
    )
    lcp = coalesce(
        _common_prefix_length(col("previous"), col("head")), lit(NO_NEIGHBOR)
    )
    partitions = sorted(
        lagged_stats.select("part", "first_row", "size", lcp.alias("lcp")).collect()
    )

    start_positions = accumulate(
        (partition.size for partition in partitions), initial=0
    )
    lcps_after = [*(partition.lcp for partition in partitions[1:]), NO_NEIGHBOR]
    ranges = {}
    offsets = [0] * (partitions[-1].part + 1 if partitions else 0)
    for partition, start_position, lcp_after in zip(
        partitions, start_positions, lcps_after
    ):
        ranges[partition.part] = BlockBoundaries(
            start_position, partition.lcp, lcp_after
        )
        offsets[partition.part] = start_position - partition.first_row
    return ranges, col("row") + get(constant(offsets, "array<bigint>"), "part")


def _common_prefix_length(lower: Column, higher: Column) -> Column:
    """Return the LCP length of two distinct paths, or null if ``lower`` is null."""

    def differs(turn: Column) -> Column:
        start = turn * DIGEST_BYTES + 1
        return substring(lower, start, DIGEST_BYTES) != substring(
            higher, start, DIGEST_BYTES
        )

    turns = sequence(lit(0), (length(lower) / DIGEST_BYTES).cast("int"))
    return array_position(transform(turns, differs), True) - 1


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Aggregate nodes that span blocks and update their children's ``parent_conv_id``."""
    cross_block = partial_nodes.filter(isnotnull("prefix"))
    merged = cross_block.groupBy(
        "prefix", "parent_prefix", "before", "depth", "digest", "words"
    ).agg(
        *(
            F.min(c).alias(c)
            for c in ("block", "conv_id", "parent_conv_id", "first_place")
        ),
        F.max("last_place").alias("last_place"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    nodes = partial_nodes.filter(isnull("prefix")).unionByName(merged)
    # Replicate each parent ID per block to avoid join skew on nodes with many children.
    parent_ids = merged.select("prefix", col("conv_id").alias("name"))
    parent_ids = lookup_join(
        cross_block.select("prefix", "block"), parent_ids, "prefix"
    )
    joined = nodes.join(
        parent_ids.withColumnRenamed("prefix", "parent_prefix"),
        ["parent_prefix", "block"],
        "left",
    )
    return joined.withColumn(
        "parent_conv_id", coalesce("name", "parent_conv_id")
    ).select(*_NODE_COLUMNS, "before", "first_place", "last_place")
