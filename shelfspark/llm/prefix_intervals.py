"""Build a trie from sorted paths using the longest common prefixes (LCPs) of adjacent paths.

A path is a sequence of turn digests. Paths that share a prefix of depth ``d`` form a contiguous
interval, which extends in both directions while the LCP is at least ``d``. Each candidate prefix's
interval is therefore found independently, without a stack, by two binary searches in a sparse
table. All node statistics are then minima or sums over that interval.

Paths are processed in blocks of bounded size. When an interval crosses a block boundary, each block
emits a partial node, and the partial statistics aggregate to those of the full node.
"""

from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha256
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.range_minimum import RangeMinimum
from shelfspark.llm.workers import expand_ranges, slice_by_size

DIGEST_BYTES = 16

# Sentinel LCP before the first path and after the last. No interval crosses it, even the root's.
NO_NEIGHBOR = -1

PARTIAL_NODE_SCHEMA = (
    "block bigint, prefix binary, parent_prefix binary, conv_id bigint, depth bigint,"
    " parent_conv_id bigint, digest binary, words bigint, first_place bigint, last_place bigint,"
    " n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, before bigint"
)


class BlockBoundaries(NamedTuple):
    """A block's offset in the global sort order, and its LCPs with the paths on either side."""

    first_place: int
    lcp_before: int
    lcp_after: int


def pieces_of_range(
    batches: Iterable[pa.RecordBatch],
    ranges: Mapping[int, BlockBoundaries],
    block_turns: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the partial nodes (:data:`PARTIAL_NODE_SCHEMA`) of one sorted range partition.

    Input rows have ``part, path, words, before, copies, conv_id``, plus ``children_below``,
    ``leaves_below`` and ``saved_below``, the totals for descendants beyond the end of each path.
    """
    blocks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(
            pc.list_value_length(batch["words"]).to_numpy() + 1, block_turns
        )
    )
    bounds = None
    for block, next_block in pairwise(chain(blocks, [None])):
        bounds = bounds or ranges[block["part"][0].as_py()]
        if next_block is None:
            lcp_after = bounds.lcp_after
        else:
            [lcp_after] = _PathMatrix(
                pa.concat_arrays([block["path"][-1:], next_block["path"][:1]])
            ).lcps
        yield _build_partial_nodes(block, bounds._replace(lcp_after=lcp_after))
        bounds = bounds._replace(
            first_place=bounds.first_place + len(block), lcp_before=lcp_after
        )


class _PathMatrix:
    """Paths stored with one row per turn. Path ``i`` has ``lengths[i]`` rows from ``starts[i]``."""

    def __init__(self, paths: pa.Array):
        self.lengths = (
            pc.binary_length(paths).to_numpy().astype(np.int64) // DIGEST_BYTES
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        content = np.frombuffer(b"".join(paths.to_pylist()), np.uint64)
        self.turns = content.reshape(-1, DIGEST_BYTES // content.itemsize)

    @property
    def lcps(self) -> np.ndarray:
        """The LCP length, in turns, of each pair of adjacent paths."""
        lcps = np.minimum(self.lengths[:-1], self.lengths[1:])
        pair, turn = expand_ranges(np.zeros_like(lcps), lcps)
        left, right = (
            self.turns[self.starts[path] + turn] for path in (pair, pair + 1)
        )
        differs = (left != right).any(axis=1)
        np.minimum.at(lcps, pair[differs], turn[differs])
        return lcps

    def prefix_names(self, path: int, max_depth: int) -> list[bytes]:
        """Return the hash of each prefix of a path, from the empty prefix through ``max_depth``."""
        hasher, hashes = sha256(), []
        for depth in range(max_depth + 1):
            hashes.append(hasher.digest()[:DIGEST_BYTES])
            hasher.update(self.turns[self.starts[path] + depth :][:1].tobytes())
        return hashes

    def last_digests(self, path: np.ndarray, depth: np.ndarray) -> pa.Array:
        """Return the turn digest for each ``(path, depth)`` pair, or null at depth 0."""
        buffers = [None, pa.py_buffer(self.turns.tobytes())]
        digests = pa.Array.from_buffers(
            pa.binary(DIGEST_BYTES), len(self.turns), buffers
        )
        turn = pa.array(self.starts[path] + depth - 1, mask=depth == 0)
        return digests.take(turn).cast(pa.binary())


def _build_partial_nodes(
    block: pa.RecordBatch, bounds: BlockBoundaries
) -> pa.RecordBatch:
    paths = _PathMatrix(block["path"])
    size = len(block)
    lcps = np.r_[bounds.lcp_before, paths.lcps, bounds.lcp_after]
    lcp_prev, lcp_next = lcps[:-1], lcps[1:]
    lcp_rmq = RangeMinimum(lcps[1:-1])
    conv_id_rmq = RangeMinimum(block["conv_id"].to_numpy())

    def find_intervals(
        path: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return lcp_rmq.reach_left(path, depth), lcp_rmq.reach_right(path, depth)

    boundary_hashes = pa.array(
        paths.prefix_names(0, bounds.lcp_before)
        + paths.prefix_names(size - 1, bounds.lcp_after),
        pa.binary(),
    )

    def get_cross_block_hashes(
        first: np.ndarray, last: np.ndarray, depth: np.ndarray
    ) -> pa.Array:
        crosses_left = (first == 0) & (depth <= bounds.lcp_before)
        crosses_right = (last == size - 1) & (depth <= bounds.lcp_after)
        idx = np.where(crosses_left, depth, bounds.lcp_before + 1 + depth)
        return boundary_hashes.take(
            pa.array(idx, mask=~(crosses_left | crosses_right) | (depth < 0))
        )

    # Each path emits a node for every prefix not shared with the previous path in the block.
    min_depth = np.r_[0, lcp_prev[1:] + 1]
    path, depth = expand_ranges(min_depth, paths.lengths + 1 - min_depth)
    first, last = find_intervals(path, depth)
    parent_first, parent_last = find_intervals(path, depth - 1)
    starts_in_block = lcp_prev[first] < depth

    def sum_over_intervals(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[last + 1] - prefix_sums[first]

    cumulative_words = np.r_[0, np.cumsum(block["words"].flatten().to_numpy())]

    def count_prefix_words(path: np.ndarray | slice, depth: np.ndarray) -> np.ndarray:
        start = paths.starts[path]
        return cumulative_words[start + np.maximum(depth, 0)] - cumulative_words[start]

    # A new child starts at each member whose LCP with the previous path equals the node's depth.
    branch_keys = np.sort(lcp_prev * size + np.arange(size))
    n_children = np.searchsorted(branch_keys, depth * size + last, "right")
    n_children -= np.searchsorted(branch_keys, depth * size + first)
    n_children += starts_in_block & (paths.lengths[first] > depth)
    n_children += (paths.lengths[path] == depth) * block["children_below"].to_numpy()[
        path
    ]
    n_leaves = sum_over_intervals(
        (lcp_next < paths.lengths) + block["leaves_below"].to_numpy()
    )

    # A path saves the words shared with the previous path, and its duplicates save all their words.
    # A subtree's savings exclude the words above its root and those of its first member.
    copies = block["copies"].to_numpy()
    all_paths = slice(None)
    shared_words = count_prefix_words(all_paths, lcp_prev)
    ancestor_words = count_prefix_words(path, depth - 1)
    n_convs = sum_over_intervals(copies)
    savings = sum_over_intervals(
        shared_words + (copies - 1) * count_prefix_words(all_paths, paths.lengths)
    )
    savings -= n_convs * ancestor_words + starts_in_block * (
        shared_words[first] - ancestor_words
    )
    savings += sum_over_intervals(block["saved_below"].to_numpy())

    return pa.record_batch(
        {
            "block": np.full(len(path), bounds.first_place),
            "prefix": get_cross_block_hashes(first, last, depth),
            "parent_prefix": get_cross_block_hashes(
                parent_first, parent_last, depth - 1
            ),
            "conv_id": conv_id_rmq.minimum(first, last + 1),
            "depth": depth,
            "parent_conv_id": pa.array(
                conv_id_rmq.minimum(parent_first, parent_last + 1), mask=depth == 0
            ),
            "digest": paths.last_digests(path, depth),
            "words": count_prefix_words(path, depth) - ancestor_words,
            "first_place": bounds.first_place + first,
            "last_place": bounds.first_place + last,
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": n_leaves,
            "saved_tokens": savings,
            "before": block["before"].to_numpy()[path],
        }
    )
