"""Self-join fingerprints on Hamming distance by traversing pairs of binary trie nodes.

Each step counts the bits in which all leaves of one node differ from all leaves of the other, and
prunes the pair once this lower bound exceeds the distance budget. Pairs are processed depth first
in bounded batches, so memory use does not grow with the number of matches.
"""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np

BITS = 64

PAIRS_PER_STEP = 1 << 15


class CompressedTries:
    """Path-compressed binary tries, each built from a sorted run of distinct ``leaves``.

    Leaves have the lowest node ids. Each internal node has two ``children`` and spans the leaves
    from ``first`` to ``last``, all of which match its ``value`` under the ``fixed`` bit mask.
    """

    def __init__(self, leaves: np.ndarray, is_trie_start: np.ndarray):
        self.leaf_count = size = len(leaves)
        splits = np.flatnonzero(~is_trie_start)
        powers = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
        split_levels = np.searchsorted(
            powers, leaves[splits - 1] ^ leaves[splits], "right"
        )
        node_count = size + len(splits)
        self.first = np.arange(node_count)
        self.last = np.arange(node_count)
        self.children = np.zeros((2, node_count), np.intp)
        self.fixed = np.full(node_count, ~np.uint64(0))

        # Build up from the lowest bit, merging the subtrees on either side of each split point.
        node_by_first = np.arange(size)
        node_by_last = np.arange(size)
        for level in np.unique(split_levels):
            level_splits = splits[split_levels == level]
            parents = np.arange(size, size + len(level_splits))
            left = node_by_last[level_splits - 1]
            right = node_by_first[level_splits]
            self.children[:, parents] = left, right
            self.first[parents], self.last[parents] = self.first[left], self.last[right]
            common_bits = ~(leaves[level_splits - 1] ^ leaves[level_splits])
            self.fixed[parents] = self.fixed[left] & self.fixed[right] & common_bits
            node_by_first[self.first[parents]] = node_by_last[self.last[parents]] = (
                parents
            )
            size += len(level_splits)
        self.value = leaves[self.first]

    def close_pairs(
        self, budget: int, get_component_ids: Callable[[], np.ndarray] | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the pairs of leaves in the same trie that are within Hamming distance ``budget``.

        Each pair appears once, as a column of a two-row array. Node pairs are pruned if
        ``get_component_ids`` assigns both nodes the same id when they are visited.
        """
        spans = self.last - self.first
        # Self-joining a node reduces to joining its two children. The lowest nodes are popped first.
        pending = [self.children[:, : self.leaf_count - 1 : -1]]
        while pending:
            a, b = _pop_batch(pending)
            differing_bits = (
                (self.value[a] ^ self.value[b]) & self.fixed[a] & self.fixed[b]
            )
            is_candidate = np.bitwise_count(differing_bits) <= budget
            if get_component_ids:
                is_candidate &= get_component_ids()[a] != get_component_ids()[b]
            a, b = a[is_candidate], b[is_candidate]
            larger = np.where(spans[a] >= spans[b], a, b)
            smaller = a + b - larger
            is_internal = larger >= self.leaf_count
            if is_internal.any():
                children = self.children.take(larger[is_internal], axis=1).ravel()
                pending.append(np.stack([children, np.tile(smaller[is_internal], 2)]))
            yield np.stack([a[~is_internal], b[~is_internal]])

    def lowest_linked(self, budget: int) -> np.ndarray:
        """Return the lowest leaf index in each leaf's connected component.

        Matching pairs are merged with union-find as they are found. Node pairs that lie entirely
        within one component are pruned, which skips most pairs in a dense cluster.
        """
        root = np.arange(self.leaf_count)

        @cache
        def get_component_ids() -> np.ndarray:
            run_ids = np.cumsum(np.diff(root, prepend=0) != 0)
            is_uniform = run_ids[self.first] == run_ids[self.last]
            return np.where(is_uniform, root[self.first], np.arange(len(self.first)))

        for a, b in self.close_pairs(budget, get_component_ids):
            while (needs_merge := root[a] != root[b]).any():
                a, b = root[a[needs_merge]], root[b[needs_merge]]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while not np.array_equal(root, grandparent := root[root]):
                    root = grandparent
                get_component_ids.cache_clear()
        return root


def _pop_batch(pending: list[np.ndarray]) -> np.ndarray:
    """Pop up to ``PAIRS_PER_STEP`` pairs from the top of the stack."""
    parts, remaining = [], PAIRS_PER_STEP
    while pending and remaining:
        pairs = pending.pop()
        if pairs.shape[1] > remaining:
            pending.append(pairs[:, :-remaining])
        parts.append(pairs[:, -remaining:])
        remaining -= parts[-1].shape[1]
    return np.concatenate(parts, axis=1)
