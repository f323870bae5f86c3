"""Level-wise tree growth with histogram-based split selection.

``tallies`` hold three statistics for a set of rows: the negative count, the positive count, and the
weighted sum of the target. A histogram holds these statistics for each bin of each column.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from shelfspark.ml.trees.blocks import NUM_CODES

# Gains below this threshold are treated as rounding error.
_GAIN_EPSILON = 1e-16

# The conditions ``(column, cut, goes_right)`` leading to a node. They identify its rows in any tree.
type Path = frozenset[tuple[int, int, bool]]


class SplitCriteria(NamedTuple):
    """Class weights ``(negative, positive)`` and the minimum child size and gain of a split."""

    class_weights: tuple[float, float]
    fewest_rows: int
    least_gain: float

    def weight(self, stats: np.ndarray) -> np.ndarray:
        """Return the class-weighted row count for each entry in ``stats``."""
        negative_weight, positive_weight = self.class_weights
        return stats[..., 0] * negative_weight + stats[..., 1] * positive_weight

    def gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the variance reduction of each split, or 0 if it does not meet the criteria."""
        left_weight = self.weight(left)
        right_weight = self.weight(right)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = left[:, 2] / left_weight - right[:, 2] / right_weight
            gains = (
                mean_diff**2
                * (left_weight * right_weight)
                / (left_weight + right_weight) ** 2
            )
        min_rows = np.minimum(left[:, 0] + left[:, 1], right[:, 0] + right[:, 1])
        is_valid = (min_rows >= self.fewest_rows) & (
            gains >= max(self.least_gain, _GAIN_EPSILON)
        )
        return np.where(is_valid, gains, 0.0)


@dataclass(frozen=True)
class Tree:
    """A decision tree stored in level order. Nodes from ``first_open`` onward can still be split.

    A row goes to ``left + 1`` if its bin in ``column`` exceeds ``cut``, and to ``left`` otherwise.
    Leaves point to themselves.
    """

    column: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    tallies: np.ndarray
    first_open: int

    @classmethod
    def of_leaves(cls, num_nodes: int = 1, first_open: int = 0) -> Self:
        """Create a tree of empty leaves. Defaults to a single root node."""
        column = np.zeros(num_nodes, np.intp)
        cut = np.full(num_nodes, NUM_CODES - 1, np.uint8)
        gain = np.zeros(num_nodes)
        stats = np.zeros((num_nodes, 3))
        return cls(column, cut, np.arange(num_nodes), gain, stats, first_open)

    def __len__(self) -> int:
        return len(self.left)

    @property
    def open_count(self) -> int:
        """The number of nodes on the last level, or 0 once no node could be split."""
        return len(self) - self.first_open

    def inner_nodes(self) -> list[int]:
        """Return the internal node indices, parents before children."""
        return np.flatnonzero(self.gain).tolist()

    def paths(self) -> list[Path]:
        """Return the decision path of each node."""
        paths = [frozenset()]
        for node in self.inner_nodes():
            split = int(self.column[node]), int(self.cut[node])
            paths += [
                paths[node] | {(*split, goes_right)} for goes_right in (False, True)
            ]
        return paths

    def open_paths(self) -> list[Path]:
        """Return the decision paths of the nodes that can still be split."""
        return self.paths()[self.first_open :]

    def grown(
        self,
        histograms: np.ndarray,
        columns: np.ndarray,
        widths: np.ndarray,
        criteria: SplitCriteria,
        unit: float,
    ) -> Self:
        """Return a copy with the best split applied to each open node. Ties go to the first split.

        ``histograms`` holds integer statistics ordered by open node, then by that node's
        ``columns``, then by bin. Target sums are expressed in multiples of ``unit``.
        """
        sizes = widths[columns].ravel()
        ends = sizes.cumsum()
        starts = ends - sizes
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        prefix_sums = np.vstack([np.zeros((1, 3), np.int64), histograms]).cumsum(axis=0)
        left = (prefix_sums[1:] - prefix_sums[starts[segment_ids]]) * [1, 1, unit]
        right = (prefix_sums[ends[segment_ids]] - prefix_sums[1:]) * [1, 1, unit]
        gains = criteria.gains(left, right)

        node_starts = starts[:: columns.shape[1]]
        best = node_starts + [
            node_gains.argmax() for node_gains in np.split(gains, node_starts[1:])
        ]
        parents = self.first_open + np.flatnonzero(gains[best])
        best = best[gains[best] > 0]
        children = len(self) + 2 * np.arange(len(best))

        tree = self.of_leaves(len(self) + 2 * len(best), len(self))
        for name in ("column", "cut", "left", "gain", "tallies"):
            getattr(tree, name)[: len(self)] = getattr(self, name)
        tree.column[parents] = columns.ravel()[segment_ids[best]]
        tree.cut[parents] = best - starts[segment_ids[best]]
        tree.left[parents], tree.gain[parents] = children, gains[best]
        tree.tallies[self.first_open : len(self)] = (
            left[node_starts] + right[node_starts]
        )
        tree.tallies[children], tree.tallies[children + 1] = left[best], right[best]
        return tree
