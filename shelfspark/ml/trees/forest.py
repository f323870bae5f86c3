"""Random forest training that grows all trees together, with one pass over the blocks per level.

Each pass regenerates a tree's sample from its seed, so no per-row, per-tree state is stored.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from shelfspark.ml.trees.blocks import (
    Binning,
    Block,
    pack_into_blocks,
    make_rng,
    choose_task_count,
)
from shelfspark.ml.trees.export import to_mllib_model, build_node_table
from shelfspark.ml.trees.growth import SplitCriteria, Tree

# The per-task overhead of visiting every node is about the cost of aggregating this many rows.
_FEWEST_ROWS_PER_TASK = 40_000
_MOST_ROWS_PER_TASK = 1_000_000

# Approximate number of binned values a task unpacks per batch.
_BINS_PER_BATCH = 1 << 26
_ROWS_PER_PRODUCT = 1 << 14

# Per-row sample counts are drawn uniformly from a lookup table of this size.
_SAMPLING_TABLE_SIZE = 1 << 16
_MAX_BOOTSTRAP_COUNT = 16


@dataclass(frozen=True)
class _ForestTrainer:
    """Training parameters and per-task operations. Node statistics use the label as the target."""

    rules: SplitCriteria
    binning: Binning
    copies_by_ticket: np.ndarray
    seed: int

    def columns(self, number: int, tree: Tree) -> np.ndarray:
        """Sample the candidate split columns for each open node of a tree."""
        rng = make_rng(self.seed, number, tree.first_open)
        return self.binning.draw_columns(tree.open_count, rng)

    def copies(self, number: int, block: Block) -> np.ndarray:
        """Return the number of times each row appears in a tree's sample."""
        rng = make_rng(self.seed, number, *block.key, block.first_row)
        indices = rng.integers(
            _SAMPLING_TABLE_SIZE, size=len(block.labels), dtype=np.uint16
        )
        return self.copies_by_ticket.take(indices)

    def histograms(
        self, active_trees: Broadcast, blocks: Iterable[Block]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each active tree's index and counts by bin and class, per batch of blocks."""
        widths = self.binning.widths()
        for batch in _batch_blocks(blocks):
            labels = np.concatenate([block.labels for block in batch])
            one_hot = np.array([1 - labels, labels], np.float32)
            bins = [
                np.concatenate([block.column(i) for block in batch])
                for i in range(len(widths))
            ]
            for number, tree in active_trees.value.items():
                sample_counts = np.concatenate(
                    [self.copies(number, block) for block in batch]
                )
                node_rows = _get_open_node_rows(
                    tree, bins, np.flatnonzero(sample_counts > 0)
                )
                build_hist = partial(
                    _compute_class_histograms, bins, widths, one_hot * sample_counts
                )
                yield number, np.vstack(
                    list(map(build_hist, node_rows, self.columns(number, tree)))
                )

    def grown(
        self, active_trees: Broadcast, keyed_counts: tuple[int, np.ndarray]
    ) -> tuple[int, Tree]:
        """Grow a tree by one level from its global bin counts and return ``(index, tree)``."""
        number, counts = keyed_counts
        tree = active_trees.value[number]
        unit = self.rules.class_weights[1]
        columns = self.columns(number, tree)
        widths = self.binning.widths()
        return number, tree.grown(
            counts[:, [0, 1, 1]], columns, widths, self.rules, unit
        )

    def described(self, tree: Tree) -> pa.Table:
        """Build the node table, pruning sibling leaves that predict the same class as in MLlib."""
        weights = tree.tallies[:, :2] * self.rules.class_weights
        predictions = weights.argmax(axis=1)
        gain = 2 * tree.gain
        totals = weights.sum(axis=1)
        for node in reversed(tree.inner_nodes()):
            left = tree.left[node]
            if (
                not (gain[left] or gain[left + 1])
                and predictions[left] == predictions[left + 1]
            ):
                gain[node] = 0
        gini = 2 * weights.prod(axis=1) / np.where(totals > 0, totals, 1) ** 2
        pruned = replace(tree, gain=gain)
        return build_node_table(
            pruned, self.binning, predictions.astype(float), gini, weights
        )


def fit_forest(
    estimator: RandomForestClassifier,
    rows: DataFrame,
    class_weights: tuple[float, float],
) -> RandomForestClassificationModel:
    """Fit a class-weighted random forest, equivalent to MLlib's apart from random sampling."""
    binning = Binning.of(estimator, rows)
    sc = rows.sparkSession.sparkContext
    # The Gini impurity of two classes is twice the variance of the label.
    criteria = SplitCriteria(
        class_weights,
        estimator.getMinInstancesPerNode(),
        estimator.getMinInfoGain() / 2,
    )
    sampling_table = _build_sampling_table(
        estimator.getSubsamplingRate(), estimator.getBootstrap()
    )
    trainer = _ForestTrainer(criteria, binning, sampling_table, estimator.getSeed())
    cores = sc.defaultParallelism
    num_tasks = choose_task_count(
        binning.rows, cores, _FEWEST_ROWS_PER_TASK, _MOST_ROWS_PER_TASK
    )
    blocks = pack_into_blocks(estimator, rows, binning, num_tasks)

    trees = dict.fromkeys(range(estimator.getNumTrees()), Tree.of_leaves())
    for _ in range(estimator.getMaxDepth()):
        active_trees = sc.broadcast(
            {n: tree for n, tree in trees.items() if tree.open_count}
        )
        counts = blocks.mapPartitions(
            partial(trainer.histograms, active_trees)
        ).reduceByKey(add, num_tasks)
        trees.update(counts.map(partial(trainer.grown, active_trees)).collect())
        active_trees.destroy()
    tables = list(map(trainer.described, trees.values()))
    return to_mllib_model(
        rows.sparkSession, estimator, tables, [1.0] * len(trees), binning.input_count
    )


def _build_sampling_table(rate: float, with_replacement: bool) -> np.ndarray:
    poisson = [
        math.exp(-rate) * rate**n / math.factorial(n)
        for n in range(_MAX_BOOTSTRAP_COUNT)
    ]
    cdf = np.cumsum(poisson if with_replacement else [1 - rate])
    return np.searchsorted(
        cdf, (np.arange(_SAMPLING_TABLE_SIZE) + 0.5) / _SAMPLING_TABLE_SIZE
    ).astype(np.uint8)


def _batch_blocks(blocks: Iterable[Block]) -> Iterator[list[Block]]:
    batch, size = [], 0
    for block in blocks:
        batch.append(block)
        size += len(block.labels) * len(block.bins)
        if size >= _BINS_PER_BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _get_open_node_rows(
    tree: Tree, bins: Sequence[np.ndarray], sampled_rows: np.ndarray
) -> list[np.ndarray]:
    node_rows = {0: sampled_rows}
    for node in tree.inner_nodes():
        rows = node_rows.pop(node)
        left = int(tree.left[node])
        goes_right = bins[tree.column[node]].take(rows) > tree.cut[node]
        node_rows[left], node_rows[left + 1] = rows.compress(
            ~goes_right
        ), rows.compress(goes_right)
    return [node_rows[node] for node in range(tree.first_open, len(tree))]


def _compute_class_histograms(
    bins: Sequence[np.ndarray],
    widths: np.ndarray,
    copies_by_class: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute a node's per-class sample counts for each bin of the given columns.

    Most columns are binary, and one matrix-vector product counts all of their upper bins. Rows are
    processed in small chunks, which keeps the product exact in float32.
    """
    sizes = widths.take(columns)
    starts = sizes.cumsum() - sizes
    counts = np.zeros((2, starts[-1] + sizes[-1]), np.int64)
    is_binary = sizes == 2
    multi_bin_indices = np.flatnonzero(sizes > 2).tolist()
    upper_bins = starts[is_binary] + 1
    for offset in range(0, len(rows), _ROWS_PER_PRODUCT):
        chunk = rows[offset : offset + _ROWS_PER_PRODUCT]
        # The extra row of ones yields the total count.
        binned = np.ones((len(columns) + 1, len(chunk)), np.uint8)
        for column, out in zip(columns.tolist(), binned):
            bins[column].take(chunk, None, out, "wrap")
        bin_matrix = binned.astype(np.float32)
        chunk_counts = np.zeros_like(counts)
        for hist, weights in zip(chunk_counts, copies_by_class):
            weights = weights.take(chunk)
            sums = bin_matrix @ weights
            hist[upper_bins] = sums[:-1][is_binary]
            hist[starts] = sums[-1] - sums[:-1]
            for i in multi_bin_indices:
                hist[starts[i] : starts[i] + sizes[i]] = np.bincount(
                    binned[i], weights, sizes[i]
                )
        counts += chunk_counts
    return counts.T
