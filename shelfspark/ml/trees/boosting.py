"""Gradient-boosted trees with log loss, using at most one pass over the blocks per tree level.

Each pass also speculatively computes histograms for the nodes predicted on the next levels, so a
level whose histograms are all cached needs no pass. Splits always use exact sums over all rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame

from shelfspark.ml.trees.blocks import (
    NUM_CODES,
    MOST_BLOCK_ROWS,
    Binning,
    Block,
    pack_into_blocks,
    sample_block,
    make_rng,
    settle_worker,
    choose_task_count,
)
from shelfspark.ml.trees.export import to_mllib_model, build_node_table
from shelfspark.ml.trees.growth import Path, SplitCriteria, Tree

# Below this many rows, task startup overhead exceeds the compute time.
_FEWEST_ROWS_PER_TASK = 100_000
_MOST_ROWS_PER_TASK = 2_000_000

# Each pass reapplies the trees added since the margins were cached, so re-cache them periodically.
_CACHE_INTERVAL = 5
_CHECKPOINT_INTERVAL = 50

# Above this many partitions, partial sums are combined on the executors first.
_MAX_COLLECTED_SUMS = 64

# Split speculation: lookahead depth, base sample size, and error cache capacity in bins.
_LEVELS_GUESSED = 2
_FORECAST_ROWS = 4_096
_MAX_CACHED_BINS = 1 << 19

# A misprediction costs a full pass, so the sample grows with the dataset, up to this factor.
_MAX_FORECAST_GROWTH = 8

_MAX_RESIDUAL = 4

# This exceeds the row count of any block, so both class counts can be packed into one sum.
_POSITIVE_COUNT_UNIT = 2 * MOST_BLOCK_ROWS

type Scored = tuple[Block, np.ndarray]


@dataclass(frozen=True)
class _BoostingTrainer:
    """Training parameters and per-task operations on blocks and their row margins."""

    rules: SplitCriteria
    widths: np.ndarray
    step: float
    sampled_share: float
    seed: int
    unit: float

    def tree_weight(self, number: int) -> float:
        return self.step if number else 1.0

    def means(self, tree: Tree) -> np.ndarray:
        weights = self.rules.weight(tree.tallies)
        return tree.tallies[:, 2] / np.where(weights > 0, weights, 1)

    def advanced(self, trees: Sequence[tuple[int, Tree]], scored: Scored) -> Scored:
        """Return the block and its margins after applying the given ``(index, tree)`` pairs."""
        block, margins = scored
        find_leaves = _make_leaf_finder(block)
        for number, tree in trees:
            updates = self.means(tree) * self.tree_weight(number)
            margins = margins + updates.take(find_leaves(tree))
        return block, margins

    def sampled(self, number: int, block: Block) -> np.ndarray:
        """Return a boolean mask of the rows in a tree's training subsample."""
        if self.sampled_share == 1:
            return np.ones(len(block.labels), bool)
        rng = make_rng(self.seed, number, *block.key)
        rng.bit_generator.advance(block.first_row)
        return rng.random(len(block.labels)) < self.sampled_share

    def histograms(
        self, number: int, tree: Tree, nodes: list[int], scored: Scored
    ) -> np.ndarray:
        """Compute histograms over all columns for the given leaf nodes."""
        block, margins = scored
        slots = np.full(len(tree), len(nodes))
        slots[nodes] = range(len(nodes))
        slots = slots.take(_make_leaf_finder(block)(tree))
        is_included = (slots < len(nodes)) & self.sampled(number, block)
        rows = _select_rows_to_scan(is_included)
        labels = block.labels[rows]
        is_included = is_included[rows]
        # Rows that are scanned but excluded go into a dummy class with zero weight.
        classes = ((labels + 1) * is_included).astype(np.intp)
        scaled_weights = (np.array([0, *self.rules.class_weights]) / self.unit).take(
            classes
        )
        # Pack the target and count into a complex number to accumulate both in one operation.
        terms = np.empty(len(labels), complex)
        terms.real = np.rint(
            _compute_residuals(number, labels, margins[rows]) * scaled_weights
        )
        terms.imag = np.array([0, 1.0, _POSITIVE_COUNT_UNIT]).take(classes)

        # Each key packs a node slot and a code, so only its low byte changes between bundles.
        keys = (slots[rows] * is_included * NUM_CODES).astype("<i8", copy=False)
        low_bytes = keys.view(np.uint8)[:: keys.itemsize]
        sums = np.zeros((len(block.codes), len(nodes) * NUM_CODES), complex)
        for bundle_sums, codes in zip(sums, block.codes):
            low_bytes[:] = codes[rows]
            np.add.at(bundle_sums, keys, terms)
        by_code = (
            sums.reshape(-1, len(nodes), NUM_CODES)
            .swapaxes(0, 1)
            .reshape(len(nodes), -1)
        )
        by_bin = _code_sums_to_bin_sums(by_code, block, self.widths)
        positives, negatives = np.divmod(
            by_bin.imag.astype(np.int64), _POSITIVE_COUNT_UNIT
        )
        return np.stack([negatives, positives, by_bin.real.astype(np.int64)], axis=-1)

    def squares(self, trees: Sequence[Tree], block: Block) -> np.ndarray:
        """Compute the weighted sum of squared residuals for each node of each tree."""
        margins, sums = np.zeros(len(block.labels)), []
        weights = np.take(self.rules.class_weights, block.labels)
        find_leaves = _make_leaf_finder(block)
        for number, tree in enumerate(trees):
            weighted_squares = (
                weights * _compute_residuals(number, block.labels, margins) ** 2
            )
            leaves = find_leaves(tree)
            node_sums = np.bincount(
                leaves, weighted_squares * self.sampled(number, block), len(tree)
            )
            for node in reversed(tree.inner_nodes()):
                node_sums[node] = (
                    node_sums[tree.left[node]] + node_sums[tree.left[node] + 1]
                )
            sums.append(node_sums)
            margins += (self.means(tree) * self.tree_weight(number)).take(leaves)
        return np.concatenate(sums)


@dataclass
class _HistogramForecaster:
    """Estimates histograms from a small sample in which each row represents ``scale`` rows.

    Residuals change slowly, so a node's sampling error in an earlier tree serves as a correction.
    """

    fit: _BoostingTrainer
    sample: Scored
    scale: int
    number: int = 0
    seen: dict[Path, np.ndarray] = field(default_factory=dict)
    errors: dict[Path, np.ndarray] = field(default_factory=dict)

    def estimates(self, tree: Tree) -> dict[Path, np.ndarray]:
        """Return error-corrected histogram estimates for the open nodes."""
        return {
            path: hist + self.errors.get(path, 0)
            for path, hist in self._scaled(tree).items()
        }

    def correct(self, tree: Tree, exact_hists: dict[Path, np.ndarray]) -> None:
        """Cache each open node's sampling error, evicting the oldest entries when full."""
        for path, hist in self._scaled(tree).items():
            self.errors.pop(path, None)
            self.errors[path] = exact_hists[path] - hist
            if len(self.errors) * len(hist) > _MAX_CACHED_BINS:
                del self.errors[next(iter(self.errors))]

    def advance(self, tree: Tree) -> None:
        """Apply a finished tree to the sample margins and start the next boosting iteration."""
        self.sample = self.fit.advanced([(self.number, tree)], self.sample)
        self.number, self.seen = self.number + 1, {}

    def _scaled(self, tree: Tree) -> dict[Path, np.ndarray]:
        paths = tree.open_paths()
        nodes = list(range(tree.first_open, len(tree)))
        if not self.seen.keys() >= set(paths):
            sample_hists = self.fit.histograms(self.number, tree, nodes, self.sample)
            self.seen.update(zip(paths, sample_hists * self.scale))
        return {path: self.seen[path] for path in paths}


def fit_boosting(
    estimator: GBTClassifier, rows: DataFrame, class_weights: tuple[float, float]
) -> GBTClassificationModel:
    """Fit a class-weighted GBT model, equivalent to MLlib's apart from random sampling."""
    binning = Binning.of(estimator, rows)
    # Per-block sums must be exact as doubles, and global sums must fit in longs.
    max_sum = (
        _MAX_RESIDUAL * max(class_weights) * max(MOST_BLOCK_ROWS, binning.rows >> 9)
    )
    trainer = _BoostingTrainer(
        SplitCriteria(
            class_weights,
            estimator.getMinInstancesPerNode(),
            estimator.getMinInfoGain(),
        ),
        binning.widths(),
        estimator.getStepSize(),
        estimator.getSubsamplingRate(),
        estimator.getSeed(),
        unit=2.0 ** (math.ceil(math.log2(max_sum)) - 53),
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = choose_task_count(
        binning.rows, cores, _FEWEST_ROWS_PER_TASK, _MOST_ROWS_PER_TASK
    )
    blocks = pack_into_blocks(estimator, rows, binning, num_tasks)
    trees = _grow_trees(
        trainer, blocks, binning, estimator.getMaxIter(), estimator.getMaxDepth()
    )

    def to_node_table(tree: Tree, sum_squares: np.ndarray) -> pa.Table:
        weights = trainer.rules.weight(tree.tallies)
        means = trainer.means(tree)
        variances = sum_squares / np.where(weights > 0, weights, 1) - means**2
        impurity_stats = np.column_stack([weights, tree.tallies[:, 2], sum_squares])
        return build_node_table(tree, binning, means, variances, impurity_stats)

    ends = np.cumsum([len(tree) for tree in trees])
    sum_squares = np.split(
        _total(blocks.map(partial(trainer.squares, trees))), ends[:-1]
    )
    tables = list(map(to_node_table, trees, sum_squares))
    weights = list(map(trainer.tree_weight, range(len(trees))))
    return to_mllib_model(
        rows.sparkSession, estimator, tables, weights, binning.input_count
    )


def _grow_trees(
    trainer: _BoostingTrainer, blocks: RDD, binning: Binning, num_trees: int, depth: int
) -> list[Tree]:
    def init_margins(block: Block) -> Scored:
        return block, np.zeros(len(block.labels))

    growth_factor = min(
        math.ceil(binning.rows / _FEWEST_ROWS_PER_TASK), _MAX_FORECAST_GROWTH
    )
    sample = sample_block(blocks, binning, growth_factor * _FORECAST_ROWS)
    scale = math.ceil(binning.rows * trainer.sampled_share / len(sample.labels))
    forecaster = _HistogramForecaster(
        replace(trainer, sampled_share=1), init_margins(sample), scale
    )
    scored = blocks.map(init_margins)
    trees = []
    pending = []
    cached_rdds = []
    try:
        for number in range(num_trees):
            if number % _CACHE_INTERVAL == 0:
                scored, pending = (
                    scored.map(partial(trainer.advanced, tuple(pending))),
                    [],
                )
                cached_rdds.append(scored.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if number % _CHECKPOINT_INTERVAL == 0:
                    scored.checkpoint()
            current = scored.map(partial(trainer.advanced, tuple(pending)))
            trees.append(_grow_tree(trainer, current, binning, forecaster, depth))
            forecaster.advance(trees[-1])
            pending.append((number, trees[-1]))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _grow_tree(
    trainer: _BoostingTrainer,
    scored: RDD,
    binning: Binning,
    forecaster: _HistogramForecaster,
    depth: int,
) -> Tree:
    """Grow the next tree. The forecaster only determines which histograms are precomputed."""
    number = forecaster.number
    starts = trainer.widths.cumsum() - trainer.widths

    def grow_level(tree: Tree, level: int, histograms: dict[Path, np.ndarray]) -> Tree:
        columns = binning.draw_columns(
            tree.open_count, make_rng(trainer.seed, number, level)
        )
        candidates = []
        for path, node_columns in zip(tree.open_paths(), columns):
            sizes = trainer.widths[node_columns]
            offsets = np.repeat(starts[node_columns] - (sizes.cumsum() - sizes), sizes)
            candidates.append(histograms[path][np.arange(len(offsets)) + offsets])
        return tree.grown(
            np.vstack(candidates), columns, trainer.widths, trainer.rules, trainer.unit
        )

    tree, exact_hists = Tree.of_leaves(), {}
    for level in range(depth):
        if not exact_hists.keys() >= set(tree.open_paths()):
            lookahead = tree
            for next_level in range(level, min(level + _LEVELS_GUESSED, depth - 1)):
                if lookahead.open_count:
                    lookahead = grow_level(
                        lookahead,
                        next_level,
                        forecaster.estimates(lookahead) | exact_hists,
                    )
            _count(trainer, scored, number, lookahead, exact_hists)
        if level < depth - 1:
            forecaster.correct(tree, exact_hists)
        tree = grow_level(tree, level, exact_hists)
        if not tree.open_count:
            break
    return tree


def _count(
    trainer: _BoostingTrainer,
    scored: RDD,
    number: int,
    tree: Tree,
    exact_hists: dict[Path, np.ndarray],
) -> None:
    """Populate ``exact_hists`` for every node, aggregating a subset of the leaves in one pass.

    A parent's histogram is the sum of its children's, so when it is available the larger child's
    is derived by subtraction.
    """
    paths = tree.paths()
    row_counts = tree.tallies[:, :2].sum(axis=1)
    split_paths = []
    derivable = {path for path in paths if path in exact_hists}
    for node in tree.inner_nodes():
        children = sorted(
            (tree.left[node], tree.left[node] + 1), key=row_counts.__getitem__
        )
        split_paths.append([paths[node_id] for node_id in (node, *children)])
        if paths[node] in derivable:
            derivable.add(paths[children[1]])
    leaves = np.flatnonzero(tree.gain == 0).tolist()
    if missing_leaves := [node for node in leaves if paths[node] not in derivable]:
        leaf_hists = _total(
            scored.map(partial(trainer.histograms, number, tree, missing_leaves))
        )
        exact_hists.update(zip((paths[node] for node in missing_leaves), leaf_hists))
    for parent, smaller, larger in reversed(split_paths):
        if parent not in derivable:
            exact_hists[parent] = exact_hists[smaller] + exact_hists[larger]
    for parent, smaller, larger in split_paths:
        exact_hists[larger] = exact_hists[parent] - exact_hists[smaller]


def _total(arrays: RDD) -> np.ndarray:
    def init_worker(partition: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        settle_worker()
        return partition

    arrays = arrays.mapPartitions(init_worker)
    reduce_on_driver = arrays.getNumPartitions() <= _MAX_COLLECTED_SUMS
    return arrays.reduce(add) if reduce_on_driver else arrays.treeReduce(add)


def _select_rows_to_scan(mask: np.ndarray) -> np.ndarray | slice:
    """Select the matching rows, or all rows if the mask is dense and a full scan is cheaper."""
    is_dense = 3 * np.count_nonzero(mask) > 2 * len(mask)
    return slice(None) if is_dense else np.flatnonzero(mask)


def _compute_residuals(
    number: int, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return -1/+1 labels for the first tree and pseudo-residuals for later trees, as in MLlib."""
    signs = 2.0 * labels - 1
    with np.errstate(over="ignore"):
        return (
            _MAX_RESIDUAL * signs / (1 + np.exp(2 * signs * margins))
            if number
            else signs
        )


def _make_leaf_finder(block: Block) -> Callable[[Tree], np.ndarray]:
    """Return a function that finds each row's leaf, caching unpacked columns across trees."""
    get_column = cache(block.column)

    def find_leaves(tree: Tree) -> np.ndarray:
        dtype = np.min_scalar_type(len(tree)).type
        nodes = np.zeros(len(block.labels), dtype)
        for node in tree.inner_nodes():
            goes_right = (get_column(tree.column[node]) > tree.cut[node]).view(np.uint8)
            nodes += (nodes == node).view(np.uint8) * (
                dtype(tree.left[node] - node) + goes_right
            )
        return nodes

    return find_leaves


def _code_sums_to_bin_sums(
    by_code: np.ndarray, block: Block, widths: np.ndarray
) -> np.ndarray:
    """Convert each node's sums by bundle and code into sums by column and bin.

    Most codes map to a column's lowest bin, so it is computed as the total minus the other bins.
    """
    starts, (columns, bins, offsets, codes) = widths.cumsum() - widths, block.raised
    by_bin = np.zeros((len(by_code), widths.sum()), by_code.dtype)
    by_bin[:, starts[columns] + bins] = np.add.reduceat(
        by_code.take(codes, axis=1), offsets, axis=1
    )
    totals = by_code[:, :NUM_CODES].sum(axis=1, keepdims=True)
    by_bin[:, starts] = totals - np.add.reduceat(by_bin, starts, axis=1)
    return by_bin
