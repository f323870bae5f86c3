"""Pack training rows into blocks of binned features, bundling several features into each byte."""

import gc
import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from shelfspark.session import ship_package
from shelfspark.storage import checkpoint_rows

# Distinct values of a byte, which limits both the bins per feature and the codes per bundle.
NUM_CODES = 256

# Rows are binned in chunks of at most this size, which are then split into blocks.
MOST_BLOCK_ROWS = 1 << 17
_MAX_UNPACKED_BYTES = 1 << 25

# Blocks of this size fit in the CPU cache and can be distributed evenly across tasks.
_ROWS_PER_BLOCK = 1 << 15


@dataclass(frozen=True)
class Binning:
    """Split ``thresholds`` per *column*, where a column is a splittable feature in ``inputs``.

    A final placeholder column with no thresholds represents all other features.
    """

    inputs: np.ndarray
    thresholds: list[np.ndarray]
    input_count: int
    tried_per_node: int
    rows: int

    @classmethod
    def of(cls, estimator: JavaEstimator, rows: DataFrame) -> Self:
        """Compute the estimator's candidate splits in the JVM, as PySpark does not expose them."""
        jvm = rows.sparkSession._jvm
        package = jvm.org.apache.spark

        def get_scala_object(parent, name: str):
            return getattr(getattr(parent, f"{name}$"), "MODULE$")

        estimator._transfer_params_to_java()
        instances = get_scala_object(package.ml.util, "DatasetUtils").extractInstances(
            estimator._java_obj, rows._jdf, jvm.scala.Option.apply(2)
        )
        strategy = package.mllib.tree.configuration.Strategy.defaultStrategy(
            "Regression"
        )
        strategy.setMaxBins(estimator.getMaxBins())
        metadata = package.ml.tree.impl.DecisionTreeMetadata.buildMetadata(
            instances, strategy, 1, estimator.getFeatureSubsetStrategy().lower()
        )
        splits = get_scala_object(package.ml.tree.impl, "RandomForest").findSplits(
            instances, metadata, estimator.getSeed()
        )
        all_thresholds = [
            np.array([split.threshold() for split in candidates])
            for candidates in splits
        ]
        inputs = np.flatnonzero([len(edges) for edges in all_thresholds])
        thresholds = [*(all_thresholds[i] for i in inputs), np.empty(0)]
        return cls(
            inputs,
            thresholds,
            metadata.numFeatures(),
            metadata.numFeaturesPerNode(),
            metadata.numExamples(),
        )

    def widths(self) -> np.ndarray:
        """Return the number of bins in each column."""
        return np.array([len(edges) + 1 for edges in self.thresholds])

    def draw_columns(self, num_nodes: int, rng: np.random.Generator) -> np.ndarray:
        """Sample the candidate split columns for each node, in ascending order."""
        sort_keys = rng.random((num_nodes, self.input_count))
        sampled = sort_keys.argpartition(self.tried_per_node - 1)[
            :, : self.tried_per_node
        ]
        return np.minimum(np.sort(sampled), len(self.inputs))

    def bins(self, vectors: pa.Table) -> np.ndarray:
        """Bin sparse vectors into a matrix indexed by column and row.

        A value's bin is the number of thresholds below it.
        """
        indices, values = (
            vectors[name].combine_chunks() for name in ("indices", "values")
        )
        feature_ids = indices.flatten().to_numpy()
        values = values.flatten().to_numpy()
        row_ids = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
        # Downcast because NumPy sorts integers of up to 16 bits in linear time.
        downcast_ids = feature_ids.astype(np.min_scalar_type(self.input_count))
        order = np.argsort(downcast_ids, kind="stable")
        bounds = np.searchsorted(downcast_ids[order], [self.inputs, self.inputs + 1])
        bins = np.zeros((len(self.thresholds), len(vectors)), np.uint8)
        for column, thresholds, start, end in zip(bins, self.thresholds, *bounds):
            entries = order[start:end]
            column[:] = np.searchsorted(thresholds, 0.0)
            column[row_ids[entries]] = np.searchsorted(thresholds, values[entries])
        return bins


class UpperBinCodes(NamedTuple):
    """Maps each nonzero bin to its codes, which are numbered globally across bundles.

    The codes for bin ``bins[i]`` of ``columns[i]`` start at offset ``firsts[i]`` in ``codes``.
    """

    columns: np.ndarray
    bins: np.ndarray
    firsts: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, bundle_ids: np.ndarray, bin_by_code: np.ndarray) -> Self:
        """Build the mapping from each column's bundle ID and code-to-bin lookup table."""
        columns, codes = bin_by_code.nonzero()
        global_bins = columns * NUM_CODES + bin_by_code[columns, codes]
        order = np.argsort(global_bins)
        unique_bins, offsets = np.unique(global_bins[order], return_index=True)
        global_codes = (bundle_ids[columns] * NUM_CODES + codes)[order]
        dtype = np.min_scalar_type(global_codes.max(initial=0))
        return cls(
            *np.divmod(unique_bins, NUM_CODES), offsets, global_codes.astype(dtype)
        )


@dataclass(frozen=True)
class Block:
    """A block of binned training rows.

    A row's bin in a column is ``bins[column, codes[bundles[column], row]]``. The block starts at
    offset ``first_row`` in the chunk identified by ``key``; together they seed its sampling.
    """

    key: tuple[int, int]
    first_row: int
    labels: np.ndarray
    codes: np.ndarray
    bundles: np.ndarray
    bins: np.ndarray
    raised: UpperBinCodes

    @classmethod
    def of(
        cls,
        key: tuple[int, int],
        first_row: int,
        labels: np.ndarray,
        binned_columns: np.ndarray,
    ) -> Self:
        """Build a block, bundling columns first-fit while their bin combinations fit in a byte."""
        bundles, bundle_ids = [], []
        for column in binned_columns:
            rows = np.flatnonzero(column > 0)
            matching_ids = (
                i for i, bundle in enumerate(bundles) if bundle.takes(column, rows)
            )
            bundle_ids.append(next(matching_ids, len(bundles)))
            if bundle_ids[-1] == len(bundles):
                bundles.append(_Bundle(column, np.bincount(column)))
        codes = np.array([bundle.codes for bundle in bundles])
        bundle_ids = np.array(bundle_ids)
        bins = np.zeros((len(binned_columns), NUM_CODES), np.uint8)
        # Rows with the same code have the same bins, so one row per code fills the lookup table.
        first_occurrences = [
            np.unique(bundle_codes, return_index=True) for bundle_codes in codes
        ]
        for bin_by_code, bundle_id, column in zip(bins, bundle_ids, binned_columns):
            used_codes, rows = first_occurrences[bundle_id]
            bin_by_code[used_codes] = column[rows]
        upper_codes = UpperBinCodes.of(bundle_ids, bins)
        return cls(
            key,
            first_row,
            labels.astype(np.uint8),
            codes,
            bundle_ids,
            bins,
            upper_codes,
        )

    def column(self, number: int) -> np.ndarray:
        """Return each row's bin in the given column."""
        codes = bytearray(self.codes[self.bundles[number]])
        return np.frombuffer(codes.translate(self.bins[number]), np.uint8)


@dataclass
class _Bundle:
    """A feature bundle, holding each row's code and the row count per code."""

    codes: np.ndarray
    sizes: np.ndarray

    def takes(self, column: np.ndarray, rows: np.ndarray) -> bool:
        """Try to add a column that is 0 outside ``rows``. Return False if codes would overflow."""
        num_bins = int(column.max()) + 1
        pairs = self.codes.take(rows).astype(np.intp) * num_bins + column.take(rows)
        counts = np.bincount(pairs, None, len(self.sizes) * num_bins)
        counts[::num_bins] = self.sizes - counts.reshape(-1, num_bins).sum(axis=1)
        if np.count_nonzero(counts) > NUM_CODES:
            return False
        code_by_pair = ((counts > 0).cumsum() - 1).astype(np.uint8)
        zero_bin_codes = code_by_pair[::num_bins].tobytes().ljust(NUM_CODES, b"\0")
        self.codes = np.frombuffer(
            bytearray(self.codes).translate(zero_bin_codes), np.uint8
        )
        self.codes[rows] = code_by_pair.take(pairs)
        self.sizes = counts[counts > 0]
        return True


def choose_task_count(rows: int, cores: int, min_rows: int, max_rows: int) -> int:
    """Choose a task count from the per-task row limits: up to one per core, or full waves.

    A partial last wave takes as long as a full one, so counts above ``cores`` are rounded up.
    """
    num_tasks = max(min(math.ceil(rows / min_rows), cores), math.ceil(rows / max_rows))
    return num_tasks if num_tasks <= cores else cores * math.ceil(num_tasks / cores)


def pack_into_blocks(
    estimator: JavaEstimator, rows: DataFrame, binning: Binning, num_tasks: int
) -> RDD:
    """Pack rows of sparse features into blocks, spread evenly over up to ``num_tasks`` partitions.

    Block membership depends only on the input's partitioning and row order.
    """
    ship_package(rows.sparkSession)
    chunk_size = min(
        max(_MAX_UNPACKED_BYTES // len(binning.thresholds), 1), MOST_BLOCK_ROWS
    )
    rows_per_block = _ROWS_PER_BLOCK

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_index, chunk in enumerate(_rebatch(chunk_size, batches)):
            key = TaskContext.get().partitionId(), chunk_index
            block_size = math.ceil(len(chunk) / math.ceil(len(chunk) / rows_per_block))
            for offset in range(0, len(chunk), block_size):
                table = chunk.slice(offset, block_size)
                block = Block.of(
                    key, offset, table["label"].to_numpy(), binning.bins(table)
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    vector = unwrap_udt(estimator.getFeaturesCol())
    flat_df = rows.select(estimator.getLabelCol(), vector["indices"], vector["values"])
    packed_df = checkpoint_rows(
        flat_df.toDF("label", "indices", "values").mapInArrow(pack, "block binary")
    )
    indexed_rdd = packed_df.rdd.zipWithIndex().map(
        lambda pair: (pair[1], pair[0].block)
    )
    return (
        indexed_rdd.partitionBy(min(num_tasks, packed_df.count()))
        .values()
        .map(pickle.loads)
    )


def sample_block(blocks: RDD, binning: Binning, size: int) -> Block:
    """Sample about ``size`` rows from all blocks into one, or fewer if the data is very wide."""
    fraction = min(size, _MAX_UNPACKED_BYTES / len(binning.thresholds)) / binning.rows

    def sample_rows(block: Block) -> tuple[np.ndarray, np.ndarray]:
        mask = (
            make_rng(*block.key, block.first_row).random(len(block.labels)) < fraction
        )
        codes = block.codes[:, mask][block.bundles]
        return block.labels[mask], np.take_along_axis(block.bins, codes, axis=1)

    # A row of zeros keeps the sample from being empty.
    zero_row = np.zeros(1, np.uint8), np.zeros((len(binning.thresholds), 1), np.uint8)
    return Block.of(
        (0, 0), 0, *map(np.hstack, zip(zero_row, *blocks.map(sample_rows).collect()))
    )


@cache
def settle_worker() -> None:
    """Freeze existing objects, once per Python worker, so that garbage collection skips them.

    A reused worker runs garbage collection after every task, and scanning all objects of its
    imported libraries takes longer than a pass over its blocks.
    """
    gc.collect()
    gc.freeze()


def make_rng(*key: int) -> np.random.Generator:
    """Create a random number generator seeded deterministically from ``key``."""
    return np.random.default_rng([len(key), *(part % 2**64 for part in key)])


def _rebatch(size: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, size)
            buffer = table.slice(size).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
