"""Deterministically shuffle a corpus into shards using a Feistel permutation of its row numbers.

Based on Black and Rogaway, "Ciphers with arbitrary finite domains" (CT-RSA 2002). The permutation
is computed arithmetically, so a loader can map rows to slots and back without a lookup table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, call_function, lit

from shelfspark.llm.corpus import document_key, tiebreaker_key
from shelfspark.llm.numbering import add_row_numbers
from shelfspark.llm.workers import prepare_workers

SEED = 42

_MIXING_STEPS = 8


@dataclass(frozen=True)
class ShardLayout:
    """Maps ``size`` row numbers to slots across ``shards`` shards for a given ``seed``."""

    size: int
    shards: int
    seed: int = SEED

    def positions(self, row_numbers: ArrayLike) -> np.ndarray:
        """Return each row's shuffled position. Positions are assigned to shards round-robin."""
        return self._walk(row_numbers, self._encipher)

    def locate(self, row_numbers: ArrayLike) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's shard and its slot within that shard."""
        slots, shard_ids = np.divmod(self.positions(row_numbers), self.shards)
        return shard_ids, slots

    def rows_at(self, shard_ids: ArrayLike, slots: ArrayLike) -> np.ndarray:
        """Return the row numbers at the given shards and slots. Inverse of :meth:`locate`."""
        return self._walk(
            np.asarray(slots, np.int64) * self.shards + shard_ids, self._decipher
        )

    def _walk(
        self, values: ArrayLike, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk until all values are in range, as the cipher's domain is up to ``4 * size``."""
        values = np.atleast_1d(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"the layout has only {self.size} rows")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys:
            left, right = right, left ^ (_splitmix64(right ^ key) % self._half)
        return left * self._half + right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys[::-1]:
            left, right = right ^ (_splitmix64(left ^ key) % self._half), left
        return left * self._half + right

    @property
    def _half(self) -> int:
        return 1 << ((self.size - 1).bit_length() + 1) // 2

    @property
    def _keys(self) -> np.ndarray:
        seed = np.array([self.seed % 2**64], np.uint64)
        return _splitmix64(
            _splitmix64(seed) + np.arange(1, _MIXING_STEPS + 1, dtype=np.uint64)
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[Column | str], seed: int = SEED
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, replacing any existing columns with those names.

    Rows are numbered by ``order_by``, nulls first. Shard sizes differ by at most one row, and slots
    are contiguous. Each row gets its own slot, so duplicates are distributed like any other rows.
    The result depends only on the rows and the seed, except that ties in ``order_by`` may swap
    positions. Text length is ignored, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    prepare_workers(df.sparkSession)
    numbered = add_row_numbers(df, "row_number", order_by)
    layout = ShardLayout(numbered.section_sizes.total(), num_shards, seed)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(layout.positions(row_numbers.to_numpy()))

    position = permute("row_number")
    slot = call_function("div", position, lit(num_shards))
    return numbered.rows.withColumns(
        {"shard": (position % num_shards).cast("int"), "slot": slot}
    )


def write_shards(
    docs: DataFrame, output_path: str, num_shards: int, seed: int = SEED
) -> None:
    """Write the shuffled documents to a new path as Parquet, partitioned by shard.

    Multiple tasks write a large shard. Reading its files in name order yields rows in slot order.
    """
    (
        assign_shards(docs, num_shards, [document_key(), tiebreaker_key(docs)], seed)
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_path)
    )
