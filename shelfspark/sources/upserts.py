"""Upsert support for plain Parquet directories."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import storage
from shelfspark.errors import InputError
from shelfspark.operators.dedup import deduplicate_by_key
from shelfspark.sources.writers import write_table


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated in numbered batches.

    Each batch is written to its own ``batch=N`` partition, so upsert cost scales with batch size
    rather than table size. Reads deduplicate by key, keeping the row with the highest
    ``precedence`` and breaking ties by latest batch. Columns in ``summed`` are summed per key.

    Tiered compaction runs on write. With ``compact_every=16``, every 16th batch compacts the
    previous 15, every 256th the previous 255, and so on. Each row is therefore rewritten a
    logarithmic number of times, and batch 0 (the initial load) is never rewritten. Readers ignore
    superseded partitions, so a retention policy can safely expire them.

    Only committed partitions are read and a committed batch is never overwritten, so a writer can
    be interrupted at any point and safely replay its last batch.
    """

    spark: SparkSession
    location: str
    keys: Sequence[str]
    precedence: Sequence[Column | str] = ()
    summed: Sequence[str] = ()
    compact_every: int = 16

    def __post_init__(self):
        if self.compact_every < 2:
            raise ValueError("compact_every must be at least 2")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Its keys must be unique unless ``precedence`` or ``summed`` is set."""
        if storage.is_complete(self.spark, self._folder(batch_id)):
            # A stateful stream only advances its state if the replayed batch is evaluated.
            df.write.format("noop").mode("append").save()
            return
        updates_df = self._reduce(df) if self.precedence or self.summed else df
        if ids_to_compact := [
            i for i in self._live_batches() if i > self._last_before(batch_id)
        ]:
            existing_df = self._merged(ids_to_compact).selectExpr(
                "*", "false AS is_change"
            )
            combined_df = existing_df.unionByName(
                updates_df.selectExpr("*", "true AS is_change")
            )
            updates_df = self._reduce(combined_df, "is_change").drop("is_change")
        write_table(updates_df, self._folder(batch_id))

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later upserts."""
        if not (batch_ids := self._live_batches()):
            raise InputError(f"nothing has been written to {self.location}")
        return self._merged(batch_ids)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return max(self._live_batches(), default=-1) + 1

    def _merged(self, batch_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.location)
        df = reader.parquet(*map(self._folder, batch_ids))
        return (self._reduce(df, "batch") if len(batch_ids) > 1 else df).drop("batch")

    def _live_batches(self) -> list[int]:
        """Return the IDs of committed batches not superseded by compaction, newest first."""
        names = storage.children(self.spark, self.location)
        all_ids = [
            int(match[1])
            for name in names
            if (match := re.fullmatch(r"batch=(\d+)", name))
        ]
        active_ids = []
        for batch_id in sorted(all_ids, reverse=True):
            is_active = not active_ids or batch_id <= self._last_before(active_ids[-1])
            if is_active and storage.is_complete(self.spark, self._folder(batch_id)):
                active_ids.append(batch_id)
        return active_ids

    def _last_before(self, batch_id: int) -> int:
        """Return the last batch ID before this batch's compaction range."""
        span = 1
        while span <= batch_id and batch_id % (span * self.compact_every) == 0:
            span *= self.compact_every
        return batch_id - span

    def _reduce(self, df: DataFrame, *recency_cols: str) -> DataFrame:
        sums = {column: F.sum(column) for column in self.summed}
        return deduplicate_by_key(
            df, self.keys, [*self.precedence, *recency_cols], **sums
        )

    def _folder(self, batch_id: int) -> str:
        return join(self.location, f"batch={batch_id}")
