"""Streaming deduplication using Spark's state store or a persistent ledger table."""

from dataclasses import dataclass
from posixpath import join

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    unix_micros,
    window,
)

from shelfspark.sources.upserts import UpsertTable
from shelfspark.storage import Scratch, children


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add ``batch_time``, which is constant within a micro-batch and stable across replays."""
    return df.withColumn("batch_time", current_timestamp())


def is_new() -> Column:
    """Return an aggregate flagging groups seen in one batch only. Needs :func:`with_batch_time`."""
    return F.min("batch_time") == F.max("batch_time")


def first_arrivals(
    keys_df: DataFrame, batch_id: int, ledger_path: str, scratch: Scratch
) -> DataFrame:
    """Return the distinct non-null keys not seen in earlier batches, without using the state store.

    New keys are recorded with their batch ID in the table at ``ledger_path``, so a replayed batch
    returns the same result. Every batch scans the ledger, which is compacted as it grows.
    """
    ledger = UpsertTable(keys_df.sparkSession, ledger_path, keys_df.columns)
    # Materialize the batch so Spark knows its size and can broadcast it in joins if it is small.
    new_df = scratch.keep(keys_df.dropna().distinct(), "arrived")
    if ledger.next_batch():
        matched_df = ledger.read().join(new_df, keys_df.columns, "left_semi")
        seen_df = matched_df.filter(col("first_batch") < batch_id)
        new_df = scratch.keep(
            new_df.join(seen_df, keys_df.columns, "left_anti"), "first"
        )
    ledger.upsert(
        new_df.withColumn("first_batch", lit(batch_id).cast("bigint")), batch_id
    )
    return new_df


@dataclass(frozen=True)
class StreamDeduplicator:
    """Deduplicates a stream with bounded state, regardless of how late duplicates arrive.

    The state store tracks rows in the current processing-time window of length ``period``, such as
    ``"1 hour"``, and evicts them one window later. Earlier windows are checked against the
    ``ledger`` table, which is partitioned by the ``day`` column so each batch reads only the
    partitions it needs. The watermark uses processing time, so late rows are never dropped.
    """

    ledger: str
    key: str
    day: str
    period: str

    def new_in_period(self, stream_df: DataFrame) -> DataFrame:
        """Emit each distinct row once per window, in the first micro-batch that contains it."""
        watermarked_df = with_batch_time(stream_df).withWatermark(
            "batch_time", self.period
        )
        grouped = watermarked_df.groupBy(
            window("batch_time", self.period), *stream_df.columns
        )
        flagged_df = grouped.agg(is_new().alias("is_new"))
        window_start = unix_micros("window.start").alias("period")
        return flagged_df.filter("is_new").select(*stream_df.columns, window_start)

    def first_arrivals(self, batch_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Filter a micro-batch from :meth:`new_in_period` to rows not seen in earlier windows.

        Their keys are recorded in the ledger. A replayed batch falls in the same window, so it
        returns the same result.
        """
        spark = batch_df.sparkSession
        df = scratch.keep(batch_df, "arrived")
        days, window_start = df.agg(collect_set(self.day), F.min("period")).first()
        partitions = {f"{self.day}={day}" for day in days}.intersection(
            children(spark, self.ledger)
        )
        if partitions:
            reader = spark.read.schema(df.select(self.key, "period").schema)
            ledger_df = reader.parquet(
                *(join(self.ledger, name) for name in sorted(partitions))
            )
            seen_df = ledger_df.filter(col("period") < window_start)
            df = scratch.keep(df.join(seen_df, self.key, "left_anti"), "first")
        if days:
            new_keys_df = df.select(self.key, "period", self.day).hint(
                "rebalance", self.day
            )
            new_keys_df.write.partitionBy(self.day).mode("append").parquet(self.ledger)
        return df.drop("period")
