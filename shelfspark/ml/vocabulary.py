"""Index categorical values in a distributed lookup table that scales to any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, posexplode

from shelfspark.operators.numbering import with_positions
from shelfspark.storage import stored

_ENTRIES_SCHEMA = "field int, value string, position int"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from categorical values to indices.

    ``entries`` assigns each ``(field, value)`` pair a zero-based ``position`` in sort order.
    ``sizes`` holds the cardinality of each field.
    """

    entries: DataFrame
    sizes: list[int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[Column | str]) -> Self:
        """Build the vocabulary for all columns in one pass. Values must not be null."""
        distinct_df = df.select(
            posexplode(array(*columns)).alias("field", "value")
        ).distinct()
        indexed_df = with_positions(distinct_df, ["field", "value"], "position")
        entries = stored(
            indexed_df.withColumn("position", expr("int(position)")), "vocabulary"
        )
        sizes = entries.agg(
            *(count_if(col("field") == field) for field in range(len(columns)))
        )
        return cls(entries, list(sizes.first()))

    def with_positions(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add a position column for each field, with null for unseen values.

        ``columns`` maps output names to input expressions, in field order.

        The table's size on disk is known, so Spark broadcasts it only if it is small. Otherwise
        both sides are shuffled, and adaptive query execution splits skewed partitions.
        """
        for field, (name, value) in enumerate(columns.items()):
            lookup_df = self.entries.filter(col("field") == field).select(
                col("value").alias(f"{name}_of"), col("position").alias(name)
            )
            df = df.join(lookup_df, value == col(f"{name}_of"), "left").drop(
                f"{name}_of"
            )
        return df

    def values(self) -> list[list[bytes]]:
        """Collect each field's values in order, as raw bytes. Use only for small vocabularies."""
        rows = self.entries.selectExpr(
            "position", "field", "binary(value) AS value"
        ).collect()
        values = [[] for _ in self.sizes]
        for _, field, value in sorted(rows):
            values[field].append(bytes(value))
        return values

    def save(self, path: str) -> None:
        """Write the entries to a new path as Parquet."""
        self.entries.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, sizes: list[int]) -> Self:
        """Load a vocabulary from the entries saved at ``path``."""
        return cls(spark.read.schema(_ENTRIES_SCHEMA).parquet(path), sizes)
