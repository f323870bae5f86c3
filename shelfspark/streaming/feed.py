"""File-based streaming source and trigger configuration."""

from collections.abc import Callable
from dataclasses import dataclass
from posixpath import join, split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfspark import storage
from shelfspark.schemas import TableSchema
from shelfspark.sources.folders import path_relative_to, decode_binary_files
from shelfspark.sources.writers import write_parquet

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A file source for a streaming query.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available files and terminates, which suits scheduled runs.
    """

    location: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        """Read the source's Parquet files as a streaming DataFrame."""
        reader = self._reader(spark, schema.ddl)
        if storage.is_file(spark, self.location):
            # Spark only streams from directories and globs, so pass a single file as a glob.
            parent_dir, file_name = split(self.location)
            return reader.parquet(join(parent_dir, "{" + file_name + "}"))
        return reader.parquet(self.location)

    def read_json_files(self, spark: SparkSession) -> DataFrame:
        """Stream ``.json`` files as rows of ``file_name``, ``modified_at`` and full ``text``.

        Empty and hidden files are treated as incomplete and skipped.
        """
        reader = self._reader(spark, _BINARY_FILE_SCHEMA).format("binaryFile")
        df = reader.load(
            self.location, pathGlobFilter="*.json", recursiveFileLookup=True
        )
        return decode_binary_files(
            df, path_relative_to(df.path, storage.qualify_path(spark, self.location))
        )

    def _reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def start(
        self,
        stream_df: DataFrame,
        output_dir: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Stream new or updated rows to ``process_batch``. Failed batches replay on restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", join(output_dir, "_checkpoint"))
            .trigger(**trigger)
            .start()
        )


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to partition ``batch=N`` and read it back. Replays overwrite it."""
    return write_parquet(df, join(table_path, f"batch={batch_id}"))
