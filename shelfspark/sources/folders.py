"""Read all files that an upstream system wrote to a directory, including hidden and empty files.

Spark skips empty files and names that start with ``_`` or ``.``. The directory is searched for
these only when Spark's file count differs from the file system's.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from posixpath import join
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    ltrim,
    regexp_replace,
    replace,
    timestamp_millis,
    url_decode,
)

from shelfspark import storage
from shelfspark.functions.json_text import salvage, split_json_values
from shelfspark.sources.json_lines import assemble_json_values

# JSON files up to this size are read by one task. Larger files are split, with identical results.
WHOLE_FILE_BYTES = 16 << 20

# Spark's default file open cost of 4 MB would create a task for every 32 small files.
_FILE_OPEN_COST_BYTES = 16 << 10
_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class FileListing:
    """A recursive listing of the files under a location, identified by relative path.

    The constructor covers only files visible to Spark. Use :meth:`complete` to include hidden and
    empty files.
    """

    spark: SparkSession
    location: str
    copies: str | None = None
    empty_files: Sequence[storage.FileInfo] = ()
    most_tasks: int | None = None

    @classmethod
    def complete(
        cls,
        spark: SparkSession,
        location: str,
        endings: tuple[str, ...],
        scratch: storage.Scratch,
    ) -> Self:
        """List all files with the given extensions, staging hidden files in ``scratch``."""
        visible_df = spark.read.format("binaryFile").load(
            location, recursiveFileLookup=True
        )
        file_count, total_bytes = storage.get_file_count_and_size(spark, location)
        scan_cost_bytes = total_bytes + file_count * _FILE_OPEN_COST_BYTES
        max_tasks = max(
            spark.sparkContext.defaultParallelism,
            scan_cost_bytes // _BYTES_PER_TASK + 1,
        )
        if visible_df.coalesce(max_tasks).count() == file_count:
            return cls(spark, location, most_tasks=max_tasks)
        files = [
            file
            for file in storage.walk_files(spark, location)
            if file.name.endswith(endings)
        ]
        staging_dir = None
        for file in files:
            parts = file.name.split("/")
            if file.size and any(part.startswith(("_", ".")) for part in parts):
                staging_dir = join(scratch.location, "hidden")
                storage.copy_file(
                    spark, file, join(staging_dir, *(f"+{part}" for part in parts))
                )
        return cls(
            spark,
            location,
            staging_dir,
            [file for file in files if not file.size],
            max_tasks,
        )

    def texts(self, extension: str, max_bytes: int | None = None) -> DataFrame:
        """Read each file as ``file_name, modified_at, text``, skipping any over ``max_bytes``."""
        dfs = []
        for root in self._roots():
            files_df = self._read("binaryFile", root, extension)
            filtered_df = (
                files_df
                if max_bytes is None
                else files_df.filter(col("length") <= max_bytes)
            )
            filtered_df = (
                filtered_df.coalesce(self.most_tasks)
                if self.most_tasks
                else filtered_df
            )
            dfs.append(decode_binary_files(filtered_df, self._name(col("path"), root)))
        if empty_files := [
            file for file in self.empty_files if file.name.endswith(extension)
        ]:
            empty_files_df = self.spark.createDataFrame(
                pa.Table.from_pylist([f._asdict() for f in empty_files])
            )
            dfs.append(
                empty_files_df.select("name", timestamp_millis("modified"), lit(""))
            )
        return reduce(DataFrame.union, dfs)

    def lines(self, extension: str) -> DataFrame:
        """Read each line as ``file_name, text``. Large files are split across tasks."""
        path = _decode_uri(col("_metadata.file_path"))
        dfs = (
            self._read("text", root, extension).select(self._name(path, root), "value")
            for root in self._roots()
        )
        return reduce(DataFrame.union, dfs).toDF("file_name", "text")

    def json_texts(self, extension: str) -> DataFrame:
        """Read files as ``file_name, text``, splitting large files at JSON value boundaries.

        The size filters are applied during file listing, so each file is read only once.
        """
        dfs = [self.texts(extension, WHOLE_FILE_BYTES).drop("modified_at")]
        for root in self._roots():
            lines_df = self._read("text", root, extension)
            large_file_lines_df = lines_df.filter(
                col("_metadata.file_size") > WHOLE_FILE_BYTES
            ).selectExpr(
                "_metadata.file_path AS file",
                "_metadata.file_block_start AS block",
                "monotonically_increasing_id() AS line",
                "value AS text",
            )
            name = self._name(_decode_uri(col("file")), root)
            dfs.append(assemble_json_values(large_file_lines_df).select(name, "text"))
        return reduce(DataFrame.union, dfs)

    def json_documents(
        self, multiline_extension: str | None, jsonl_extensions: Sequence[str] = ()
    ) -> DataFrame:
        """Read each JSON document as ``file_name, document``, including malformed documents.

        Files matching ``multiline_extension`` may contain one or more values with any formatting;
        large ones require one shuffle. Files matching ``jsonl_extensions`` contain one value per
        line and need no shuffle. Files can be any size, but each value must fit in a task's memory.
        """
        dfs = [
            self.lines(extension).select("file_name", ltrim("text", lit("\ufeff")))
            for extension in jsonl_extensions
        ]
        if multiline_extension:
            values_df = self.json_texts(multiline_extension).withColumn(
                "text", explode(split_json_values("text"))
            )
            dfs.append(values_df.select("file_name", explode(salvage(col("text")))))
        documents_df = reduce(DataFrame.union, dfs).toDF("file_name", "document")
        return documents_df.filter(col("document").rlike(r"\S"))

    def _roots(self) -> list[str]:
        return [self.location, self.copies] if self.copies else [self.location]

    def _read(self, kind: str, root: str, extension: str) -> DataFrame:
        reader = self.spark.read.options(
            pathGlobFilter=f"*{extension}", recursiveFileLookup=True
        )
        return reader.format(kind).load(root)

    def _name(self, path: Column, root: str) -> Column:
        name = path_relative_to(path, storage.qualify_path(self.spark, root))
        return regexp_replace(name, r"(^|/)\+", "$1") if root == self.copies else name


def decode_binary_files(files_df: DataFrame, name: Column) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to ``file_name, modified_at, text``."""
    return files_df.select(
        name.alias("file_name"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("text"),
    )


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def path_relative_to(path: Column, folder: str) -> Column:
    """Return ``path`` relative to ``folder``.

    Readers format path prefixes differently, so the prefix is removed by counting segments.
    """
    depth = len(list(filter(None, folder.split("/"))))
    return regexp_replace(path, f"^(?:[^/]+/+){{0,{depth}}}", "")
