"""Tests for reading a directory with many small files."""

from pyspark import SparkContext

from shelfspark.sources.folders import FileListing
from shelfspark.storage import Scratch


def test_small_files_are_packed_into_few_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    expected = {f"{number}.json": str(number) for number in range(500)}
    for file_name, text in expected.items():
        (tmp_path / file_name).write_text(text)
    with Scratch(spark, "small-files") as scratch:
        texts = FileListing.complete(spark, str(tmp_path), (".json",), scratch).texts(
            ".json"
        )
        assert texts.rdd.getNumPartitions() == 2
        assert sorted(texts.select("file_name", "text").collect()) == sorted(
            expected.items()
        )
