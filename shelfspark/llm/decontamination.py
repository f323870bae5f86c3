"""Find and remove training documents that contain benchmark items.

A benchmark is a table of ``item_id`` with either ``text``, whose last quarter is treated as its
answer, or ``question`` and ``answer``. Its BM25 index is broadcast and queried with every passage
of every document, and candidates are verified word by word. Documents are never shuffled. A
benchmark too large for one index is searched in shards, with the same result.

Duplicate items count once. Null and empty items and texts match nothing.
"""

from collections.abc import Iterator

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, size

from shelfspark.llm.benchmark_index import MAX_INDEX_WORDS, LeakCriteria, build_indexes
from shelfspark.llm.workers import map_texts
from shelfspark.storage import stored

DEFAULT_CRITERIA = LeakCriteria()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = DEFAULT_CRITERIA,
    index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Report ``doc_id, item_id, score, overlap, question_overlap, answer_overlap`` for each leak.

    Clean documents produce no rows, and duplicate rows produce duplicate leaks. Texts of any length
    are searched in full, other columns are ignored, and an empty table or benchmark yields no rows.
    """
    empty_leaks = array().cast(_leaks_schema(benchmark))
    report = docs.limit(0).select("doc_id", inline(empty_leaks))
    for leaks in _build_leak_columns(benchmark, criteria, index_words):
        report = report.union(docs.select("doc_id", inline(leaks)))
    return report


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = DEFAULT_CRITERIA,
    index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Drop rows with leaks. Rows are checked independently, so duplicates get the same result."""
    for shard_id, leaks in enumerate(
        _build_leak_columns(benchmark, criteria, index_words)
    ):
        # Materialize between shards so that no task holds two indexes.
        docs = (stored(docs, "searched") if shard_id else docs).filter(size(leaks) == 0)
    return docs


def _build_leak_columns(
    benchmark: DataFrame, criteria: LeakCriteria, index_words: int
) -> Iterator[Column]:
    """Build one column per benchmark shard, containing the leaks found in ``text``."""
    spark = benchmark.sparkSession

    def search(index: Broadcast) -> Column:
        return map_texts(
            spark,
            lambda texts: index.value.leaks(texts, criteria),
            _leaks_schema(benchmark),
        )

    return map(
        search, map(spark.sparkContext.broadcast, build_indexes(benchmark, index_words))
    )


def _leaks_schema(benchmark: DataFrame) -> str:
    return (
        f"array<struct<item_id: {benchmark.schema['item_id'].dataType.simpleString()},"
        " score: double, overlap: double, question_overlap: double, answer_overlap: double>>"
    )
