"""Synthetic documents, edge cases and helpers for testing the corpus operators."""

import os
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfspark.llm.starter import prose
from shelfspark.llm.vocabulary import tokenizer_path
from tests.support import make_df

# Output and intermediate column names used by the operators, plus names that need escaping.
CLASHING_NAMES = (
    "key Place measured fingerprint component_id failures spans summary start length ids host path"
    " features probability label verdict row_number shard slot section part notices score a.b x`y"
).split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate deterministic text with no passages shared between different seeds."""
    return prose.phrase(Random(seed), num_words, num_words)


LONG_TEXT = generate_text(1000, 150_000)

# Covers null, empty, blank and very long text, duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, LONG_TEXT),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (5, generate_text(6)),
    (None, generate_text(7)),
    (None, generate_text(7)),
    (6, "Ünï ÇÖDE 日本語 😀\xa0x"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return make_df(
        spark, "doc_id bigint, text string", ({"doc_id": i, "text": t} for i, t in rows)
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(page_id, url, html)`` tuples."""
    records = (dict(zip(("page_id", "url", "html"), row)) for row in rows)
    return make_df(spark, "page_id bigint, url string, html string", records)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of :data:`CLASHING_NAMES`, with its name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_intact(df: DataFrame) -> None:
    """Assert that a filter returned exactly the columns of :func:`with_clashing_columns`."""
    assert df.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert {row[2:] for row in df.collect()} == {tuple(CLASHING_NAMES)}


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sort_null_safe(map(tuple, df.collect()))


def sort_null_safe(rows) -> list:
    """Sort rows deterministically, even if they contain nulls."""
    return sorted(rows, key=repr)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts, without Spark."""
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def read_stored_texts(data_dir: str) -> dict[int, str]:
    """Return the text of each document in ``data_dir``, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_stored_rows(data_dir, "documents")
    }


def load_reference_encoder(tokenizer_name: str):
    """Return a function that encodes text to token IDs using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
