"""Corpus table loading and column conventions shared by the operators."""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, such as ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(join(data_dir, f"{table}.parquet"))


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key() -> Column:
    """Build a composite key of id and text hash to distinguish documents with null or reused ids.

    Keys sort by id with nulls last, and null ids compare equal to each other.
    """
    return struct(
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def tiebreaker_key(docs: DataFrame) -> Column:
    """Serialize all columns except id and text to one string, to break ties between equal keys."""
    other_columns = [
        name for name in docs.columns if name.lower() not in ("doc_id", "text")
    ]
    quoted = ["`" + name.replace("`", "``") + "`" for name in other_columns]
    return struct(*quoted).cast("string")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
