"""Build training sequences from raw documents: filter, deduplicate, decontaminate, mask and pack.

Each stage is written as Parquet under ``spark.checkpoint.dir`` and read back by the next, so losing
an executor recomputes at most part of one stage. All stages but the last preserve their input
columns. See each underlying operator for how it handles nulls, duplicates and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from shelfspark.llm import decontamination, packing, pii, quality, simhash
from shelfspark.llm.corpus import load
from shelfspark.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from shelfspark.llm.starter import models
from shelfspark.llm.vocabulary import tokenizer_path
from shelfspark.storage import Scratch, stored


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in each document without dropping any rows."""
    return pii.mask_pii(docs, models.tagger(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, each with its token ids and their checksum."""
    chunks_df = packing.chunk_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.bucket_sequences(chunks_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir), name)
        return stored(last_stage(spark, docs, sf_dir), last_name)
