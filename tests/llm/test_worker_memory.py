"""Tests for the caches that a reused Python worker retains between tasks."""

from shelfspark.llm import packing, pii_tagger, workers
from shelfspark.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from shelfspark.llm.vocabulary import tokenizer_path


def make_single_text_partitions(spark):
    """Create enough single-row partitions that every worker runs a task and some are reused."""
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    return spark.range(0, n_tasks, 1, n_tasks).selectExpr(
        "id AS doc_id", "'some words ' || id AS text"
    )


def test_word_cache_persists_until_worker_switches_operator(spark):
    def populate_cache(texts):
        previous_size = len(pii_tagger._transcribe._memo)
        pii_tagger._transcribe(texts)
        return [previous_size] * len(texts)

    def get_cache_size(texts):
        return [len(pii_tagger._transcribe._memo)] * len(texts)

    docs = make_single_text_partitions(spark)
    assert (
        max(docs.select(workers.map_texts(spark, populate_cache, "int")).collect())[0]
        > 0
    )
    assert (
        max(docs.select(workers.map_texts(spark, get_cache_size, "int")).collect())[0]
        == 0
    )


def test_tokenizer_cache_is_cleared_before_next_operator(spark):
    def get_cache_size(texts):
        return [packing._get_encoder.cache_info().currsize] * len(texts)

    docs = make_single_text_partitions(spark)
    assert packing.chunk_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    ).collect()
    assert (
        max(docs.select(workers.map_texts(spark, get_cache_size, "int")).collect())[0]
        == 0
    )
