"""Count document tokens and truncate documents to a token budget.

Texts are never shuffled. Token counts are computed once for all prefixes of a text, and every
result is looked up in those counts.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from shelfspark.llm.prefix_bpe import PrefixCounter
from shelfspark.llm.vocabulary import broadcast_tokenizer
from shelfspark.llm.worker_memory import cached_per_operator
from shelfspark.llm.workers import map_texts


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, fitting_chars`` for every row, including duplicates.

    ``fitting_chars`` is the length in code points of the longest prefix with at most ``budget``
    tokens. A special token in the text counts as one token, and no special tokens are added. All
    counts are zero for null and empty texts, and long texts are counted in full. Other columns are
    ignored, and empty input returns no rows.
    """
    if budget < 0:
        raise ValueError("the budget cannot be negative")
    tokenizer_broadcast = _validate_and_broadcast_tokenizer(
        docs.sparkSession, tokenizer_path
    )

    def summarize(texts: list[str]) -> list[tuple[int, int, int]]:
        return [
            (len(text.encode()), counts[-1], np.flatnonzero(counts <= budget)[-1])
            for text, counts in zip(
                texts, _get_prefix_counter(tokenizer_broadcast.value).counts(texts)
            )
        ]

    summary_schema = "struct<n_bytes: bigint, n_tokens: bigint, fitting_chars: bigint>"
    summary = map_texts(docs.sparkSession, summarize, summary_schema)
    return docs.select("doc_id", summary.alias("summary")).select("doc_id", "summary.*")


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``prefix_tokens``, an array with the token count of every prefix.

    Element ``i`` is the count for the first ``i`` code points. Null and empty texts get ``[0]``.
    Persist the result to use :func:`tokens_in_prefix` and :func:`truncate_to_token_budget` later
    without a tokenizer.
    """
    tokenizer_broadcast = _validate_and_broadcast_tokenizer(
        docs.sparkSession, tokenizer_path
    )

    def count_prefix_tokens(texts: list[str]) -> list[np.ndarray]:
        return list(_get_prefix_counter(tokenizer_broadcast.value).counts(texts))

    return docs.withColumn(
        "prefix_tokens", map_texts(docs.sparkSession, count_prefix_tokens, "array<int>")
    )


def tokens_in_prefix(length: Column | int) -> Column:
    """Return the token count of the first ``length`` code points, or the whole text if shorter."""
    return get(
        "prefix_tokens", least(lit(length), size("prefix_tokens") - 1).cast("int")
    )


def truncate_to_token_budget(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` within ``budget`` tokens, or null for a null text."""
    valid_lengths = transform(
        "prefix_tokens", lambda count, length: when(count <= budget, length)
    )
    return left("text", array_max(valid_lengths))


def _validate_and_broadcast_tokenizer(
    spark: SparkSession, tokenizer_path: str
) -> Broadcast:
    """Broadcast the tokenizer definition, failing before any task starts if it is unsupported."""
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    _get_prefix_counter(tokenizer_broadcast.value)
    return tokenizer_broadcast


@cached_per_operator
def _get_prefix_counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)
