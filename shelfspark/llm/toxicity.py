"""Score documents for toxicity and locate the offending sentences.

Only document-level labels are required. :mod:`shelfspark.llm.noisy_or` learns sentence-level scores
from them. Scoring depends only on the document text and needs no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    isnotnull,
    length,
    lit,
    when,
    xxhash64,
)

from shelfspark.llm.corpus import text_or_empty
from shelfspark.llm.noisy_or import SentenceModel, fit_sentence_model
from shelfspark.llm.sentences import split_sentences, find_sentence_spans
from shelfspark.llm.workers import map_texts
from shelfspark.operators.joins import lookup_join
from shelfspark.storage import Scratch

# Size limits for the training sample, split evenly between the two classes.
MAX_TEXTS = 100_000
MAX_CHARS = 12_000_000

# Minimum probability at which a document or sentence is classified as toxic.
THRESHOLD = 0.5

_TOXICITY_RESULT_SCHEMA = (
    "struct<score: double, n_sentences: bigint,"
    " offending: array<struct<start: int, end: int, score: double>>>"
)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TEXTS,
    max_chars: int = MAX_CHARS,
    l1: float = 0.25,
    l2: float = 0.02,
) -> SentenceModel:
    """Train a model on the documents labeled 1 or 0 in ``labels`` (``doc_id, toxic``).

    Null labels and ids are ignored. Texts are deduplicated and conflicting labels are averaged.
    Whole texts are sampled in hash order, so the sample is deterministic, and each class is
    weighted by its share of all labeled texts. Texts longer than the per-class limit, half of
    ``max_chars``, are not sampled. If there are no labels, the model scores every text 0.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("double")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(avg("toxic").alias("toxic"))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("draw", xxhash64("text"))
    text_lengths = texts.select("doc_id", "draw", length("text").alias("chars"))
    text_labels = (
        lookup_join(text_lengths, doc_labels, "doc_id", "inner")
        .groupBy("draw", "chars")
        .avg("toxic")
    )
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        labeled = scratch.keep(text_labels.toDF("draw", "chars", "toxic"), "labeled")
        positive, negative = (
            _sample_training_texts(
                labeled.filter(class_filter), max_texts // 2, max_chars // 2
            )
            for class_filter in ("toxic >= 0.5", "toxic < 0.5")
        )
        sampled_texts = texts.join(broadcast(positive.union(negative)), "draw")
        sample = (
            sampled_texts.select("draw", "text", "toxic", "importance")
            .distinct()
            .toArrow()
        )
    sample = sample.sort_by("draw")
    targets, sample_weights = (
        sample[name].to_numpy() for name in ("toxic", "importance")
    )
    return fit_sentence_model(
        sample["text"].to_pylist(), targets, sample_weights, l1, l2
    )


def _sample_training_texts(
    labeled: DataFrame, max_texts: int, max_chars: int
) -> DataFrame:
    """Sample texts in ``draw`` order within both limits, weighted by the inverse sampling rate."""
    sample = (
        labeled.filter(col("chars") <= max_chars)
        .orderBy("draw")
        .limit(max_texts)
        .toArrow()
    )
    sample = sample.filter(
        np.cumsum(sample["chars"].to_numpy(), dtype=np.int64) <= max_chars
    )
    sample_weight = lit(labeled.count() / max(len(sample), 1)).alias("importance")
    return labeled.sparkSession.createDataFrame(sample).select(
        "draw", "toxic", sample_weight
    )


def score_toxicity(
    docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, n_sentences, offending`` for every row, including duplicates.

    ``offending`` lists the sentences that individually reach the threshold as ``start, end,
    score``, with offsets in code points. Long texts are scored in full, and length alone does not
    raise the score. Null and empty texts get the model's leak probability, and empty input returns
    no rows.
    """
    result = _toxicity_result_column(docs.sparkSession, model, threshold)
    return docs.select("doc_id", result.alias("verdict")).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose :func:`score_toxicity` score is below the threshold."""
    return docs.filter(
        _toxicity_result_column(docs.sparkSession, model, threshold)["score"]
        < threshold
    )


def remove_offending_sentences(
    docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Remove offending sentences from ``text``, keeping every row and preserving nulls."""
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def clean_texts(texts: list[str]) -> list[str]:
        scored_texts = zip(texts, score_texts(texts, model_broadcast.value, threshold))
        return [
            _remove_spans(text, offending) for text, (_, _, offending) in scored_texts
        ]

    cleaned_text = map_texts(docs.sparkSession, clean_texts, "string")
    return docs.withColumn("text", when(isnotnull("text"), cleaned_text))


def score_texts(
    texts: Sequence[str], model: SentenceModel, threshold: float = THRESHOLD
) -> list[tuple]:
    """Return each text's score, sentence count and offending ``(start, end, score)`` spans."""
    sentences = split_sentences(texts)
    text_scores, sentence_scores = model.probabilities(sentences)
    offending = [[] for _ in texts]
    for text_index in np.unique(sentences.text[sentence_scores >= threshold]):
        span_scores = sentence_scores[
            sentences.bounds[text_index] : sentences.bounds[text_index + 1]
        ].tolist()
        scored_spans = zip(find_sentence_spans(texts[text_index]), span_scores)
        offending[text_index] = [
            (*span, score) for span, score in scored_spans if score >= threshold
        ]
    return list(
        zip(text_scores.tolist(), np.diff(sentences.bounds).tolist(), offending)
    )


def _toxicity_result_column(
    spark: SparkSession, model: SentenceModel, threshold: float
) -> Column:
    # The model is small enough to broadcast because its feature count is bounded.
    model_broadcast = spark.sparkContext.broadcast(model)
    return map_texts(
        spark,
        lambda texts: score_texts(texts, model_broadcast.value, threshold),
        _TOXICITY_RESULT_SCHEMA,
    )


def _remove_spans(text: str, spans: list[tuple]) -> str:
    offsets = [
        0,
        *(offset for start, end, _ in spans for offset in (start, end)),
        len(text),
    ]
    first, *rest = (text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
    return first + "".join(fragment.lstrip(" ") for fragment in rest)
