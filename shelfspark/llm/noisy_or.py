"""Train a sentence classifier from text-level labels that indicate if any sentence is positive.

This is multiple-instance learning with a noisy-OR, after Maron and Lozano-Pérez, "A framework for
multiple-instance learning" (NIPS 1997). A logistic model gives each sentence a probability, and a
text is negative only if all its sentences are: ``P = 1 - (1 - leak) * prod(1 - p)``. The *leak*
term absorbs positive labels that no sentence explains, so label noise does not inflate the weights
of ordinary words.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from shelfspark import storage
from shelfspark.llm.sentences import (
    CueMatcher,
    SentenceBatch,
    select_cues,
    split_sentences,
)

# Sentences below this probability do not contribute to the text's score. Otherwise many small
# probabilities would add up to a false positive on any long text.
NEGLIGIBLE_THRESHOLD = 0.05

_STEPS, _STEP_SIZE = 400, 0.15

# Fraction of steps during which the leak is frozen at a low value and regularization ramps up from
# zero. Otherwise the leak could explain all labels before any cue gains weight, stalling training.
_WARMUP_FRACTION = 0.25


@dataclass(frozen=True)
class SentenceModel:
    """A logistic sentence model whose logit is ``bias`` plus the weight of each cue occurrence."""

    weights: dict[str, float]
    bias: float
    leak: float

    @classmethod
    def constant(cls, leak: float) -> Self:
        """Return a model that predicts 0 for every sentence and ``leak`` for every text."""
        return cls({}, -np.inf, leak)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON that :meth:`load` restores without loss of precision."""
        storage.write_text(
            spark, path, json.dumps(asdict(self), ensure_ascii=False, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(storage.read_text(spark, path)))

    @cached_property
    def _finder(self) -> CueMatcher:
        return CueMatcher(list(self.weights))

    def probabilities(self, sentences: SentenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text and per-sentence probabilities."""
        sentence_ids, cue_ids = self._finder.in_sentences(sentences)
        weights = np.fromiter(self.weights.values(), np.float64)
        logits = self.bias + np.bincount(
            sentence_ids, weights[cue_ids], sentences.bounds[-1]
        )
        hazards = np.logaddexp(0, logits)
        sentence_probs = -np.expm1(-hazards)
        num_texts = len(sentences.bounds) - 1
        text_hazards = np.bincount(
            sentences.text,
            hazards * (sentence_probs >= NEGLIGIBLE_THRESHOLD),
            num_texts,
        )
        return 1 - (1 - self.leak) * np.exp(-text_hazards), sentence_probs


@dataclass(frozen=True)
class Bags:
    """Labelled texts represented as bags of sentences for multiple-instance learning.

    ``sentence`` and ``cue`` hold one index per cue occurrence, and ``text`` one per sentence.
    """

    sentence: np.ndarray
    cue: np.ndarray
    text: np.ndarray
    labels: np.ndarray
    importance: np.ndarray

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the weighted log loss gradient for the cue weights, bias and leak logit."""
        weights, (bias, leak_logit) = parameters[:-2], parameters[-2:]
        logits = bias + np.bincount(self.sentence, weights[self.cue], len(self.text))
        hazards = np.logaddexp(0, logits)
        leak_hazard = np.logaddexp(0, leak_logit)
        text_hazards = leak_hazard + np.bincount(self.text, hazards, len(self.labels))
        hazard_grad = self.importance * (
            1 + self.labels / np.expm1(-np.maximum(text_hazards, 1e-12))
        )
        logit_grad = hazard_grad[self.text] * -np.expm1(-hazards)
        weight_grad = np.bincount(self.cue, logit_grad[self.sentence], len(weights))
        return np.r_[
            weight_grad, logit_grad.sum(), hazard_grad.sum() * -np.expm1(-leak_hazard)
        ]


def fit_sentence_model(
    texts: Sequence[str],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1: float,
    l2: float,
) -> SentenceModel:
    """Fit the model by minimizing weighted text-level log loss with elastic net regularization.

    If there is only one class or the texts contain no words, return a constant model that predicts
    the weighted positive rate.
    """
    prior = float(np.average(labels, weights=sample_weights)) if len(labels) else 0.0
    sentences = split_sentences(texts)
    if prior in (0, 1) or not sentences.spelling:
        return SentenceModel.constant(prior)
    cues = select_cues(sentences, labels >= 0.5)
    occurrences = CueMatcher(cues).in_sentences(sentences)
    bags = Bags(
        *occurrences, sentences.text, labels, sample_weights / sample_weights.mean()
    )

    sentence_prior = prior * min(
        len(texts) / sentences.bounds[-1], NEGLIGIBLE_THRESHOLD / 2
    )
    initial_parameters = np.r_[
        np.zeros(len(cues)), np.log(sentence_prior), np.log(prior / 20)
    ]
    *weights, bias, leak_logit = _run_proximal_adam(
        bags, initial_parameters, l1, l2
    ).tolist()
    nonzero_weights = {cue: weight for cue, weight in zip(cues, weights) if weight}
    return SentenceModel(nonzero_weights, bias, float(1 / (1 + np.exp(-leak_logit))))


def _run_proximal_adam(
    bags: Bags, parameters: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Run Adam with learning rate decay and an elastic net proximal step after each update."""
    is_weight = np.arange(len(parameters)) < len(parameters) - 2
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _STEPS + 1):
        warmup_factor = min(step / (_WARMUP_FRACTION * _STEPS), 1)
        gradient = bags.gradient(parameters)
        gradient[-1] *= warmup_factor == 1
        first_moment += (gradient - first_moment) * max(0.2, 1 / step)
        second_moment += (gradient**2 - second_moment) * max(0.05, 1 / step)
        learning_rate = (
            _STEP_SIZE
            * (1 - step / _STEPS)
            / (np.sqrt(second_moment) + l1 * is_weight + 1e-6)
        )
        updated = parameters - learning_rate * first_moment
        penalty = learning_rate * warmup_factor * is_weight
        parameters = np.sign(updated) * np.maximum(np.abs(updated) - penalty * l1, 0)
        parameters /= 1 + penalty * l2
        # Clip the bias so that a sentence with no cues stays below NEGLIGIBLE_THRESHOLD.
        parameters[-2] = min(parameters[-2], np.log(NEGLIGIBLE_THRESHOLD / 2))
    return parameters
