"""A linear-chain conditional random field vectorized over batches of sequences.

Based on Lafferty, McCallum and Pereira (ICML 2001). A token is described by four 16-bit feature
ids, packed into one 64-bit *shape*. Its label is scored from the features in its context window
and from the previous label.
"""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

FEATURES_PER_SHAPE = 4

# Relative positions of the tokens whose features contribute to a token's label score.
WINDOW_OFFSETS = (-2, -1, 0, 1, 2)

# Differences up to this size between sums of float32 scores are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-3


class PackedSequences:
    """Sequences of shapes packed in time-major order, longest sequence first within each step.

    Sequences that continue always form a prefix of a step, so no padding is needed. For decoding,
    a long sequence can be split into several blocks that are processed in parallel.
    """

    def __init__(
        self,
        shapes: np.ndarray,
        is_sequence_start: np.ndarray,
        block_tokens: int | None = None,
    ):
        #: Whether each token starts a sequence, followed by a True sentinel.
        self.opens = np.append(is_sequence_start, True)
        tokens = np.arange(len(shapes))
        step = tokens - np.maximum.accumulate(tokens * is_sequence_start)
        if block_tokens:
            step %= block_tokens
        starts = np.flatnonzero(step == 0)
        #: Indices of tokens that start a block in the middle of a sequence.
        self.seams = starts[~is_sequence_start[starts]]
        lengths = np.diff(starts, append=len(shapes))
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(step))])
        #: Each token's position in the packed layout.
        self.place = bounds[step] + np.repeat(rank, lengths)
        steps = list(pairwise(bounds.tolist()))
        #: For each step after the first, the packed slices of the previous and current tokens.
        self.links = [
            (slice(prev_start, prev_start + stop - start), slice(start, stop))
            for (prev_start, _), (start, stop) in pairwise(steps)
        ]

        # Shape zero pads the context window at both ends of a sequence.
        encoded = pa.array(
            np.concatenate([np.zeros(1, np.uint64), shapes])
        ).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        #: The features of each distinct shape.
        self.features = distinct.view(np.uint16).reshape(-1, FEATURES_PER_SHAPE)
        radius = max(map(abs, WINDOW_OFFSETS))
        padded_positions = np.arange(len(shapes)) + radius * np.cumsum(
            is_sequence_start
        )
        padded = np.zeros(len(shapes) + radius * (len(starts) + 1), np.intp)
        padded[padded_positions] = encoded.indices.to_numpy()[1:]
        packed_to_padded = np.empty_like(padded_positions)
        packed_to_padded[self.place] = padded_positions
        #: Index of the distinct shape for each window offset and packed position.
        self.neighbors = [
            padded[packed_to_padded + offset] for offset in WINDOW_OFFSETS
        ]


@dataclass(frozen=True)
class ChainCrf:
    """``weights[offset, label, i]`` scores ``features[i]``; the last is zero, for unseen features.

    ``transitions[a, b]`` scores label ``b`` after label ``a``.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: PackedSequences,
        labels: np.ndarray,
        label_count: int,
        l2: float = 0.2,
        iterations: int = 60,
    ) -> Self:
        """Fit the model by maximizing the L2-regularized log-likelihood of the token labels."""
        features = np.unique(sequences.features)
        shape = len(WINDOW_OFFSETS), label_count, len(features) + 1

        def build_model(parameters: np.ndarray) -> Self:
            weights, transitions = np.split(
                parameters.astype(np.float32), [math.prod(shape)]
            )
            return cls(
                features, weights.reshape(shape), transitions.reshape(label_count, -1)
            )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, *gradients = build_model(parameters).loss(sequences, labels)
            penalty = l2 / 2 * parameters @ parameters
            return (
                loss + penalty,
                np.concatenate(gradients, axis=None) + l2 * parameters,
            )

        return build_model(
            _minimize_lbfgs(objective, math.prod(shape) + label_count**2, iterations)
        )

    def decode(
        self, sequences: PackedSequences, scores: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each token's label on the Viterbi path through its sequence.

        Blocks are first decoded independently. Each pass is then propagated across block boundaries
        until it matches the existing values, which takes a few steps because the initial state's
        influence decays quickly (Maleki et al., PPoPP 2014). The result equals sequential decoding.
        """
        scores = self.scores(sequences) if scores is None else scores
        best = scores.copy()
        positions = sequences.place
        is_start = sequences.opens

        def get_max_incoming_score(prev: slice | np.ndarray) -> np.ndarray:
            return (best[:, None, prev] + self.transitions[:, :, None]).max(axis=0)

        def backtrack(next_labels: np.ndarray, prev: slice | np.ndarray) -> np.ndarray:
            return (best[:, prev] + self.transitions.take(next_labels, axis=1)).argmax(
                axis=0
            )

        for prev, curr in sequences.links:
            best[:, curr] += get_max_incoming_score(prev)
        token = sequences.seams
        while len(token):
            updated = scores[:, positions[token]] + get_max_incoming_score(
                positions[token - 1]
            )
            # Only the differences between a token's label scores matter.
            changed = (
                np.ptp(updated - best[:, positions[token]], axis=0)
                > _ROUNDING_TOLERANCE
            )
            best[:, positions[token]] = updated - updated.max(axis=0)
            token = token[changed & ~is_start[token + 1]] + 1

        labels = np.empty(best.shape[1], np.intp)
        block_ends = positions[np.r_[sequences.seams - 1, np.flatnonzero(is_start[1:])]]
        labels[block_ends] = best[:, block_ends].argmax(axis=0)
        for prev, curr in reversed(sequences.links):
            labels[prev] = backtrack(labels[curr], prev)
        labels = labels[positions]
        token = sequences.seams - 1
        while len(token):
            updated = backtrack(labels[token + 1], positions[token])
            changed, labels[token] = updated != labels[token], updated
            token = token[changed & ~is_start[token]] - 1
        return labels

    def confidence(self, scores: np.ndarray, labels: np.ndarray) -> float:
        """Return the probability of ``labels`` for a short span, given its emission ``scores``."""
        path_score = scores[labels, np.arange(len(labels))].sum()
        path_score += self.transitions[labels[:-1], labels[1:]].sum()
        forward = scores[:, 0]
        for token_scores in scores.T[1:]:
            forward = (
                np.logaddexp.reduce(forward[:, None] + self.transitions) + token_scores
            )
        return float(np.exp(path_score - np.logaddexp.reduce(forward)))

    def scores(self, sequences: PackedSequences) -> np.ndarray:
        """Sum each window's feature weights into emission scores per label and packed position."""
        shape_scores = self.weights[:, :, self._columns(sequences)].sum(axis=3)
        total = np.zeros((len(self.transitions), len(sequences.place)), np.float32)
        for table, shapes in zip(shape_scores, sequences.neighbors):
            for label_scores, weights in zip(total, table):
                label_scores += weights.take(shapes)
        return total

    def loss(
        self, sequences: PackedSequences, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its gradients for the weights and transitions.

        Each gradient is the expected count (from forward-backward) minus the observed count.
        """
        gold = np.empty_like(labels)
        gold[sequences.place] = labels
        scores = self.scores(sequences).astype(np.float64)
        scores -= scores.max(axis=0)
        exp_scores = np.exp(scores)
        exp_transitions = np.exp(self.transitions, dtype=float)
        gold_score = scores[gold, np.arange(len(gold))].sum()

        scale = exp_scores.sum(axis=0)
        forward = exp_scores / scale
        backward = np.ones_like(exp_scores)
        for prev, curr in sequences.links:
            unnormalized = exp_transitions.T @ forward[:, prev] * exp_scores[:, curr]
            scale[curr] = unnormalized.sum(axis=0)
            forward[:, curr] = unnormalized / scale[curr]
            gold_score += self.transitions[gold[prev], gold[curr]].sum(dtype=float)
        transition_grad = np.zeros_like(exp_transitions)
        for prev, curr in reversed(sequences.links):
            message = exp_scores[:, curr] * backward[:, curr] / scale[curr]
            backward[:, prev] = exp_transitions @ message
            transition_grad += forward[:, prev] @ message.T * exp_transitions
            np.subtract.at(transition_grad, (gold[prev], gold[curr]), 1)

        score_grad = forward * backward
        score_grad[gold, np.arange(len(gold))] -= 1
        weight_grad = np.zeros(self.weights.shape)
        columns = self._columns(sequences)
        for table, shapes in zip(weight_grad, sequences.neighbors):
            for label_grad, errors in zip(table, score_grad):
                np.add.at(
                    label_grad,
                    columns,
                    np.bincount(shapes, errors, len(columns))[:, None],
                )
        return np.log(scale).sum() - gold_score, weight_grad, transition_grad

    def _columns(self, sequences: PackedSequences) -> np.ndarray:
        column_by_feature = np.full(1 << 16, len(self.features))
        column_by_feature[self.features] = np.arange(len(self.features))
        return column_by_feature[sequences.features]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS from zero on a convex objective that returns its value and gradient."""
    x, history = np.zeros(size), deque(maxlen=10)
    value, gradient = objective(x)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(iterations):
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step -= alphas[-1] * y
        step *= scale
        for (s, y), alpha in zip(history, reversed(alphas)):
            step += (alpha - y @ step / (s @ y)) * s
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
            if np.abs(step).max() < 1e-5:
                return x
        y = trial[1] - gradient
        if step @ y <= 0:
            break
        history.append((step, y))
        x, (value, gradient), scale = x + step, trial, step @ y / (y @ y)
    return x
