"""Tag PII with a linear-chain CRF over word-shape features of tokens and their neighbors.

This detects what regex patterns miss: mistyped or concatenated numbers, local phone numbers, keys
and passwords, and names and addresses preceded by a cue word.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from struct import pack
from typing import NamedTuple, Self
from zlib import crc32

import numpy as np

from shelfspark.llm.crf import ChainCrf, PackedSequences
from shelfspark.llm.pii_patterns import Span
from shelfspark.llm.transcription import WHITE_SPACE, ChunkEncoder

# Keywords that indicate the type of a nearby value. All other words use shape features only.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle sr sra",
    "name": "name signed dear",
    "street": "street road avenue lane drive boulevard",
    "secret": "password passwd pwd secret token key api_key apikey access_key bearer",
    "phone": "phone tel telephone mobile call fax",
    "card": "card visa mastercard amex",
    "account": "iban account",
    "identity": "ssn social",
    "harmless": "order invoice isbn version build commit checksum serial tracking ticket",
}

# Minimum probability of a span's labels, together with those of its context tokens, to keep it.
MIN_CONFIDENCE = 0.6
_CONTEXT_TOKENS = 2

# Block size, in tokens, for decoding long lines. Does not affect results.
BLOCK_TOKENS = 128

_CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
_CUE_BY_WORD |= {f"{number}0": "round" for number in range(1, 1000)}
_CUE_BY_WORD |= {str(year): "year" for year in range(1400, 2100)}
_TOKEN_PATTERN = re.compile(f"[^{WHITE_SPACE}=]+|[=\n]")
_SURROUNDING_PUNCTUATION = "\"'`“”‘’«».,;:!?[]{}<>#*$%&|"
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+", re.DOTALL)

# Per token: its end offset in characters relative to the previous token's end, and its shape.
_TOKEN_RECORD_DTYPE = np.dtype([("advance", "<u4"), ("shape", "<u8")])


class _CharClassTable(dict[int, str]):
    """Translation table mapping digits to 9, uppercase letters to A and other letters to a."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        if char.isalnum():
            char = "9" if char.isdigit() else "A" if char.isupper() else "a"
        return self.setdefault(code_point, char)


_CHAR_CLASSES = _CharClassTable()


def _token_shape(token: str) -> bytes:
    word = token.strip(_SURROUNDING_PUNCTUATION) or token
    hash_fn = _hash_features if len(word) < 100 else _hash_features.__wrapped__
    return hash_fn(word.translate(_CHAR_CLASSES), _CUE_BY_WORD.get(word.lower()))


@lru_cache(maxsize=1 << 14)
def _hash_features(classes: str, cue: str | None) -> bytes:
    alphabet = "".join(sorted(set(classes)))
    features = (
        "outline " + _REPEATED_CHAR_PATTERN.sub(r"\1", classes),
        f"digits {min(classes.count('9'), 20)}",
        f"size {alphabet} {len(classes).bit_length()}",
        f"cue {cue}" if cue else f"alphabet {alphabet}",
    )
    return pack("<4H", *(1 + crc32(feature.encode()) % 0xFFFF for feature in features))


def _encode_token_records(chunk: str) -> bytes:
    records, prev_end = [], 0
    for token in _TOKEN_PATTERN.finditer(chunk):
        records += pack("<I", token.end() - prev_end), _token_shape(token[0])
        prev_end = token.end()
    return b"".join(records)


_transcribe = ChunkEncoder(_encode_token_records, _TOKEN_RECORD_DTYPE)
_LINE_BREAK_SHAPE = int.from_bytes(_token_shape("\n"), "little")


class _TokenBatch(NamedTuple):
    """A tokenized batch with one sequence per line. Token offsets include leading whitespace."""

    sequences: PackedSequences
    opens_line: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _tokenize(texts: Sequence[str], block_tokens: int | None = None) -> _TokenBatch:
    records, bounds = _transcribe(texts)
    shapes = records["shape"]
    text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))
    offsets = np.concatenate([[0], np.cumsum(records["advance"], dtype=np.int64)])
    base = offsets[bounds][text_idx]
    is_line_start = np.concatenate([[True], shapes == _LINE_BREAK_SHAPE])
    is_line_start[bounds] = True
    is_line_start = is_line_start[:-1]
    sequences = PackedSequences(shapes, is_line_start, block_tokens)
    return _TokenBatch(
        sequences, is_line_start, text_idx, offsets[:-1] - base, offsets[1:] - base
    )


@dataclass(frozen=True)
class Tagger:
    """Label 0 is no personal data; ``2k + 1`` begins ``kinds[k]``, and ``2k + 2`` continues it."""

    kinds: tuple[str, ...]
    crf: ChainCrf

    @classmethod
    def fit(cls, texts: Sequence[str], spans: Sequence[Iterable[Span]]) -> Self:
        """Train on fully annotated texts. A token that overlaps a span is labeled as part of it."""
        kinds = tuple(
            sorted({span.kind for text_spans in spans for span in text_spans})
        )
        tokens = _tokenize(texts)
        labels = np.zeros(len(tokens.text), np.intp)
        for text_idx, text_spans in enumerate(spans):
            first, last = np.searchsorted(tokens.text, [text_idx, text_idx + 1])
            for kind, start, end in text_spans:
                overlaps = (tokens.start[first:last] < end) & (
                    tokens.end[first:last] > start
                )
                token_indices = first + np.flatnonzero(overlaps)
                labels[token_indices] = 2 * kinds.index(kind) + 2
                labels[token_indices[:1]] -= 1
        return cls(kinds, ChainCrf.fit(tokens.sequences, labels, 2 * len(kinds) + 1))

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's predicted PII spans in order, excluding surrounding punctuation."""
        tokens = _tokenize(texts, BLOCK_TOKENS)
        scores = self.crf.scores(tokens.sequences)
        labels = self.crf.decode(tokens.sequences, scores)
        kind_ids = (labels - 1) // 2
        continues_span = (
            (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1)) & ~tokens.opens_line
        )
        first_tokens = np.flatnonzero((labels > 0) & ~continues_span)
        last_tokens = np.flatnonzero((labels > 0) & ~np.roll(continues_span, -1))
        predictions = [[] for _ in texts]
        line_starts = np.flatnonzero(tokens.sequences.opens)
        next_line = np.searchsorted(line_starts, first_tokens, "right")
        ctx_starts = np.maximum(
            first_tokens - _CONTEXT_TOKENS, line_starts[next_line - 1]
        )
        ctx_ends = np.minimum(last_tokens + 1 + _CONTEXT_TOKENS, line_starts[next_line])
        for first, last, ctx in zip(
            first_tokens, last_tokens, map(slice, ctx_starts, ctx_ends)
        ):
            ctx_scores = scores[:, tokens.sequences.place[ctx]]
            if self.crf.confidence(ctx_scores, labels[ctx]) < MIN_CONFIDENCE:
                continue
            text_idx = tokens.text[first]
            end = int(tokens.end[last])
            value = texts[text_idx][tokens.start[first] : end].lstrip(
                WHITE_SPACE + _SURROUNDING_PUNCTUATION
            )
            start = end - len(value)
            length = len(value.rstrip(WHITE_SPACE + _SURROUNDING_PUNCTUATION))
            if length:
                predictions[text_idx].append(
                    Span(self.kinds[kind_ids[first]], start, start + length)
                )
        return predictions
