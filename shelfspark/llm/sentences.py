"""Split texts into sentences and match n-gram cues: words, character n-grams and word bigrams.

A sentence is encoded as normalized words with boundary markers, as in ``<shut><up><now>``. A *cue*
is a substring of that encoding, such as ``<shut``, ``<now>`` or ``<shut><up>``.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from heapq import nlargest
from itertools import chain, pairwise
from math import log
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex

from shelfspark.llm.transcription import ChunkEncoder

# Character n-grams, including boundary markers, let a cue match inflections and compounds.
CHAR_NGRAM_LENGTHS = range(4, 9)

# A cue's minimum document frequency in positive texts, and its minimum odds versus negative texts.
MIN_DOC_FREQUENCY = 2
MIN_ODDS = 3

# Maximum number of cues to select. The same limit applies separately to their exceptions.
MAX_CUES = 4_000

# A sentence ends at a line break or at terminal punctuation not directly followed by a word. One
# that runs on for 400 characters is split after the current word.
_SENTENCE_PATTERN = re.compile(
    r"(?=\S)(?:[^\r\n.!?。！？]{0,399}+[.!?](?=\S)){0,16}+"
    r"[^\r\n.!?。！？]{0,400}+[^\s。！？]*+[。！？]*"
)

# Scripts without spaces are tokenized per character. Symbols may replace letters inside a word.
_WORD_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
    r"|(?:[\w--[_\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]]++|(?<=\w)[@$*]+(?=\w))+",
    regex.V1,
)

# Digits and symbols substituted for letters to evade filters.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")

_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
_MARKED_WORD_PATTERN = re.compile("<[^>]*>")


class SentenceBatch(NamedTuple):
    """The normalized sentences of a batch of texts, concatenated as UTF-8 in ``spelling``.

    ``starts[i]`` is the byte offset of sentence ``i``, and ``bounds[j]`` is the index of the first
    sentence of text ``j``. Both arrays include a final end offset.
    """

    spelling: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of the text that contains each sentence."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def marked_words(self, text_index: int) -> list[str]:
        """Return the words of one text, including their boundary markers."""
        start, stop = self.starts[self.bounds[text_index : text_index + 2]]
        return _MARKED_WORD_PATTERN.findall(self.spelling[start:stop].decode())


def find_sentence_spans(text: str) -> list[tuple[int, int]]:
    """Return each sentence's ``(start, end)`` in code points. Gaps contain only whitespace."""
    return [match.span() for match in _SENTENCE_PATTERN.finditer(text)]


def split_sentences(texts: Sequence[str]) -> SentenceBatch:
    """Split each text as in :func:`find_sentence_spans` and encode the sentences as a batch."""
    sentences_per_text = list(map(_SENTENCE_PATTERN.findall, texts))
    encoded, starts = _get_transcriber()(list(chain.from_iterable(sentences_per_text)))
    return SentenceBatch(
        encoded.tobytes(), starts, np.cumsum([0, *map(len, sentences_per_text)])
    )


def normalize_text(text: str) -> str:
    """Normalize case, Unicode form, leetspeak and repeated characters, and mark word boundaries."""
    words = _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())
    normalized = (
        word if word.isdigit() else word.translate(_LEETSPEAK_TABLE) for word in words
    )
    return _REPEATED_CHAR_PATTERN.sub(r"\1", "".join(map("<{}>".format, normalized)))


class CueMatcher:
    """Finds all occurrences of multiple cues in one pass using an Aho-Corasick automaton."""

    def __init__(self, cues: Sequence[str]):
        self._sizes = np.array([len(cue.encode()) for cue in cues], np.int64)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for cue_index, cue in enumerate(cues):
            self._automaton.add_word(cue.encode().decode("latin-1"), cue_index)
        self._automaton.make_automaton()

    def in_spelling(self, encoded: bytes) -> Iterable[tuple[int, int]]:
        """Return the inclusive end byte offset and the cue index of each match."""
        return (
            self._automaton.iter(encoded.decode("latin-1")) if len(self._sizes) else ()
        )

    def in_sentences(self, sentences: SentenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and cue indices of matches that do not cross a sentence boundary."""
        matches = chain.from_iterable(self.in_spelling(sentences.spelling))
        end_offsets, cue_indices = np.fromiter(matches, np.int64).reshape(-1, 2).T
        sentence_indices = np.searchsorted(sentences.starts, end_offsets, "right") - 1
        in_bounds = (
            end_offsets + 1 - self._sizes[cue_indices]
            >= sentences.starts[sentence_indices]
        )
        return sentence_indices[in_bounds], cue_indices[in_bounds]


def select_cues(sentences: SentenceBatch, is_positive: np.ndarray) -> list[str]:
    """Select the cues most overrepresented in positive texts, plus their most frequent exceptions.

    An exception is a word or bigram from the negative texts that contains a selected cue. Giving it
    its own weight lets the model avoid false positives on harmless words that resemble toxic ones.
    """
    pos_freqs, neg_freqs = (
        _count_doc_frequencies(sentences, mask) for mask in (is_positive, ~is_positive)
    )
    pos_cue_counts = Counter()
    for term, doc_freq in pos_freqs.items():
        for cue in _generate_candidate_cues(term):
            pos_cue_counts[cue] += doc_freq
    pos_cue_counts = {
        cue: count
        for cue, count in pos_cue_counts.items()
        if count >= MIN_DOC_FREQUENCY
    }
    neg_cue_counts = Counter()
    for term, doc_freq in neg_freqs.items():
        for cue in filter(pos_cue_counts.__contains__, _generate_candidate_cues(term)):
            neg_cue_counts[cue] += doc_freq
    pos_share = pos_freqs.total() / max(pos_freqs.total() + neg_freqs.total(), 1)

    def is_discriminative(cue: str) -> bool:
        return (
            pos_cue_counts[cue] * (1 - pos_share)
            >= MIN_ODDS * neg_cue_counts[cue] * pos_share
        )

    def score_cue(cue: str) -> tuple[float, str]:
        observed = pos_cue_counts[cue]
        expected = (pos_cue_counts[cue] + neg_cue_counts[cue]) * pos_share
        return observed * log(observed / expected) - observed + expected, cue

    cues = nlargest(MAX_CUES, filter(is_discriminative, pos_cue_counts), score_cue)
    matcher = CueMatcher(cues)
    false_positives = (
        (doc_freq, term)
        for term, doc_freq in neg_freqs.items()
        if doc_freq >= MIN_DOC_FREQUENCY and any(matcher.in_spelling(term.encode()))
    )
    return sorted({*cues, *(term for _, term in nlargest(MAX_CUES, false_positives))})


def _count_doc_frequencies(sentences: SentenceBatch, text_mask: np.ndarray) -> Counter:
    """Count document frequencies of all words and of frequent bigrams in the selected texts."""
    doc_freqs, bigram_freqs = Counter(), Counter()
    for text_index in np.flatnonzero(text_mask):
        words = sentences.marked_words(text_index)
        doc_freqs.update(set(words))
        bigram_freqs.update(set(map("".join, pairwise(words))))
    doc_freqs.update(
        {
            bigram: count
            for bigram, count in bigram_freqs.items()
            if count >= MIN_DOC_FREQUENCY
        }
    )
    return doc_freqs


def _generate_candidate_cues(term: str) -> set[str]:
    lengths = () if "><" in term else CHAR_NGRAM_LENGTHS
    return {term, *(term[i : i + n] for n in lengths for i in range(len(term) - n + 1))}


@cache
def _get_transcriber() -> ChunkEncoder:
    return ChunkEncoder(lambda chunk: normalize_text(chunk).encode(), np.uint8)
