"""Find license notices in documents by aligning them with templates.

A notice may be reworded, rewrapped or embedded in a long text. Every window that contains enough of
a template's words is aligned with that template, and the fraction of template words aligned is the
notice's coverage. Scanning runs map-side, without a shuffle.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import filterfalse
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfspark.llm.patience import align
from shelfspark.llm.workers import map_texts

MIN_COVERAGE = 0.75

# A version number such as 2.1 counts as one word.
_WORD_PATTERN = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")

_ASSIGNMENT_PATTERN = re.compile(r"""[\s"'*]*[:=]""")

# Equivalent spellings, normalized before matching.
_VERSION_PATTERN = re.compile(r"v?(\d+(?:\.[1-9])?)(?:\.0)?")
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}

# Maximum number of words, such as "or later", between a notice and a ``follows`` match.
_MAX_FOLLOWING_GAP = 2


@dataclass(frozen=True)
class Template:
    """A license notice template. Its ``key_words`` distinguish it from similar ones and must align.

    A full license is identified by its opening, given as ``text``, and its ``closing``. Other
    licenses mentioned between the two are not reported. If ``follows`` is set, the template only
    matches directly after another notice, like the second half of ``MIT OR Apache-2.0``. If
    ``is_field`` is set, as for ``License: MIT``, a match requires a colon or equals sign and allows
    no intervening words.
    """

    license: str
    category: str
    text: str
    key_words: str = ""
    closing: str = ""
    follows: bool = False
    is_field: bool = False

    @cached_property
    def words(self) -> list[str]:
        """The normalized words of the template text."""
        return list(map(_normalize_word, _WORD_PATTERN.findall(self.text)))

    @cached_property
    def counts(self) -> Counter[str]:
        """The number of occurrences of each normalized word."""
        return Counter(self.words)

    @cached_property
    def keys(self) -> frozenset[str]:
        """The normalized keywords."""
        return frozenset(map(_normalize_word, _WORD_PATTERN.findall(self.key_words)))


class Notice(NamedTuple):
    """A template match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    license: str
    category: str
    coverage: float
    start: int
    end: int


class _Match(NamedTuple):
    template: Template
    places: list[int]

    @property
    def merit(self) -> float:
        """The alignment score: +1 per aligned word, -1 per missing word, -0.5 per inserted word."""
        num_aligned = len(self.places)
        span_length = self.places[-1] - self.places[0] + 1
        return (
            num_aligned
            - (len(self.template.words) - num_aligned)
            - (span_length - num_aligned) / 2
        )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template],
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id`` and the ``notices`` from :func:`find_notices` for every row.

    Null and empty texts have no notices, and duplicate rows are preserved. There is no limit on
    text length. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")

    def scan_batch(texts: list[str]) -> list[list[Notice]]:
        return find_notices(texts, templates, min_coverage)

    fields = "license: string, category: string, coverage: double, start: bigint, end: bigint"
    notices = map_texts(docs_df.sparkSession, scan_batch, f"array<struct<{fields}>>")
    return docs_df.select("doc_id", notices.alias("notices"))


def find_notices(
    texts: Sequence[str],
    templates: Sequence[Template],
    min_coverage: float = MIN_COVERAGE,
) -> list[list[Notice]]:
    """Return the license notices in each text, ordered by position.

    Overlapping matches are resolved by alignment score, with ties broken by template order.
    """
    templates = [template for template in templates if template.words]
    vocabulary = {
        word for template in templates for word in template.words
    } | _CANONICAL_SPELLINGS.keys()
    results = []
    for text in texts:
        distinct_words = set(_WORD_PATTERN.findall(text.lower()))
        normalized_words = set(
            map(
                _normalize_word,
                [
                    *(distinct_words & vocabulary),
                    *filterfalse(str.isalpha, distinct_words),
                ],
            )
        )
        candidates = [
            template
            for template in templates
            if template.keys <= normalized_words
            and sum(map(template.counts.get, template.counts.keys() & normalized_words))
            >= min_coverage * len(template.words)
        ]
        has_standalone = not all(template.follows for template in candidates)
        results.append(
            _find_notices_in_text(text, candidates, min_coverage)
            if has_standalone
            else []
        )
    return results


def _find_notices_in_text(
    text: str, templates: Sequence[Template], min_coverage: float
) -> list[Notice]:
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    words = [_normalize_word(text[start:end]) for start, end in spans]
    matches = [
        match
        for template in templates
        for match in _find_template_matches(words, template, min_coverage)
    ]
    best_matches, covered = [], bytearray(len(words))
    for match in sorted(
        matches, key=lambda match: (match.template.follows, -match.merit)
    ):
        first, last = match.places[0], match.places[-1]
        if match.template.is_field and not _is_metadata_field(
            text, spans[first : last + 1], match
        ):
            continue
        if not any(covered[first : last + 1]):
            covered[first : last + 1] = b"\1" * (last + 1 - first)
            best_matches.append(match)

    @cache
    def find_closing_ends(closing: str) -> list[int]:
        # Require the first and last words: without "end", the phrase "end of terms and conditions"
        # would match throughout a license.
        boundary_words = " ".join(closing.split()[:1] + closing.split()[-1:])
        closing_matches = _find_template_matches(
            words, Template("", "", closing, boundary_words), min_coverage
        )
        return sorted(match.places[-1] for match in closing_matches)

    notices, last_end = [], -1
    for template, positions in sorted(best_matches, key=lambda match: match.places[0]):
        gap = positions[0] - last_end - 1
        if gap < 0 or template.follows and not (notices and gap <= _MAX_FOLLOWING_GAP):
            continue
        closing_ends = find_closing_ends(template.closing)
        next_index = bisect_right(closing_ends, positions[-1])
        last_end = (
            closing_ends[next_index]
            if next_index < len(closing_ends)
            else positions[-1]
        )
        coverage = len(positions) / len(template.words)
        start, end = spans[positions[0]][0], spans[last_end][1]
        notices.append(
            Notice(template.license, template.category, coverage, start, end)
        )
    return notices


def _is_metadata_field(text: str, spans: list[tuple[int, int]], match: _Match) -> bool:
    separator_match = _ASSIGNMENT_PATTERN.match(text, spans[0][1])
    return bool(separator_match) and len(spans) == len(match.places)


def _find_template_matches(
    words: list[str], template: Template, min_coverage: float
) -> Iterator[_Match]:
    """Yield matches from roughly template-sized windows, where words can be unique anchors."""
    length = len(template.words)
    min_words = min_coverage * length
    for window_size in (length, length + length // 4 + 4):
        for start in _find_candidate_windows(
            words, template.counts, window_size, min_words
        ):
            pairs = align(words[start : start + window_size], template.words)
            if len(pairs) >= min_words and template.keys <= {
                template.words[j] for _, j in pairs
            }:
                yield _Match(template, [start + i for i, _ in pairs])


def _find_candidate_windows(
    words: list[str], template_counts: Counter[str], window_size: int, min_words: float
) -> Iterator[int]:
    """Yield offsets of windows that start with a template word and contain enough, in any order."""
    positions = [
        position for position, word in enumerate(words) if word in template_counts
    ]
    missing_counts = dict(template_counts)
    overlap = 0
    right = 0
    for start in positions:
        while right < len(positions) and positions[right] < start + window_size:
            word = words[positions[right]]
            overlap += missing_counts[word] > 0
            missing_counts[word] -= 1
            right += 1
        if overlap >= min_words:
            yield start
        missing_counts[words[start]] += 1
        overlap -= missing_counts[words[start]] > 0


def _normalize_word(word: str) -> str:
    word = word.lower()
    if not word.isalpha() and (version := _VERSION_PATTERN.fullmatch(word)):
        return version[1]
    return _CANONICAL_SPELLINGS.get(word, word)
