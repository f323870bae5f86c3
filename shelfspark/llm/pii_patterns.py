"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, using leftmost non-overlapping matches. A match that fails
validation is dropped without retrying a shorter one.
"""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _has_valid_octets(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and validator for each PII kind. The optional domain and the lookbehind do not affect
# results: they prevent a long run of letters or digits from being rescanned at every character.
_PII_PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1] is not None,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _has_valid_octets),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_PII_PATTERNS)

# Line prefilter: every valid match contains "@" or a digit and never crosses a line break.
_CANDIDATE_PATTERN = re.compile(r"[@0-9][^\n]*")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, ordered by kind as in :data:`PATTERN_KINDS`, then start."""
    candidate_lines = [
        (text.rfind("\n", 0, candidate.start()) + 1, candidate.end())
        for candidate in _CANDIDATE_PATTERN.finditer(text)
    ]
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
        for start, end in candidate_lines
        for match in pattern.finditer(text, start, end)
        if is_valid(match)
    ]
