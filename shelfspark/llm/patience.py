"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

type Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs ``(i, j)`` with ``text[i] == template[j]``, increasing in both indices.

    Words that occur exactly once in each sequence are candidate anchors, and their longest common
    subsequence is kept. Each gap between anchors is then aligned in the same way, since a word that
    repeats overall may be unique within a gap. Equal words adjacent to an aligned pair are aligned
    even if they are not unique.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        left, right = gaps.pop()
        for end, trim_slice, is_anchored in (
            (0, slice(1, None), left.start > 0),
            (-1, slice(-1), left.stop < len(text)),
        ):
            while (
                is_anchored
                and left
                and right
                and text[left[end]] == template[right[end]]
            ):
                pairs.append((left[end], right[end]))
                left, right = left[trim_slice], right[trim_slice]
        template_positions = _unique_word_positions(template, right)
        text_positions = (
            _unique_word_positions(text, left) if template_positions else {}
        )
        anchors = longest_increasing_subsequence(
            [
                (i, template_positions[word])
                for word, i in text_positions.items()
                if word in template_positions
            ]
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(i + 1, next_i), range(j + 1, next_j))
                for (i, j), (next_i, next_j) in pairwise(boundaries)
                if next_i > i + 1 and next_j > j + 1
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    position_by_word = {}
    for position in positions:
        position_by_word[words[position]] = (
            None if words[position] in position_by_word else position
        )
    return {
        word: position
        for word, position in position_by_word.items()
        if position is not None
    }
