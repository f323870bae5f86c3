"""Exact token counts of every prefix of a text, for byte-level BPE.

Truncating a text changes the merges at its end, so a prefix's token count cannot be derived from
the full text's tokens, and a longer prefix may even have fewer tokens. Dynamic programming computes
all counts in one pass. Dropping a prefix's last token leaves the encoding of a shorter prefix, so

    count[end] = count[end - length of the last token] + 1.

The last token starts as the new byte and is extended by merging leftwards. The candidates are the
successively longer tokens that ended the preceding prefix as its merges were applied. The new token
merges with the first candidate for which that merge outranks the one that consumed the candidate.
"""

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import accumulate
from operator import sub

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

from shelfspark.errors import InputError
from shelfspark.llm.transcription import WHITE_SPACE, ChunkEncoder
from shelfspark.llm.vocabulary import byte_symbols

# Byte-level pre-tokenization pattern. BPE merges are applied to each pre-token separately.
_PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Each is a single pre-token, but splits after the apostrophe when truncated to its first letter.
_LONG_CONTRACTIONS = frozenset(("'re", "'ve", "'ll"))

_WHITESPACE_RUN_PATTERN = re.compile(f"[{WHITE_SPACE}]{{2,}}")

_NO_MERGE_RANK = 1 << 29


class PrefixCounter:
    """Counts the tokens of all prefixes, given the JSON definition of a byte-level BPE."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        self._index_merges(config["model"]["merges"])
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._library_split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._steps = ChunkEncoder(self._chunk_steps, np.int16)

    def _index_merges(self, merges: list) -> None:
        """Assign token IDs from 0: first to bytes, then to merged tokens in merge order."""
        token_ids = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self._length = [1] * len(token_ids)
        # Per token: a map from left token ID to merged token ID.
        self._merged_with = [{} for _ in token_ids]
        # Per token: its successive suffix tokens, each paired with the merge that consumed it.
        self._ends = [((byte, _NO_MERGE_RANK),) for byte in token_ids.values()]
        for token, merge in enumerate(merges, len(token_ids)):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise InputError(
                    "every merge must make a new token from two earlier ones"
                )
            token_ids[left + right] = token
            self._length.append(len(left + right))
            self._merged_with[token_ids[right]][token_ids[left]] = token
            self._merged_with.append({})
            suffixes = self._ends[token_ids[right]][:-1]
            self._ends.append(
                (*suffixes, (token_ids[right], token), (token, _NO_MERGE_RANK))
            )

    def counts(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield, per text, the token count of ``text[:i]`` for each ``i`` from 0 to its length."""
        spans = [list(self._ordinary_stretches(text)) for text in texts]
        segments = [
            text[start:stop]
            for text, text_spans in zip(texts, spans)
            for start, stop, _ in text_spans
        ]
        deltas = iter(self._steps(segments).per_text())
        for text, text_spans in zip(texts, spans):
            counts = np.zeros(len(text) + 1, np.int32)
            for start, stop, special_start in text_spans:
                counts[start + 1 : stop + 1] = counts[start] + next(deltas).cumsum(
                    dtype=np.int32
                )
                if special_start is not None:
                    counts[stop + 1] = counts[special_start] + 1
            yield counts

    def _ordinary_stretches(self, text: str) -> Iterator[tuple[int, int, int | None]]:
        """Yield plain-text spans. A special token counts as plain text until its last character."""
        start = 0
        for special in self._special.finditer(text):
            yield start, special.end() - 1, special.start()
            start = special.end()
        yield start, len(text), None

    def _chunk_steps(self, chunk: str) -> bytes:
        """Return the token count delta for each character of a chunk, packed as int16."""
        is_plain_word = chunk.removeprefix(" ").isalpha()
        counts = (
            self._piece_counts(chunk, 0) if is_plain_word else self._chunk_counts(chunk)
        )
        return array("h", list(map(sub, counts[1:], counts))).tobytes()

    def _chunk_counts(self, chunk: str) -> list[int]:
        counts = [0]
        for pretoken in self._pieces(chunk):
            base_count = counts[-1]
            counts[-1:] = self._piece_counts(pretoken, base_count)
            if pretoken in _LONG_CONTRACTIONS:
                counts[-2] = base_count + 2
        for run in _WHITESPACE_RUN_PATTERN.finditer(chunk):
            # The last space attaches to the next word; without that word, the run is one pre-token.
            counts[run.start() : run.end() + 1] = self._piece_counts(
                run[0], counts[run.start()]
            )
        return counts

    def _pieces(self, chunk: str) -> list[str]:
        if chunk.lstrip().isprintable():
            return _PRETOKEN_PATTERN.findall(chunk)
        # Regex engines disagree on new Unicode characters, so use the slower library pre-tokenizer.
        return [chunk[start:end] for _, (start, end) in self._library_split(chunk)]

    def _piece_counts(self, pretoken: str, base_count: int) -> list[int]:
        """Return ``base_count`` plus each prefix's token count, starting with the empty prefix."""
        lengths = self._length
        merge_table = self._merged_with
        suffix_table = self._ends
        suffixes, counts = [()], [base_count]
        for start, token in enumerate(pretoken.encode()):
            while True:
                left_merges = merge_table[token]
                for left, replaced_by in suffixes[start]:
                    if left in left_merges and left_merges[left] < replaced_by:
                        token = left_merges[left]
                        start -= lengths[left]
                        break
                else:
                    break
            suffixes.append(suffix_table[token])
            counts.append(counts[start] + 1)
        if pretoken.isascii():
            return counts
        return [
            counts[end]
            for end in accumulate(map(len, map(str.encode, pretoken)), initial=0)
        ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        or not model["vocab"].keys() >= set(byte_symbols())
    ):
        raise InputError(
            "prefix counts need a plain byte-level BPE without a normalizer"
        )
