"""Encode batches of texts with a ``tokenizers`` definition."""

import codecs
import json
import re
from collections.abc import Iterator, Sequence
from struct import pack

import numpy as np
import regex

from shelfspark.llm.transcription import ChunkEncoder
from shelfspark.llm.vocabulary import byte_symbols, parse_tokenizer

# Token IDs are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_BYTES = 4

# Config of a tokenizer that lowercases, drops whitespace and applies BPE to each word separately.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKEN_PATTERN.pattern},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|/]+>")

# Printable Latin text without "<", which could start a special token. Such text is already in NFC,
# and Python lowercases and splits it exactly as ``tokenizers`` does.
_PLAIN_LATIN_PATTERN = re.compile(r"[!-;=-~\xa1-\N{LATIN SMALL LETTER Y WITH STROKE}]+")


def serialize_token_ids(ids: Sequence[int]) -> bytes:
    """Serialize token IDs as little-endian uint32 values."""
    return pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encode texts to the same token IDs as ``tokenizers``, without adding special tokens.

    If the definition guarantees that words are tokenized independently, each distinct word is
    encoded only once, and plain words go directly to the BPE model. Otherwise, texts are encoded
    whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = parse_tokenizer(definition)
        self._by_word = None
        config = json.loads(definition)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
        added_tokens_supported = all(
            not token["normalized"]
            and _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        if (normalizers, pre_tokenizers) == (
            _WORD_NORMALIZERS,
            _WORD_PRE_TOKENIZERS,
        ) and added_tokens_supported:
            self._normalize = self._tokenizer.normalizer.normalize_str
            self._merge = self._tokenizer.model.tokenize
            self._symbols = "".join(byte_symbols())
            self._by_word = ChunkEncoder(self._encode_word, np.uint8)

    def __call__(self, texts: Sequence[str]) -> Iterator[bytes]:
        if self._by_word:
            return map(bytes, self._by_word(texts).per_text())
        return map(self._encode, texts)

    def _encode(self, text: str) -> bytes:
        return serialize_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _encode_word(self, chunk: str) -> bytes:
        chunk = chunk.lstrip(" \n")
        if _PLAIN_LATIN_PATTERN.fullmatch(chunk):
            word = chunk.lower()
            if not word.isalpha():
                return b"".join(
                    map(self._encode_piece, _PRETOKEN_PATTERN.findall(word))
                )
        elif not (word := self._normalize(chunk)).isalpha():
            return self._encode(chunk)
        return self._encode_piece(word)

    def _encode_piece(self, pretoken: str) -> bytes:
        if not pretoken.isascii():
            pretoken, _ = codecs.charmap_decode(
                pretoken.encode(), "strict", self._symbols
            )
        return serialize_token_ids([token.id for token in self._merge(pretoken)])
