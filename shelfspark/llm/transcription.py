"""Encode texts as numeric arrays word by word, encoding each distinct word only once.

Most words in a corpus are duplicates. Arrow dictionary-encodes each batch and gathers the results
back in text order, so Python runs once per new word rather than once per occurrence.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from weakref import WeakValueDictionary

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Per-worker cache limits, about 150 MB in total. They do not affect results.
MAX_CACHED_WORDS = 1_200_000
MAX_CACHED_WORD_BYTES = 32


def _build_byte_mask(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_IS_PERIOD_OR_COMMA = _build_byte_mask(".,")
_IS_LETTER = _build_byte_mask("".join(filter(str.isalpha, map(chr, range(128)))))
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(
    np.arange(1 << 16), [int.from_bytes(space.encode()[-2:]) for space in WHITE_SPACE]
)


class EncodedTexts(NamedTuple):
    """Concatenated encodings of a batch of texts. Text ``i`` starts at offset ``bounds[i]``."""

    values: np.ndarray
    bounds: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        """Split the values into one array per text."""
        return np.split(self.values, self.bounds[1:])[:-1]


class ChunkEncoder:
    """Encodes texts chunk by chunk with ``encode_chunk``, which returns numbers packed as bytes.

    A chunk ends where a word is followed by ASCII whitespace, so it is usually one word with its
    leading space. A period or comma between a letter and a space is a separate chunk.
    """

    def __init__(self, encode_chunk: Callable[[str], bytes], dtype: DTypeLike):
        self._memo = _ChunkCache(encode_chunk)
        self._dtype = np.dtype(dtype)

    def __call__(self, texts: Sequence[str]) -> EncodedTexts:
        data, text_offsets = _get_bytes_and_offsets(pa.array(texts, pa.large_string()))
        chunk_starts = _find_chunk_starts(data)
        chunk_starts[text_offsets] = True
        chunk_starts = np.flatnonzero(chunk_starts)
        buffers = [None, pa.py_buffer(chunk_starts), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_starts) - 1, buffers
        )
        chunks = chunks.dictionary_encode()
        self._memo.make_room()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded_chunks = pa.array(
            list(map(self._memo.__getitem__, distinct_chunks)), pa.large_binary()
        )
        values, encoded_offsets = _get_bytes_and_offsets(
            encoded_chunks.take(chunks.indices)
        )
        bounds = (
            encoded_offsets[np.searchsorted(chunk_starts, text_offsets)]
            // self._dtype.itemsize
        )
        return EncodedTexts(values.view(self._dtype), bounds)


class _ChunkCache(dict[bytes, bytes]):
    """Cache of encoded chunks.

    Workers are reused across operators, so all caches in a worker share one size limit.
    """

    _all = WeakValueDictionary()

    def __init__(self, encode_chunk: Callable[[str], bytes]):
        self._spell = encode_chunk
        self._all[id(self)] = self

    def __missing__(self, chunk: bytes) -> bytes:
        encoded = self._spell(chunk.decode())
        if len(chunk) <= MAX_CACHED_WORD_BYTES:
            self[chunk] = encoded
        return encoded

    def make_room(self) -> None:
        """Clear caches, this one last, until their combined size is below the limit."""
        caches = sorted(self._all.values(), key=lambda cache: cache is self)
        for cache in caches:
            if sum(map(len, caches)) >= MAX_CACHED_WORDS:
                cache.clear()


def forget_words() -> None:
    """Clear the cache of every :class:`ChunkEncoder` in this process."""
    for cache in list(_ChunkCache._all.values()):
        cache.clear()


def _find_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of chunk starts, with one entry per UTF-8 byte plus one for the end offset."""
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    word_ends = np.flatnonzero(is_start[2:]) + 2
    last_byte = data[word_ends - 1]
    prev_byte = data[word_ends - 2]
    is_start[
        word_ends[
            _IS_MULTIBYTE_SPACE_SUFFIX[prev_byte.astype(np.intp) << 8 | last_byte]
        ]
    ] = False
    is_start[word_ends[_IS_PERIOD_OR_COMMA[last_byte] & _IS_LETTER[prev_byte]] - 1] = (
        True
    )
    return is_start


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets, including the end, of an unsliced Arrow large-string array."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(strings) + 1)
    return np.frombuffer(data_buffer or b"", np.uint8, offsets[-1]), offsets
