"""Manage the caches that a Python worker retains between tasks.

Spark reuses workers for the lifetime of the application, and their memory counts against the
executor's. Each worker therefore keeps only the caches of the operator it ran most recently.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa

from shelfspark.llm.transcription import forget_words

_cache_clear_callbacks: list[Callable[[], None]] = [forget_words]


def cached_per_operator[T](build: Callable[[str], T]) -> Callable[[str], T]:
    """Cache a function's most recent result until the worker switches to another operator."""
    cached = lru_cache(maxsize=1)(build)
    _cache_clear_callbacks.append(cached.cache_clear)
    return cached


@contextmanager
def serving(operator: Hashable) -> Iterator[None]:
    """Clear other operators' caches before a task, and release unused memory after it."""
    _switch_operator(operator)
    try:
        yield
    finally:
        _release_free_memory()


@lru_cache(maxsize=1)
def _switch_operator(operator: Hashable) -> None:
    for clear_cache in _cache_clear_callbacks:
        clear_cache()
    # A tokenizer and its cache form a reference cycle.
    gc.collect()
    _release_free_memory()


def _release_free_memory() -> None:
    """Return freed memory to the OS, since Arrow and libc cannot reuse what the other retains."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
