"""Vectorized range minimum queries using a sparse table.

Based on Bender and Farach-Colton, "The LCA problem revisited" (LATIN 2000).
"""

import numpy as np


class RangeMinimum:
    """Sparse table whose entry ``[k, i]`` is the minimum of ``values[i : i + 2 ** k]``."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        # Out-of-bounds ranges hold the minimum int64 as a sentinel, so searches never select them.
        shape = (self._size.bit_length(), self._size + 1)
        self._table = np.full(shape, np.iinfo(np.int64).min)
        minima = values
        for level, row in enumerate(self._table):
            row[: len(minima)] = minima
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])

    def minimum(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``values[start:stop]``. Ranges must be non-empty."""
        level = np.frexp(stop - start)[1] - 1
        return np.minimum(
            self._table[level, start], self._table[level, stop - (1 << level)]
        )

    def reach_right(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Binary search for the largest ``stop`` with all ``values[start:stop] >= threshold``."""
        stop = start.copy()
        for level in reversed(range(len(self._table))):
            stop[self._table[level, stop] >= threshold] += 1 << level
        return stop

    def reach_left(self, stop: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Binary search for the smallest ``start`` with all ``values[start:stop] >= threshold``."""
        start = stop.copy()
        for level in reversed(range(len(self._table))):
            candidate_start = np.where(
                start >= 1 << level, start - (1 << level), self._size
            )
            start[self._table[level, candidate_start] >= threshold] -= 1 << level
        return start
