"""Retrieve all entries of an inverted index whose score meets a threshold, using block-max WAND.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011), with
blocks aligned by entry ID across all posting lists (Dimopoulos et al., WSDM 2013). A block is
skipped if the sum of its terms' max weights is below the threshold. In the remaining blocks, each
term has a cursor. The pivot is the first entry at which the cursors' cumulative max weight reaches
the threshold, and only pivots are scored. These steps are vectorized over all queries in a batch.

Stop words occur in nearly every block, so even summing their max weights would be linear in the
index size. Each entry's most frequent terms therefore share one upper bound per block, and only the
posting lists of its other, *essential* terms are scanned. Frequent terms are looked up only in the
few candidate blocks left after pruning.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfspark.llm.workers import expand_ranges, slice_by_size

BLOCK_ENTRIES = 8

# Queries are searched in batches of about this many cursors to bound memory usage.
_CURSORS_PER_SEARCH = 1 << 17

# Max total weight of an entry's non-essential terms, relative to the threshold. Only affects speed.
_NON_ESSENTIAL_FRACTION = 0.5

# Added to upper bounds so that rounding error cannot push them below the actual score.
_ROUNDING_TOLERANCE = 1e-9


class _EssentialTerms(NamedTuple):
    """Essential terms in CSR layout: term ``t``'s ``blocks`` and ``maxima`` start at ``first[t]``.

    ``slack`` is the per-block upper bound on what non-essential terms add to an entry's score.
    """

    first: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    slack: np.ndarray


class BlockMaxIndex:
    """An inverted index over zero-based term and entry IDs, with a positive weight per posting."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        block, offset = np.divmod(entries.astype(np.int64), BLOCK_ENTRIES)
        self._block_count = int(block.max()) + 1
        # A run is the segment of one term's posting list that falls within one block.
        run_keys, run_idx = np.unique(
            terms * np.int64(self._block_count) + block, return_inverse=True
        )
        self._runs, self._essentials = run_keys, {}
        self._weights = np.zeros((len(run_keys), BLOCK_ENTRIES), np.float32)
        self._weights[run_idx, offset] = weights
        self._run_max = self._weights.max(axis=1).astype(np.float64)
        # Seek table: each run's first posting at or after an offset, or BLOCK_ENTRIES if none.
        seek = np.full((len(run_keys), BLOCK_ENTRIES + 1), BLOCK_ENTRIES, np.uint8)
        seek[run_idx, offset] = offset
        self._seek = np.minimum.accumulate(seek[:, ::-1], axis=1)[:, ::-1].copy()

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, entry, score)`` with a score of at least a positive ``threshold``.

        The score is the total weight of the terms shared by the query and the entry. ``queries``
        and ``terms`` are parallel arrays of query-term pairs; duplicate pairs count once.
        """
        pairs = np.sort(queries.astype(np.int64) << 32 | terms)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        is_query_start = np.diff(queries, prepend=-1) > 0
        query_offsets = np.append(np.flatnonzero(is_query_start), len(pairs))
        query_rank = np.cumsum(is_query_start) - 1
        if threshold not in self._essentials:
            self._essentials[threshold] = self._find_essentials(
                _NON_ESSENTIAL_FRACTION * threshold
            )
        term_offsets, blocks, maxima, slack = self._essentials[threshold]
        lengths = term_offsets[terms + 1] - term_offsets[terms]
        cursor_counts = np.bincount(query_rank, lengths).astype(np.int64)
        candidates = [np.empty(0, np.int64)]
        for batch in slice_by_size(
            cursor_counts + self._block_count, _CURSORS_PER_SEARCH
        ):
            pair_slice = slice(query_offsets[batch.start], query_offsets[batch.stop])
            pair_idx, run_idx = expand_ranges(
                term_offsets[terms[pair_slice]], lengths[pair_slice]
            )
            visit_idx = ((query_rank[pair_slice] - batch.start) * self._block_count)[
                pair_idx
            ] + blocks[run_idx]
            upper_bounds = np.bincount(
                visit_idx,
                maxima[run_idx],
                (batch.stop - batch.start) * self._block_count,
            )
            is_candidate = (
                upper_bounds.reshape(-1, self._block_count)
                >= threshold - _ROUNDING_TOLERANCE - slack
            )
            candidates.append(
                batch.start * self._block_count + np.flatnonzero(is_candidate)
            )

        query_idx, block_idx = np.divmod(np.concatenate(candidates), self._block_count)
        query_sizes = np.diff(query_offsets)[query_idx]
        for batch in slice_by_size(query_sizes, _CURSORS_PER_SEARCH):
            visit_idx, pair_idx = expand_ranges(
                query_offsets[query_idx[batch]], query_sizes[batch]
            )
            run_keys = terms[pair_idx] * self._block_count + block_idx[batch][visit_idx]
            run_idx = np.searchsorted(self._runs, run_keys) % len(self._runs)
            has_run = self._runs[run_idx] == run_keys
            visits = np.arange(batch.start, batch.stop)
            for hits, offsets, scores in self._walk(
                visits, visit_idx[has_run], run_idx[has_run], threshold
            ):
                query_ids = queries[query_offsets[query_idx[hits]]]
                entry_ids = block_idx[hits] * BLOCK_ENTRIES + offsets
                yield from zip(query_ids.tolist(), entry_ids.tolist(), scores.tolist())

    def _find_essentials(self, weight_budget: float) -> _EssentialTerms:
        """Index essential terms, excluding each entry's most frequent up to ``weight_budget``."""
        run_idx, offset = self._weights.nonzero()
        run_term, run_block = np.divmod(self._runs, self._block_count)
        doc_freq = np.bincount(run_term[run_idx])
        order = np.lexsort(
            (-doc_freq[run_term[run_idx]], run_block[run_idx] * BLOCK_ENTRIES + offset)
        )
        run_idx, offset = run_idx[order], offset[order]
        entry_ids = run_block[run_idx] * BLOCK_ENTRIES + offset
        weights = self._weights[run_idx, offset]
        cum_weights = np.cumsum(weights, dtype=np.float64)
        is_essential = (
            cum_weights - (cum_weights - weights)[np.searchsorted(entry_ids, entry_ids)]
            > weight_budget
        )

        non_essential_weights = np.bincount(
            entry_ids, weights * ~is_essential, self._block_count * BLOCK_ENTRIES
        )
        maxima = np.zeros(len(self._runs), np.float32)
        np.maximum.at(maxima, run_idx[is_essential], weights[is_essential])
        essential_runs = np.flatnonzero(maxima)
        return _EssentialTerms(
            np.searchsorted(run_term[essential_runs], np.arange(len(doc_freq) + 1)),
            run_block[essential_runs],
            maxima[essential_runs].astype(np.float64),
            non_essential_weights.reshape(-1, BLOCK_ENTRIES).max(axis=1),
        )

    def _walk(
        self,
        visits: np.ndarray,
        visit_idx: np.ndarray,
        run_idx: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND on each visit (a query-block pair). Each cursor scans one run for one visit."""
        is_active = (
            np.bincount(visit_idx, self._run_max[run_idx], len(visits)) >= threshold
        )
        visits, pivot, visit_idx, run_idx = _compact_visits(
            is_active, visits, np.full(len(is_active), -1), visit_idx, run_idx
        )
        while len(visits):
            cursor_offsets = self._seek[run_idx, pivot[visit_idx] + 1]
            width = BLOCK_ENTRIES + 1
            maxima = np.bincount(
                visit_idx * width + cursor_offsets,
                self._run_max[run_idx],
                len(visits) * width,
            )
            upper_bounds = maxima.reshape(-1, width)[:, :BLOCK_ENTRIES].cumsum(axis=1)
            pivot = (upper_bounds < threshold).sum(axis=1)
            visits, pivot, visit_idx, run_idx = _compact_visits(
                pivot < BLOCK_ENTRIES, visits, pivot, visit_idx, run_idx
            )
            scores = np.bincount(
                visit_idx, self._weights[run_idx, pivot[visit_idx]], len(visits)
            )
            hits = np.flatnonzero(scores >= threshold)
            yield visits[hits], pivot[hits], scores[hits]


def _compact_visits(
    is_active: np.ndarray,
    visits: np.ndarray,
    pivot: np.ndarray,
    visit_idx: np.ndarray,
    run_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Drop inactive visits and their cursors, and reindex the rest."""
    cursors = np.flatnonzero(is_active[visit_idx])
    return (
        visits[is_active],
        pivot[is_active],
        (np.cumsum(is_active) - 1)[visit_idx[cursors]],
        run_idx[cursors],
    )
