"""Exact top-k retrieval within one index segment, using best-first search over document intervals.

Each posting list has a sparse table for range-maximum queries on its impacts. Summing these maxima
over a query's terms gives an upper bound on the score of any document in an interval. Intervals
with the highest bounds are split at their highest-impact document, which is scored exactly, until
no remaining interval can contribute to the top k. All queries in a block are processed together.
"""

from typing import NamedTuple

import numpy as np

from tickmart.llm.arrays import offsets_of, run_ids, concat_ranges, run_starts

_DOC_BITS = 16
MAX_DOCS = _DOC_MASK = (1 << _DOC_BITS) - 1
# Break impact ties by a hash of the document number, so that a run of duplicates is split roughly
# in half rather than one document at a time.
_HASH_MULTIPLIER = 40503
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << _DOC_BITS)


class ScoredDocs(NamedTuple):
    """Search results as parallel arrays of query, document and score."""

    query: np.ndarray
    doc: np.ndarray
    score: np.ndarray


class Cursors(NamedTuple):
    """Posting ranges and their term weights, sorted by ``owner`` (a query or interval index)."""

    owner: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    weight: np.ndarray


class _Intervals(NamedTuple):
    """Document ranges starting at ``first``, each with one cursor per term that occurs in it."""

    query: np.ndarray
    first: np.ndarray
    bound: np.ndarray
    pivot: np.ndarray
    cursor_count: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    weight: np.ndarray

    def take(self, indices: np.ndarray) -> "_Intervals":
        cursor_rows = concat_ranges(
            offsets_of(self.cursor_count)[indices], self.cursor_count[indices]
        )
        return _Intervals(
            *(a[indices] for a in self[:5]), *(a[cursor_rows] for a in self[5:])
        )


class ImpactTables:
    """Posting lists concatenated longest first, with a sparse table for each.

    Level ``j`` stores the maximum of every window of ``2 ** j`` postings. Only lists of at least
    that length have this level, and the sort order guarantees that they come first.
    """

    def __init__(self, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        self.offsets = offsets_of(sizes)
        self._keys = np.append(
            run_ids(sizes) << _DOC_BITS | docs, np.iinfo(np.int64).max
        )
        widths = 1 << np.arange(int(sizes.max(initial=1)).bit_length())
        lengths = [sizes[sizes >= width].sum() - width + 1 for width in widths]
        self._levels = offsets_of(lengths)
        self._peaks = np.zeros(self._levels[-1] + 1, np.int64)
        self._peaks[: len(docs)] = (
            impacts << _DOC_BITS | docs * _HASH_MULTIPLIER & _DOC_MASK
        )
        for half_width, src, dst, length in zip(
            widths, self._levels, self._levels[1:], lengths[1:]
        ):
            halves = (
                self._peaks[src:][:length],
                self._peaks[src + half_width :][:length],
            )
            np.maximum(*halves, out=self._peaks[dst : dst + length])

    def maximum(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum impact and its document for each non-empty range within one list."""
        level = np.frexp((stop - start).astype(np.float32))[1] - 1
        offset = self._levels[level]
        packed = np.maximum(
            self._peaks[offset + start], self._peaks[offset + stop - (1 << level)]
        )
        return packed >> _DOC_BITS, packed * _HASH_MULTIPLIER_INVERSE & _DOC_MASK

    def seek(self, start: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up each document in the posting list that contains ``start``.

        Return its left and right insertion points and its impact, which is 0 if it is absent.
        """
        key = self._keys[start] & ~_DOC_MASK | doc
        pos = np.searchsorted(self._keys, key)
        is_match = self._keys[pos] == key
        return pos, pos + is_match, (self._peaks[pos] >> _DOC_BITS) * is_match


def top_k_documents(
    tables: ImpactTables, terms: Cursors, min_scores: np.ndarray, k: int
) -> ScoredDocs:
    """Return each query's top ``k`` documents that meet its minimum score.

    Ties are broken by ascending document number. ``terms`` covers the full posting list of each
    query term, with the query index as ``owner``.
    """
    queries = np.arange(len(min_scores))
    cutoff = ScoredDocs(queries, np.full(len(min_scores), MAX_DOCS), min_scores.copy())
    top_k = ScoredDocs(*(column[:0] for column in cutoff))
    max_splits = k
    frontier = _build_intervals(tables, queries, np.zeros_like(queries), terms)

    def prune_and_rank(
        query: np.ndarray, doc: np.ndarray, score: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the rows that meet their query's top-k cutoff and their ranks within the query."""
        threshold = cutoff.score[query]
        rows = np.flatnonzero(
            (score > threshold) | (score == threshold) & (doc <= cutoff.doc[query])
        )
        order, rank = rank_within_query(query[rows], doc[rows], score[rows])
        return rows[order], rank

    while True:
        rows, rank = prune_and_rank(frontier.query, frontier.first, frontier.bound)
        if not len(rows):
            return top_k
        pivots, halves = _split(tables, frontier.take(rows[rank < max_splits]))
        deferred = frontier.take(rows[rank >= max_splits])
        frontier = _Intervals(*map(np.concatenate, zip(deferred, *halves)))
        candidates = ScoredDocs(*map(np.concatenate, zip(top_k, pivots)))
        rows, rank = prune_and_rank(*candidates)
        top_k = ScoredDocs(*(column[rows[rank < k]] for column in candidates))
        kth = ScoredDocs(*(column[rows[rank == k - 1]] for column in candidates))
        cutoff.doc[kth.query], cutoff.score[kth.query] = kth.doc, kth.score
        # Geometric growth keeps the iteration count logarithmic at the cost of a few extra splits.
        max_splits += max_splits // 2 + 1


def rank_within_query(
    query: np.ndarray, doc: np.ndarray, score: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the argsort by (query, -score, doc) and each sorted row's rank within its query."""
    order = np.lexsort((doc, -score, query))
    starts = run_starts(query[order])
    return order, np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )


def _split(
    tables: ImpactTables, taken: _Intervals
) -> tuple[ScoredDocs, list[_Intervals]]:
    """Score each interval's pivot and compute bounds for its left and right subintervals."""
    owner = run_ids(taken.cursor_count)
    left_stop, right_start, impact = tables.seek(taken.start, taken.pivot[owner])
    scores = np.add.reduceat(taken.weight * impact, offsets_of(taken.cursor_count)[:-1])
    left = Cursors(owner, taken.start, left_stop, taken.weight)
    right = Cursors(owner, right_start, taken.stop, taken.weight)
    return ScoredDocs(taken.query, taken.pivot, scores), [
        _build_intervals(tables, taken.query, taken.first, left),
        _build_intervals(tables, taken.query, taken.pivot + 1, right),
    ]


def _build_intervals(
    tables: ImpactTables, query: np.ndarray, first_doc: np.ndarray, cursors: Cursors
) -> _Intervals:
    """Build an interval with a score bound and pivot for each cursor owner that has postings."""
    non_empty = np.flatnonzero(cursors.start < cursors.stop)
    owner, start, stop, weight = (column[non_empty] for column in cursors)
    impact, doc = tables.maximum(start, stop)
    term_score = weight * impact
    group_starts = run_starts(owner)
    bound = np.add.reduceat(term_score, group_starts)
    pivot = np.maximum.reduceat(term_score << _DOC_BITS | doc, group_starts) & _DOC_MASK
    active = owner[group_starts]
    counts = np.diff(group_starts, append=len(owner))
    return _Intervals(
        query[active], first_doc[active], bound, pivot, counts, start, stop, weight
    )
