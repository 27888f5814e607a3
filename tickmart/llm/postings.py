"""Match word windows (n-grams) against the posting lists of one inverted index segment."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickmart.llm.arrays import offsets_of, run_ids, concat_ranges, slices_by_size
from tickmart.llm.texts import END_TOKEN, lookup_term_indices, tokenize

_CANDIDATE_BATCH_SIZE = 1 << 18


class Windows(NamedTuple):
    """The distinct word windows of a batch of query items, as rows of term IDs padded with -1.

    The items that contain window ``w`` are ``items[offsets[w] : offsets[w + 1]]``.
    """

    terms: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Windows":
        """Build all sliding windows of ``width`` words. A shorter, non-empty item is one window."""
        tokens = tokenize(texts, split_punctuation=True)
        lengths = tokens.sizes - 1
        window_counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        items = run_ids(window_counts)
        starts = concat_ranges(tokens.offsets[:-1], window_counts)
        words = np.lib.stride_tricks.sliding_window_view(
            np.pad(tokens.ids, (0, width)), width
        )
        words = np.where(np.arange(width) < lengths[items, None], words[starts], -1)
        window_item_pairs = np.unique(
            np.column_stack([words, items.astype(words.dtype)]), axis=0
        )
        words, item_counts = np.unique(
            window_item_pairs[:, :-1], axis=0, return_counts=True
        )
        return cls(
            tokens.terms, words, offsets_of(item_counts), window_item_pairs[:, -1]
        )


class Segment:
    """Positional posting lists for consecutive documents. ``END_TOKEN`` marks each document end."""

    def __init__(self, terms: pa.Array, positions: pa.Array):
        self._terms = terms
        sizes = pc.list_value_length(positions).to_numpy()
        self._sizes = np.append(sizes, 0)
        self._offsets = offsets_of(sizes)
        keys = run_ids(sizes) << 32 | positions.flatten().to_numpy()
        self._keys = np.append(keys, np.iinfo(np.int64).max // 2)
        self.ends = positions[terms.index(END_TOKEN).as_py()].values.to_numpy()

    def matches(self, windows: Windows, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the window ID, start and end of each match, in size-bounded batches.

        Candidates are the positions of a window's rarest term. They are pruned against the other
        posting lists, rarest first, each shifted by its term's offset in the window.
        """
        segment_term_ids = lookup_term_indices(windows.terms, self._terms)
        candidate_windows = np.flatnonzero(
            np.append(segment_term_ids >= 0, True)[windows.words].all(axis=1)
        )
        terms = np.append(segment_term_ids, -1)[
            windows.words[candidate_windows]
        ].astype(np.int64)
        term_freqs = np.where(terms >= 0, self._sizes[terms], np.iinfo(np.int32).max)
        freq_order = np.argsort(term_freqs, axis=1, kind="stable")
        rarest_terms = np.take_along_axis(terms, freq_order[:, :1], axis=1).ravel()
        for batch_slice in slices_by_size(
            self._sizes[rarest_terms], _CANDIDATE_BATCH_SIZE // (slop + 1)
        ):
            counts = self._sizes[rarest_terms[batch_slice]]
            window_ids = batch_slice.start + run_ids(counts)
            anchors = (
                self._keys[
                    concat_ranges(self._offsets[rarest_terms[batch_slice]], counts)
                ]
                & 0xFFFFFFFF
            )
            starts = anchors - freq_order[window_ids, 0]
            for offsets in freq_order.T[1:]:
                term_ids = terms[window_ids, offsets[window_ids]]
                expected_pos = starts + offsets[window_ids]
                within_slop = (term_ids < 0) | (
                    self._next(term_ids, expected_pos - slop) <= expected_pos + slop
                )
                window_ids = window_ids[within_slop]
                starts = starts[within_slop]
            window_ids, starts, ends = self._in_order(terms, window_ids, starts, slop)
            yield candidate_windows[window_ids], starts, ends

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after a position, or an out-of-range value."""
        base_keys = terms << 32
        return (
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys
        )

    def _in_order(
        self,
        terms: np.ndarray,
        window_ids: np.ndarray,
        max_starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match terms in order from each start, keeping spans within ``slop`` and one document."""
        window_ids, starts = (
            np.repeat(window_ids, slop + 1),
            (max_starts[:, None] - np.arange(slop + 1)).ravel(),
        )
        is_valid_start = self._next(terms[window_ids, 0], starts) == starts
        window_ids, starts = window_ids[is_valid_start], starts[is_valid_start]
        last_pos = expected_pos = starts
        for column in terms.T[1:]:
            term_ids = column[window_ids]
            last_pos, expected_pos = np.where(
                term_ids < 0, last_pos, self._next(term_ids, last_pos + 1)
            ), expected_pos + (term_ids >= 0)
            window_ids, starts, last_pos, expected_pos = (
                values[last_pos <= expected_pos + slop]
                for values in (window_ids, starts, last_pos, expected_pos)
            )
        within_doc = last_pos < self.ends[np.searchsorted(self.ends, starts)]
        return window_ids[within_doc], starts[within_doc], last_pos[within_doc] + 1
