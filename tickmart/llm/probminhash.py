"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures.

The similarity is defined by Moulton and Jiang (2018); without repeated shingles it reduces to the
standard Jaccard index. It equals the probability that two signatures match in a given register
(Ertl, "ProbMinHash", 2020).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickmart.llm.arrays import (
    mix64,
    offsets_of,
    run_ids,
    concat_ranges,
    run_starts,
    slices_by_size,
)
from tickmart.llm.texts import hash_terms, tokenize

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_ARRIVAL_BATCH_SIZE = 1 << 15


class Shingles(NamedTuple):
    """The sorted, distinct shingle hashes and their weights for each text in a batch."""

    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text_slice: slice) -> "Shingles":
        offsets = self.offsets[text_slice.start : text_slice.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return Shingles(
            offsets - offsets[0], self.hashes[entries], self.weights[entries]
        )


def build_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Build shingles of ``shingle_size`` ASCII-lowercased words. A shorter text is one shingle.

    A shingle that occurs n times has weight 1 + ln n, so a repeated line counts without dominating
    the rest of its text.
    """
    tokens = tokenize(texts)
    lengths = tokens.sizes - 1
    starts = offsets_of(lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], tokens.sizes)] = hash_terms(tokens.terms)[
        tokens.ids
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(shingle_size):
        rolling_hashes *= _GOLDEN_RATIO_64
        rolling_hashes += padded[position : position + len(rolling_hashes)]
    sizes = np.maximum(lengths - shingle_size + 1, 1)
    hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], sizes)])
    offsets = offsets_of(sizes)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    first_indices = run_starts(run_ids(sizes), hashes)
    weights = 1 + np.log(np.diff(first_indices, append=len(hashes)))
    return Shingles(
        np.searchsorted(first_indices, offsets), hashes[first_indices], weights
    )


def jaccard_similarities(
    shingles: Shingles, query_index: int, candidates: np.ndarray
) -> np.ndarray:
    """Compute the exact probability Jaccard similarity between one text and each candidate.

    This sums 1 / sum_j max(x_j / x_i, y_j / y_i) over the common shingles i. With shingles sorted
    by x / y, the maximum is the second term for j < i and the first term for j >= i.
    """
    _, query_hashes, query_weights = shingles.of(slice(query_index, query_index + 1))
    sizes = shingles.offsets[candidates + 1] - shingles.offsets[candidates]
    entries = concat_ranges(shingles.offsets[candidates], sizes)
    row_ids = run_ids(sizes)
    hashes = shingles.hashes[entries]
    weights = shingles.weights[entries]
    positions = np.minimum(np.searchsorted(query_hashes, hashes), len(query_hashes) - 1)
    is_common = query_hashes[positions] == hashes
    unmatched_weights = np.bincount(row_ids, weights * ~is_common, len(candidates))
    row_ids, x, y = (
        row_ids[is_common],
        query_weights[positions[is_common]],
        weights[is_common],
    )
    order = np.argsort(row_ids + x / (x + y), kind="stable")
    x, y = x[order], y[order]
    row_starts = offsets_of(np.bincount(row_ids))[row_ids]
    x_before, y_before = (
        sums - sums[row_starts] for sums in (np.cumsum(x) - x, np.cumsum(y) - y)
    )
    contributions = 1 / (
        (query_weights.sum() - x_before) / x
        + (unmatched_weights[row_ids] + y_before) / y
    )
    return np.bincount(row_ids, contributions, len(candidates))


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return the hash of the shingle with the earliest arrival time for each text and register."""
    batches = slices_by_size(shingles.sizes + num_registers, 2 * _ARRIVAL_BATCH_SIZE)
    return np.concatenate(
        [_first_arrivals(shingles.of(batch), num_registers) for batch in batches]
    )


def lsh_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature band to a signed 64-bit key. Different bands never share a key."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for registers in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix64(keys + registers)
    return keys.view(np.int64)


def _first_arrivals(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Find the first shingle to arrive in each register of each text.

    Each shingle is a Poisson process over random registers, with its weight as the rate. It is
    pruned once its time exceeds that of every register of its text, since it can no longer update
    one. Most shingles of a long text are pruned after one arrival. The n-th arrival depends only on
    the shingle and n, so batching the draws does not change the result.
    """
    text_ids, hashes, weights = (
        run_ids(shingles.sizes),
        shingles.hashes,
        shingles.weights,
    )
    min_times = np.full((len(shingles.sizes), num_registers), np.inf)
    signatures = np.zeros(min_times.size, np.uint64)
    times, num_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        count = int(np.clip(_ARRIVAL_BATCH_SIZE // len(hashes), 1, 2 * num_registers))
        bits = mix64(
            hashes
            + _GOLDEN_RATIO_64
            * np.arange(num_drawn, num_drawn + count, dtype=np.uint64)[:, None]
        )
        arrivals = np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / -weights
        arrivals[0] += times
        np.cumsum(arrivals, axis=0, out=arrivals)
        slots = text_ids * num_registers + (
            (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        )
        np.minimum.at(min_times.ravel(), slots.ravel(), arrivals.ravel())
        min_indices = np.flatnonzero(arrivals == min_times.ravel()[slots])
        signatures[slots.ravel()[min_indices]] = hashes[min_indices % len(hashes)]
        active = np.flatnonzero(arrivals[-1] < min_times.max(axis=1)[text_ids])
        text_ids, hashes, weights, times = (
            a[active] for a in (text_ids, hashes, weights, arrivals[-1])
        )
        num_drawn += count
    return signatures.reshape(min_times.shape)
