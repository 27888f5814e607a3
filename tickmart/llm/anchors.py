"""Executor-side steps of ``substring_dedup``, each run on one text segment or one hash bucket.

Segments and buckets exchange *messages*: one row per sender and receiver, with a list per field.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickmart.llm.arrays import to_list_array, mix64, offsets_of, run_ids, run_starts
from tickmart.llm.texts import byte_sizes, hash_terms, tokenize

PROBES_SCHEMA = "bucket int, segment int, anchors array<int>, probes array<int>"
HITS_SCHEMA = "segment int, key array<long>"
_ORIGIN_FIELDS = (
    "place array<long>, start array<int>, source array<long>, shift array<int>"
)
EXTENSIONS_SCHEMA = (
    f"bucket int, segment int, key array<long>, check array<short>, {_ORIGIN_FIELDS}"
)
MATCHES_SCHEMA = f"segment int, {_ORIGIN_FIELDS}"
FINDINGS_SCHEMA = """place long, text string, n_words long, n_removed long,
    repeats array<struct<start: int, stop: int, source: long, source_start: int>>"""

# Odd multipliers of two independent rolling hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

GroupKey = tuple[pa.Scalar, ...]


class SegmentWords:
    """The words of a segment's texts, flattened into one sequence ordered by ``place``.

    A position is a word offset from the start of the segment, counting one separator per text.
    """

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by("place")
        self.texts = self.docs["text"].combine_chunks().cast(pa.string())
        self.places = self.docs["place"].to_numpy()
        self._tokens = tokenize(self.texts, fold_case=False)
        self.offsets, self.rows = self._tokens.offsets, self._tokens.rows
        self.starts = np.arange(len(self.rows)) - self.offsets[self.rows]
        self.words_left = self._tokens.sizes[self.rows] - 1 - self.starts

    def hashes(
        self, positions: np.ndarray, width: int, num_hashes: int = 1
    ) -> list[np.ndarray]:
        """Compute 64-bit rolling hashes of the ``width`` words at each position via prefix sums."""
        word_hashes = hash_terms(self._tokens.terms)[self._tokens.ids]
        hashes = []
        for base in _HASH_BASES[:num_hashes]:
            powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
            prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
            window_sums = prefix_sums[positions + width] - prefix_sums[positions]
            inverse_powers = powers[::-1][positions] * pow(
                base, -len(word_hashes), 2**64
            )
            hashes.append(mix64(window_sums * inverse_powers))
        return hashes

    def position(self, place: np.ndarray, start: np.ndarray) -> np.ndarray:
        return self.offsets[np.searchsorted(self.places, place)] + start

    def near(self, positions: np.ndarray, before: int, after: int) -> np.ndarray:
        """Return a mask covering ``[position - before, position + after]`` for each position."""
        size = len(self.rows)
        start_counts = np.bincount(np.maximum(positions - before, 0), minlength=size)
        end_counts = np.bincount(positions + after + 1, minlength=size)
        return np.cumsum(start_counts - end_counts[:size]) > 0

    def without(self, removal_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked words and their trailing whitespace removed."""
        sizes = byte_sizes(self.texts)
        byte_offsets = offsets_of(sizes)
        data = np.frombuffer(
            b"".join(self.texts.fill_null("").cast("binary").to_pylist()), "u1"
        )
        is_space = (data == 0x20) | (data - 0x09 < 5)
        after_boundary = np.concatenate([[True], is_space])
        after_boundary[byte_offsets] = True
        word_starts = byte_offsets[self.rows + 1]
        word_starts[self.words_left > 0] = np.flatnonzero(
            after_boundary[:-1] & ~is_space
        )
        lengths = np.diff(word_starts, prepend=0, append=len(data))
        output_bytes = data[np.repeat(np.concatenate([[True], ~removal_mask]), lengths)]
        output_offsets = offsets_of(
            sizes - np.add.reduceat(lengths[1:] * removal_mask, self.offsets[:-1])
        )
        buffers = pa.py_buffer(output_offsets.astype(np.int32)), pa.py_buffer(
            output_bytes
        )
        cleaned_texts = pa.StringArray.from_buffers(len(sizes), *buffers)
        return pc.if_else(self.texts.is_valid(), cleaned_texts, None)


@dataclass(frozen=True)
class AnchorSearch:
    """The steps for finding duplicate spans of ``window`` words, defined in execution order.

    Texts with a ``place`` below ``first_new`` are sources only: they emit anchors but no probes.
    """

    window: int
    buckets: int
    first_new: int = np.iinfo(np.int64).min

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a complete aligned block."""
        return (self.window + 1) // 2

    def probe(self, segment: GroupKey, docs: pa.Table) -> pa.Table:
        """Emit a segment's distinct anchors and other rolling blocks, each key at most twice."""
        words = SegmentWords(docs)
        positions, keys = self._block_keys(words)
        anchors = np.sort(keys[words.starts[positions] % self.block == 0])
        keys.sort()
        is_probe = np.ones(len(keys), bool)
        is_probe[2:] = keys[2:] != keys[:-2]
        is_probe[np.searchsorted(keys, anchors)] = False
        buckets = keys[run_starts(keys >> 32)] >> 32

        def group_by_bucket(sorted_keys: np.ndarray) -> pa.Array:
            offsets = np.append(
                np.searchsorted(sorted_keys, buckets << 32), len(sorted_keys)
            )
            return to_list_array(offsets, sorted_keys.astype(np.int32))

        return pa.table(
            {
                "bucket": buckets.astype(np.int32),
                "segment": pa.repeat(segment[0], len(buckets)),
                "anchors": group_by_bucket(anchors[run_starts(anchors)]),
                "probes": group_by_bucket(keys[is_probe]),
            }
        )

    @staticmethod
    def find_hits(bucket: GroupKey, messages: pa.Table) -> pa.Table:
        """Return each segment's block keys that match any anchor and occur more than once."""
        fields = ("anchors", "probes")
        blocks = np.concatenate([_contents(messages, field) for field in fields])
        senders = np.concatenate(
            [_source_segments(messages, field) for field in fields]
        )
        matches_anchor = pc.is_in(
            blocks, pa.array(_contents(messages, "anchors"))
        ).to_numpy(False)
        _, inverse, counts = np.unique(
            blocks[matches_anchor], return_inverse=True, return_counts=True
        )
        hits = np.flatnonzero(matches_anchor)[counts[inverse] > 1]
        keys = np.int64(bucket[0].as_py() << 32) | blocks[hits].view(np.uint32)
        return _pack_messages("segment", senders[hits], key=keys)

    def extend(self, segment: GroupKey, docs: pa.Table, hits: pa.Table) -> pa.Table:
        """Extend each hit to a full window, once for every possible left offset.

        A window seen earlier in the segment already has a source, so it need not be routed to its
        hash bucket. That bucket therefore receives a frequent passage only once per segment.
        """
        words = SegmentWords(docs)
        positions, keys = self._block_keys(words)
        hit_positions = positions[
            pc.is_in(keys, pa.array(_contents(hits, "key"))).to_numpy(False)
        ]
        window_fits = words.words_left >= self.window
        window_starts = np.flatnonzero(
            words.near(hit_positions, self.block - 1, 0) & window_fits
        )
        key, check_hash = words.hashes(window_starts, self.window, 2)
        source_starts = window_starts[_first_index_per_key([key, check_hash])]
        segment_bucket = segment[0].as_py() % self.buckets
        messages = _pack_messages(
            "bucket",
            np.where(
                source_starts == window_starts, self._bucket(check_hash), segment_bucket
            ),
            key=key.view(np.int64),
            check=check_hash.astype(np.int16),
            place=words.places[words.rows[window_starts]],
            start=words.starts[window_starts].astype(np.int32),
            source=words.places[words.rows[source_starts]],
            shift=(words.starts[source_starts] - words.starts[window_starts]).astype(
                np.int32
            ),
        )
        return messages.add_column(1, "segment", pa.repeat(segment[0], len(messages)))

    @staticmethod
    def match(messages: pa.Table) -> pa.Table:
        """Match each window to its earliest occurrence, excluding self-matches."""
        key, check_hash, place, start, source, shift = (
            _contents(messages, name) for name in messages.column_names[2:]
        )
        first_indices = _first_index_per_key([key, check_hash], source, start + shift)
        source = source[first_indices]
        shift = (start + shift)[first_indices] - start
        is_duplicate = (source != place) | (shift != 0)
        fields = {"place": place, "start": start, "source": source, "shift": shift}
        matched = {name: values[is_duplicate] for name, values in fields.items()}
        return _pack_messages(
            "segment", _source_segments(messages, "key")[is_duplicate], **matched
        )

    def cut(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        """Merge consecutive matches into maximal duplicate spans and remove them from the texts."""
        words = SegmentWords(docs)
        positions, source, shift = _resolve_earliest_sources(words, matches)
        run_offsets = run_starts(positions - np.arange(len(positions)), source, shift)
        start = words.starts[positions[run_offsets]].astype(np.int32)
        stop = (
            start
            + np.diff(run_offsets, append=len(positions)).astype(np.int32)
            + self.window
            - 1
        )
        repeats = pa.StructArray.from_arrays(
            [start, stop, source[run_offsets], start + shift[run_offsets]],
            ["start", "stop", "source", "source_start"],
        )
        removal_mask = words.near(positions, 0, self.window - 1)
        return pa.table(
            {
                "others": words.docs["others"],
                "place": words.places,
                "text": words.without(removal_mask),
                "n_words": np.diff(words.offsets) - 1,
                "n_removed": np.add.reduceat(
                    removal_mask, words.offsets[:-1], dtype=np.int64
                ),
                "repeats": to_list_array(
                    np.searchsorted(positions[run_offsets], words.offsets), repeats
                ),
            }
        )

    def _block_keys(self, words: SegmentWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and key (bucket plus 32 more hash bits) of every anchor and probe.

        A short hash is enough because a collision only adds extensions that match nothing.
        """
        should_emit = (words.places >= self.first_new)[words.rows]
        should_emit[~should_emit] = words.starts[~should_emit] % self.block == 0
        positions = np.flatnonzero(should_emit & (words.words_left >= self.block))
        (hashes,) = words.hashes(positions, self.block)
        return positions, self._bucket(hashes) << 32 | hashes.astype(np.uint32)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.buckets >> 32).view(np.int64)


def _resolve_earliest_sources(
    words: SegmentWords, matches: pa.Table
) -> tuple[np.ndarray, ...]:
    """Sort matches by position, resolving any source that is itself a match to its own source."""
    place, start, source, shift = (
        _contents(matches, name) for name in matches.column_names[1:]
    )
    positions = words.position(place, start)
    local_matches = np.flatnonzero(np.isin(source, words.places))
    match_indices = np.full(len(words.rows), -1)
    match_indices[positions] = np.arange(len(positions))
    parents = match_indices[
        words.position(source[local_matches], (start + shift)[local_matches])
    ]
    local_matches = local_matches[parents >= 0]
    parents = parents[parents >= 0]
    source, shift = source.copy(), shift.copy()
    source[local_matches], shift[local_matches] = (
        source[parents],
        shift[local_matches] + shift[parents],
    )
    order = match_indices[match_indices >= 0]
    return positions[order], source[order], shift[order]


def _first_index_per_key(keys: list[np.ndarray], *order_by: np.ndarray) -> np.ndarray:
    """Map each row to the index of the first with equal keys, by ``order_by`` then input order."""
    order = np.lexsort([*reversed(order_by), *keys])
    group_starts = run_starts(*(column[order] for column in keys))
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        order[group_starts], np.diff(group_starts, append=len(order))
    )
    return first_indices


def _pack_messages(
    receiver_column: str, receivers: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    order = np.argsort(receivers, kind="stable")
    group_starts = run_starts(receivers[order])
    offsets = np.append(group_starts, len(order))
    list_columns = {
        name: to_list_array(offsets, values[order]) for name, values in fields.items()
    }
    return pa.table(
        {receiver_column: receivers[order[group_starts]].astype(np.int32)}
        | list_columns
    )


def _contents(messages: pa.Table, field: str) -> np.ndarray:
    return messages[field].combine_chunks().flatten().to_numpy()


def _source_segments(messages: pa.Table, field: str) -> np.ndarray:
    """Return the originating segment of each element of a list field."""
    sizes = pc.list_value_length(messages[field]).to_numpy()
    return messages["segment"].to_numpy()[run_ids(sizes)]
