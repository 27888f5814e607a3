"""Byte-level BPE over a tiktoken rank file, computed on padded NumPy matrices.

A chunk of texts is split into pieces and each distinct piece is encoded once. Pieces of similar
length form the rows of a matrix. In each round every row merges its leftmost lowest-rank pair,
along with any later pairs of that rank that would be merged next anyway. The matrix is then
compacted, and rows with no remaining merges are removed.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmart.llm.arrays import (
    to_list_array,
    offsets_of,
    concat_ranges,
    run_starts,
    slices_by_size,
)
from tickmart.llm.splitting import RegexSplitter
from tickmart.llm.texts import (
    byte_sizes,
    chunks,
    map_chunks,
    lookup_term_indices,
    text_or_empty,
)

# Pre-tokenization pattern for the public 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
_STALE = -1
_BUCKET_WIDTHS = np.array(
    [4, 6, 8, 10, 12, 16, 24, *(1 << bits for bits in range(5, 32))]
)
_DECODE_BATCH_SIZE = 1 << 20


class PairTable:
    """Array-backed open-addressing hash table mapping adjacent token pairs to merged tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged_ids[inserted]
            keys = keys[~inserted]
            merged_ids = merged_ids[~inserted]
            slots = self._after(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank, which is also its merged id, or ``_NO_MERGE`` if it has none."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys >= 0) & (stored_keys != keys[pending])]
            slots[pending] = self._after(slots[pending])
        return self._merged[slots].reshape(left.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self._bits).astype(
            np.int64
        )

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class Tokenizer:
    """Byte-level BPE tokenizer that uses ranks as ids. The rank file sets the vocabulary size."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)
        self._splitter = RegexSplitter(pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a file with one Base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column) -> Column:
        """Encode each full text as an ``array<int>`` of token ids, without special tokens.

        Null and empty texts yield an empty array. Results do not depend on other rows or columns.
        """

        @F.arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return map_chunks(self._encode_texts, texts)

        return bpe_encode(text)

    def decode(self, token_ids: Column) -> Column:
        """Decode each list of token ids to bytes. A null list or an unknown id yields null."""

        @F.arrow_udf("binary")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            batches = slices_by_size(_list_lengths(id_lists), _DECODE_BATCH_SIZE)
            return pa.concat_arrays(
                [self._decode_ids(id_lists[batch]) for batch in batches]
            )

        return bpe_decode(token_ids)

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``token_ids`` and the bytes ``decoded`` from them.

        Unlike chaining ``encode`` and ``decode``, this uses one Python worker per task and yields
        each chunk as soon as it is done. Other columns are preserved unless they share a name with
        an output column. A null or empty text yields empty ids and bytes, duplicate rows each get
        their own result, and empty input returns no rows.
        """
        passthrough = F.struct("*").withField("text", F.lit(False)).alias("others")
        texts_df = docs_df.drop("token_ids", "decoded").select(
            passthrough, text_or_empty().alias("text")
        )

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                ids = self._encode_texts(chunk["text"])
                encoded = chunk.drop_columns("text").append_column("token_ids", ids)
                yield encoded.append_column("decoded", self._decode_ids(ids))

        added_fields = StructType.fromDDL("token_ids array<int>, decoded binary")
        encoded_df = texts_df.mapInArrow(
            encode_and_decode, StructType([texts_df.schema["others"], *added_fields])
        )
        return encoded_df.select("others.*", *added_fields.names).drop("text")

    def _decode_ids(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        decoded = pc.binary_join(
            to_list_array(offsets_of(_list_lengths(id_lists)), tokens), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        pieces = self._splitter.split(texts)
        dict_array = pa.concat_arrays(pieces).dictionary_encode()
        ids, starts, counts = self._encode_pieces(
            dict_array.dictionary.cast(pa.binary())
        )
        indices = dict_array.indices.to_numpy()
        text_offsets = offsets_of(counts[indices])[
            offsets_of([len(text_pieces) for text_pieces in pieces])
        ]
        return to_list_array(
            text_offsets, ids[concat_ranges(starts[indices], counts[indices])]
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat buffer of token ids, plus each piece's start offset and token count."""
        sizes = byte_sizes(pieces).astype(np.int64)
        starts = offsets_of(sizes)[:-1]
        counts = np.ones_like(sizes)
        ids = self._byte_ids[np.frombuffer(b"".join(pieces.to_numpy(False)), np.uint8)]
        vocab_ids = lookup_term_indices(pieces, self._tokens)
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        buckets = np.where(vocab_ids < 0, np.searchsorted(_BUCKET_WIDTHS, sizes), -1)
        for bucket in np.unique(buckets[buckets >= 0]):
            piece_indices = np.flatnonzero(buckets == bucket)
            width = _BUCKET_WIDTHS[bucket]
            matrix = np.full((len(piece_indices), width + 1), _NO_MERGE, np.int32)
            token_mask = np.arange(width + 1) < sizes[piece_indices, None]
            matrix[token_mask] = ids[
                concat_ranges(starts[piece_indices], sizes[piece_indices])
            ]
            for finished, merged_ids in self._merge_rows(piece_indices, matrix):
                counts[finished] = (merged_ids != _NO_MERGE).sum(axis=1)
                ids[concat_ranges(starts[finished], counts[finished])] = merged_ids[
                    merged_ids != _NO_MERGE
                ]
        return ids, starts, counts

    def _merge_rows(
        self, piece_indices: np.ndarray, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece indices and final token ids of the rows that finish in each round."""
        ranks = self._pairs.lookup(matrix, np.roll(matrix, -1))
        while True:
            min_ranks = ranks.min(axis=1)
            active = min_ranks != _NO_MERGE
            if not active.all():
                yield piece_indices[~active], matrix[~active]
                piece_indices, matrix, ranks, min_ranks = (
                    arr[active] for arr in (piece_indices, matrix, ranks, min_ranks)
                )
            if not len(piece_indices):
                return
            positions = self._due_merges(matrix, ranks, min_ranks)
            matrix.flat[positions] = ranks.flat[positions]
            ranks.flat[positions] = ranks.flat[np.maximum(positions - 1, 0)] = _STALE
            matrix, ranks = _compact_matrices(positions + 1, matrix, ranks)
            stale = np.flatnonzero(ranks == _STALE)
            ranks.flat[stale] = self._pairs.lookup(
                matrix.flat[stale], matrix.flat[stale + 1]
            )

    def _due_merges(
        self, matrix: np.ndarray, ranks: np.ndarray, min_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the flat positions of each row's non-overlapping lowest-rank pairs, left to right.

        Each row stops at the first merge that creates a pair of equal or lower rank, because that
        new pair must be merged next.
        """
        ids = matrix.ravel()
        positions = np.flatnonzero(ranks == min_ranks[:, None])
        starts = run_starts(positions - np.arange(len(positions)))
        positions = positions[
            (
                positions
                - np.repeat(positions[starts], np.diff(starts, append=len(positions)))
            )
            % 2
            == 0
        ]
        rows = positions // matrix.shape[1]
        non_final = np.flatnonzero(rows[:-1] == rows[1:])
        pair_starts = positions[non_final]
        merged_ids = min_ranks[rows[non_final]]
        left_ids = np.where(
            positions[non_final - 1] == pair_starts - 2,
            merged_ids,
            ids[pair_starts - 1],
        )
        new_ranks = self._pairs.lookup(
            np.stack([left_ids, merged_ids]),
            np.stack([merged_ids, ids[pair_starts + 2]]),
        )
        stop_indices = non_final[new_ranks.min(axis=0) <= merged_ids]
        cutoffs = np.full(len(min_ranks), matrix.size)
        np.minimum.at(cutoffs, rows[stop_indices], positions[stop_indices])
        return positions[positions <= cutoffs[rows]]


def _compact_matrices(
    drop_positions: np.ndarray, *matrices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each matrix with the given flat positions removed, trimmed to its longest row."""
    height, width = matrices[0].shape
    row_lengths = width - np.bincount(drop_positions // width, minlength=height)
    value_mask = np.arange(row_lengths.max(), dtype=np.int32) < row_lengths[:, None]
    for matrix in matrices:
        compacted = np.full(value_mask.shape, _NO_MERGE, np.int32)
        compacted[value_mask] = np.delete(matrix, drop_positions)
        yield compacted


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
