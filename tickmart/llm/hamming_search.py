"""Exact nearest-neighbor search of binary codes by multi-index hashing (Norouzi et al., 2014).

A code is an array of 16-bit segments, each with a lookup table from segment value to matching
codes. A code that differs from the query by more than r bits in each of its m segments has a
Hamming distance of at least m * (r + 1). The search therefore increases the radius by one bit, one
table at a time, and stops once the k-th verified distance is within the fully searched radius.

Codes are hash-partitioned into shards of bounded size. Each task indexes its shard once and
processes the queries in blocks; the per-shard results are then merged. Nothing is collected or
broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm.arrays import offsets_of, concat_ranges, slices_by_size
from tickmart.operators.rows import first_per_key, top_n_per_key
from tickmart.sources.scratch import stage, staging

SEGMENT_BITS = 16

_NEIGHBORS_SCHEMA = "query_id long, neighbor_id long, distance int"
_BATCH_SIZE = 1 << 20
_NOT_FOUND = np.iinfo(np.int64).max


def sign_code(vector: Column) -> Column:
    """Encode each component as one bit, set if it is positive. Null and NaN components map to 0."""

    def pack_segment(start: Column) -> Column:
        return F.aggregate(
            F.reverse(F.slice(vector, start, SEGMENT_BITS)),
            F.lit(0),
            lambda acc, x: 2 * acc + F.when((x > 0) & ~F.isnan(x), 1).otherwise(0),
        )

    starts = F.sequence(
        F.lit(1), F.greatest(F.size(vector), F.lit(1)), F.lit(SEGMENT_BITS)
    )
    return F.when(vector.isNotNull(), F.transform(starts, pack_segment))


def nearest_codes(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    shard_rows: int = 1 << 20,
    block_rows: int = 1 << 15,
) -> DataFrame:
    """Return the k nearest items to each query by Hamming distance.

    Both inputs need ``id`` and ``code``; other columns are ignored. Rows with a null id or code are
    dropped, and ids are deduplicated by keeping the smallest code. Missing and null segments are
    treated as 0.

    The result has ``query_id``, ``neighbor_id``, ``distance`` and ``rank``. Ties are broken by
    ascending id, and a query that is also an item matches itself. If there are fewer than k items,
    all are returned; if there are none, the result is empty. ``shard_rows`` and ``block_rows``
    limit task size and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with staging() as persist:
        # Ties are broken by ascending id, so only the first k items per code can be in the top k.
        items = persist(
            top_n_per_key(_deduplicate_codes(items), ["code"], ["id"], k, "copy").drop(
                "copy"
            )
        )
        queries = persist(_deduplicate_codes(queries))
        width = items.union(queries).agg(F.max(F.size("code"))).first()[0] or 1
        num_shards = math.ceil(items.count() / shard_rows) or 1
        parallelism = items.sparkSession.sparkContext.defaultParallelism
        # Replicate shards only if cores would be idle. Each replica gets a subset of the queries.
        num_replicas = math.ceil(parallelism / num_shards)
        item_rows = items.withColumn(
            "part", _explode_partition_ids(num_replicas)
        ).withColumn("shard", _hash_partition_id(num_shards))
        query_rows = queries.withColumn(
            "part", _hash_partition_id(num_replicas)
        ).withColumn("shard", _explode_partition_ids(num_shards))
        candidates = (
            item_rows.unionByName(
                query_rows.withColumn("is_query", F.lit(True)), allowMissingColumns=True
            )
            .repartitionById(
                num_shards * num_replicas, F.col("shard") * num_replicas + F.col("part")
            )
            .sortWithinPartitions("is_query", "id")
            .select("id", "code", "is_query")
            .mapInArrow(partial(_search_shard, k, width, block_rows), _NEIGHBORS_SCHEMA)
        )
        return stage(
            top_n_per_key(
                candidates, ["query_id"], ["distance", "neighbor_id"], k, "rank"
            )
        )


class MultiIndex:
    """Per-segment lookup tables over a matrix with one row of segments per code."""

    def __init__(self, codes: np.ndarray):
        self._segments = np.ascontiguousarray(codes.T)
        self._rows = np.argsort(self._segments, axis=1, kind="stable").astype(np.int32)
        counts = [
            np.bincount(values, minlength=1 << SEGMENT_BITS)
            for values in self._segments
        ]
        self._offsets = list(map(offsets_of, counts))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return distances and rows of each query's k nearest codes, sorted by (distance, row)."""
        num_tables, num_codes = self._segments.shape
        top_k = np.full((len(queries), min(k, num_codes)), _NOT_FOUND)
        values = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
        pending, step = np.arange(len(queries)), 0
        while len(pending):
            radius, table = divmod(step, num_tables)
            flip_masks = values[np.bitwise_count(values) == radius]
            for query_indices, rows in self._probe(
                table, queries[:, table], pending, flip_masks
            ):
                distances = np.bitwise_count(
                    self._segments[:, rows] ^ queries.T[:, query_indices]
                )
                keys = distances.sum(axis=0, dtype=np.int64) << 32 | rows
                closer = np.flatnonzero(keys < top_k[query_indices, -1])
                # Deduplicate across tables: accept a code only at the first step that finds it.
                match_steps = (
                    distances[:, closer].astype(np.int64) * num_tables
                    + np.arange(num_tables)[:, None]
                )
                new_matches = closer[match_steps.min(axis=0) == step]
                _merge(top_k, query_indices[new_matches], keys[new_matches])
            pending = pending[top_k[pending, -1] >> 32 > step]
            step += 1
        return top_k >> 32, top_k & 0xFFFFFFFF

    def _probe(
        self,
        table: int,
        segments: np.ndarray,
        query_indices: np.ndarray,
        flip_masks: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, row) matches for the bit-flipped query segments."""
        for batch in np.array_split(
            query_indices, len(query_indices) * len(flip_masks) // _BATCH_SIZE + 1
        ):
            buckets = (segments[batch, None] ^ flip_masks).ravel().astype(np.int64)
            starts = self._offsets[table][buckets]
            sizes = self._offsets[table][buckets + 1] - starts
            bucket_queries = np.repeat(batch, len(flip_masks))
            for span in slices_by_size(sizes, _BATCH_SIZE):
                rows = self._rows[table][concat_ranges(starts[span], sizes[span])]
                yield np.repeat(bucket_queries[span], sizes[span]), rows


def _merge(top_k: np.ndarray, query_indices: np.ndarray, keys: np.ndarray) -> None:
    """Merge new keys into ``top_k`` in place, keeping the k smallest for each query."""
    affected = np.unique(query_indices)
    k = top_k.shape[1]
    key_queries = np.concatenate([np.repeat(affected, k), query_indices])
    keys = np.concatenate([top_k[affected].ravel(), keys])
    order = np.lexsort((keys, key_queries))
    top_k[affected] = keys[order][
        np.searchsorted(key_queries[order], affected)[:, None] + np.arange(k)
    ]


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    valid_codes = df.select(
        F.col("id").cast("long"), F.col("code").cast("array<int>")
    ).dropna()
    return first_per_key(valid_codes, ["id"], ["code"])


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shard(
    k: int, width: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index a shard's items and run its queries. Items must come first, sorted by id."""
    item_batches, index = [], None
    for batch in batches:
        num_items = batch["is_query"].null_count
        item_batches += [batch[:num_items]] if num_items else []
        for start in range(num_items, len(batch) if item_batches else 0, block_rows):
            if index is None:
                items = pa.concat_batches(item_batches)
                index = MultiIndex(_to_code_matrix(items["code"], width))
            block = batch[start : start + block_rows]
            distances, rows = index.search(_to_code_matrix(block["code"], width), k)
            yield pa.record_batch(
                {
                    "query_id": np.repeat(block["id"].to_numpy(), rows.shape[1]),
                    "neighbor_id": items["id"].take(rows.ravel()),
                    "distance": distances.ravel().astype(np.int32),
                }
            )


def _to_code_matrix(codes: pa.Array, width: int) -> np.ndarray:
    sizes = pc.list_value_length(codes).to_numpy()
    matrix = np.zeros((len(codes), width), np.uint16)
    matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(codes).fill_null(0)
    return matrix
