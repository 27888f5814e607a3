"""A positional inverted index over a corpus, with phrase and proximity search.

Text is split on non-alphanumeric ASCII characters, and A to Z are lowercased. The index is a
Parquet table with one row per segment (a size-bounded range of documents) that stores each term's
positions. Even the most frequent word therefore produces no long posting list or hot key.
Building the index requires no shuffle, and a search scans it once.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmart.llm.arrays import to_list_array, offsets_of, concat_ranges, slices_by_size
from tickmart.llm.postings import Segment, Windows
from tickmart.llm.texts import chunks, text_digest, tokenize, text_or_empty
from tickmart.sources.scratch import stage, staged

SEGMENT_BYTES = 4 << 20
SHARD_WORDS = 8 << 20

_POSTINGS_SCHEMA = """
    segment long, terms array<string>, sizes array<int>, positions array<int>,
    documents array<struct<doc_id: long, digest: binary, n_words: long>>"""
_MATCH_BATCH_SIZE = 1 << 20

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class PhraseIndex:
    """Stored index segments. ``positions`` concatenates ``sizes[n]`` entries per ``terms[n]``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index every word of every row into a new directory. Null text is treated as empty."""
        texts = docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long"),
            text_digest().alias("digest"),
            text_or_empty().alias("text"),
        )
        postings = texts.mapInArrow(
            partial(_build_inverted_index, segment_bytes), _POSTINGS_SCHEMA
        )
        # Parquet v2 pages store sorted positions as bit-packed deltas. Rows are several megabytes
        # each, so the writer must check its buffer size after every row.
        write_options = {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.block.size": str(8 << 20),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "1",
        }
        postings.write.options(**write_options).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``row`` ID, ``doc_id``, ``digest`` and ``n_words`` of each indexed row."""
        exploded = self.postings.selectExpr(
            "segment", "posexplode(documents) AS (place, document)"
        )
        return exploded.selectExpr("segment + place AS row", "document.*")

    def search(
        self, items: DataFrame, width: int, slop: int = 0, block_bytes: int = 2 << 20
    ) -> DataFrame:
        """Return ``row``, ``item_id`` and the ``start`` and ``end`` word offsets of each match.

        Searches for every ``width``-word n-gram of an item's ``text``, or the whole text if it is
        shorter. Words must appear in order with at most ``slop`` intervening words in total; 0
        requires an exact phrase. Together the spans cover the shortest match from each possible
        start position; they may overlap.

        Items totaling at most ``block_bytes`` are sent to every task, avoiding a shuffle. Otherwise
        the segments are hash-partitioned into shards, and the items are streamed through each
        shard in blocks of that size.
        """
        schema = (
            StructType()
            .add("row", "long")
            .add("item_id", items.schema["item_id"].dataType)
        )
        schema = schema.add("start", "integer").add("end", "integer")
        segments = self.postings.drop("documents")
        with staged(
            items.select("item_id", text_or_empty().alias("text")).distinct()
        ) as items:
            if (
                items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
            ) <= block_bytes:
                block = _Block.of(items.toArrow(), width, slop)
                return stage(segments.mapInArrow(block.match_stored, schema))
            total_words = self.documents().agg(F.sum("n_words")).first()[0] or 0
            parallelism = items.sparkSession.sparkContext.defaultParallelism
            num_shards = max(math.ceil(total_words / SHARD_WORDS), parallelism)
            shard_id = F.pmod(F.xxhash64("segment"), num_shards).cast("int")
            all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
            return stage(
                segments.withColumn("shard", shard_id)
                .unionByName(
                    items.withColumn("shard", all_shard_ids), allowMissingColumns=True
                )
                .repartitionById(num_shards, "shard")
                .sortWithinPartitions(F.asc_nulls_last("segment"))
                .mapInArrow(partial(_match_shard, width, slop, block_bytes), schema)
            )


@dataclass(frozen=True)
class _Block:
    """A batch of query items preprocessed for matching."""

    windows: Windows
    item_ids: pa.Array
    slop: int

    @classmethod
    def of(cls, items: pa.Table, width: int, slop: int) -> "_Block":
        windows = Windows.of(items["text"].combine_chunks(), width)
        return cls(windows, items["item_id"].combine_chunks(), slop)

    def match_stored(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for first_row, segment in _deserialize_segments(batches):
            yield from self.match(first_row, segment)

    def match(self, first_row: int, segment: Segment) -> Iterator[pa.RecordBatch]:
        windows = self.windows
        doc_starts = np.append(0, segment.ends + 1)
        for window_ids, starts, ends in segment.matches(windows, self.slop):
            item_counts = windows.offsets[window_ids + 1] - windows.offsets[window_ids]
            for batch_slice in slices_by_size(item_counts, _MATCH_BATCH_SIZE):
                matched_items = windows.items[
                    concat_ranges(
                        windows.offsets[window_ids[batch_slice]],
                        item_counts[batch_slice],
                    )
                ]
                spans = (
                    np.repeat(bounds[batch_slice], item_counts[batch_slice])
                    for bounds in (starts, ends)
                )
                item_indices, span_starts, span_ends = _merge_overlapping_spans(
                    matched_items, *spans
                )
                doc_indices = np.searchsorted(segment.ends, span_starts)
                yield pa.record_batch(
                    {
                        "row": first_row + doc_indices,
                        "item_id": self.item_ids.take(item_indices),
                        "start": (span_starts - doc_starts[doc_indices]).astype(
                            np.int32
                        ),
                        "end": (span_ends - doc_starts[doc_indices]).astype(np.int32),
                    }
                )


def _build_inverted_index(
    segment_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Build segments keyed by their first row ID. Row IDs are consecutive within a task."""
    for chunk in chunks(batches, segment_bytes):
        tokens = tokenize(chunk["text"], split_punctuation=True)
        keys = tokens.ids.astype(np.int64) << 32 | np.arange(len(tokens.ids))
        keys.sort()
        documents = pa.StructArray.from_arrays(
            [chunk["doc_id"], chunk["digest"], pa.array(tokens.sizes - 1)],
            ["doc_id", "digest", "n_words"],
        )
        list_columns = {
            "terms": tokens.terms,
            "sizes": np.bincount(tokens.ids).astype(np.int32),
            "positions": keys.astype(np.int32),
            "documents": documents,
        }
        row = {
            name: to_list_array([0, len(values)], values)
            for name, values in list_columns.items()
        }
        yield pa.record_batch({"segment": chunk["row"][:1]} | row)


def _deserialize_segments(batches: Batches) -> Iterator[tuple[int, Segment]]:
    for batch in batches:
        rows = zip(batch["segment"], batch["terms"], batch["sizes"], batch["positions"])
        for first_row, terms, sizes, positions in rows:
            posting_lists = to_list_array(
                offsets_of(sizes.values.to_numpy()), positions.values
            )
            yield first_row.as_py(), Segment(terms.values, posting_lists)


def _match_shard(
    width: int, slop: int, block_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Buffer the shard's segments, which must arrive first, then match streamed items to them."""
    segments = []
    for batch in batches:
        num_segments = len(batch) - batch["segment"].null_count
        segments += _deserialize_segments([batch[:num_segments]])
        for items in chunks([batch[num_segments:]] if segments else [], block_bytes):
            block = _Block.of(pa.table(items), width, slop)
            for first_row, segment in segments:
                yield from block.match(first_row, segment)


def _merge_overlapping_spans(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans for each item."""
    starts, ends = (
        np.sort(items.astype(np.int64) << 32 | bounds) for bounds in (starts, ends)
    )
    has_gap = starts[1:] > ends[:-1]
    starts, ends = starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
