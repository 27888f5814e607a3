"""BM25 search over a corpus, using integer scores so that rankings are the same on every machine.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Let N be
the number of documents with at least one term, L their total length in terms, df a term's document
frequency, and tf its frequency in a document of length n. Each occurrence of the term in a query
increases that document's score by

    floor(1000 ln((2 N + 2) / (2 df + 1))) * (10 ** 9 tf // (1000 tf + 12 (75 + 25 n N // L)))

The index is built within each input partition in segments of bounded size, so posting lists stay
short even for frequent terms. A search shuffles only the query terms' posting lists, each to one
shard, and streams the queries through every shard. ``interval_search`` ranks within a segment.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmart.llm.arrays import (
    count_pairs,
    offsets_of,
    run_ids,
    concat_ranges,
    run_starts,
    slices_by_size,
)
from tickmart.llm.interval_search import (
    MAX_DOCS,
    Cursors,
    ImpactTables,
    ScoredDocs,
    top_k_documents,
    rank_within_query,
)
from tickmart.llm.texts import (
    END_TOKEN,
    chunks,
    lookup_term_indices,
    text_digest,
    tokenize,
    text_or_empty,
)
from tickmart.operators.rows import null_safe_join, top_n_per_key
from tickmart.operators.sequences import with_row_number
from tickmart.sources.scratch import stage, staged, staging

SEGMENT_BYTES = 14 << 20
SHARD_POSTINGS = 4 << 20

# BM25 parameters: k1 in tenths and b in hundredths.
_K1, _B = 12, 25
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Maximum postings per query block, which limits the number of pending intervals.
_BLOCK_POSTINGS = 1 << 20
_POSTING_LISTS_SCHEMA = """task int, segment int, term string, doc_count long, term_count long, docs binary,
    counts binary, doc_ids array<long>"""

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index with one row of documents and term frequencies per segment and term.

    The row for the empty term stores the segment metadata: its document lengths and ids.
    """

    lists: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "LexicalIndex":
        """Index each full ``text`` by ``doc_id`` and write to a new directory, without a shuffle.

        Every row is a document, including duplicates and rows with a null id. Null or empty texts
        have no terms and never match. Other columns are ignored.
        """
        _build_posting_lists(docs, segment_bytes).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        return cls(spark.read.schema(_POSTING_LISTS_SCHEMA).parquet(path))

    def search(
        self, items: DataFrame, k: int, shard_postings: int = SHARD_POSTINGS
    ) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` matches.

        Only positive scores are returned, and ties are broken by ascending id, nulls last. Items
        are deduplicated on ``item_id`` (nullable) and ``text``; other columns are ignored. An item
        without terms produces no rows, and an empty input or index gives an empty result.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        metadata = self.lists.filter(F.col("term") == END_TOKEN)
        corpus = metadata.selectExpr(
            "count(*) AS segments",
            "coalesce(sum(doc_count), 0) AS docs",
            "coalesce(sum(term_count), 0) AS terms",
        ).first()
        with staging() as persist:
            query_terms = persist(_count_query_terms(items))
            weights = persist(self._weights(query_terms, corpus.docs))
            num_postings = weights.agg(F.sum("doc_count")).first()[0] or 0
            parallelism = items.sparkSession.sparkContext.defaultParallelism
            required_shards = math.ceil((num_postings + corpus.docs) / shard_postings)
            num_shards = max(min(max(required_shards, parallelism), corpus.segments), 1)

            postings = self.lists.join(weights, "term", "left_semi").unionByName(
                metadata
            )
            sharded = postings.join(
                persist(assign_segments_to_shards(metadata, num_shards)),
                ["task", "segment"],
            )
            shard_ids = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
            queries = _build_weighted_queries(query_terms, weights).withColumn(
                "shard", shard_ids
            )
            result_schema = (
                StructType([query_terms.schema["query"]])
                .add("doc_id", "long")
                .add("score", "long")
            )
            candidates = (
                sharded.unionByName(queries, allowMissingColumns=True)
                .repartitionById(num_shards, "shard")
                .sortWithinPartitions(F.asc_nulls_last("task"), "segment")
                .mapInArrow(partial(_search_shard, corpus, k), result_schema)
            )
            order = [F.desc("score"), F.asc_nulls_last("doc_id")]
            top_k = top_n_per_key(candidates, ["query"], order, k, "rank")
            return stage(top_k.select("query.item_id", "rank", "doc_id", "score"))

    def _weights(self, query_terms: DataFrame, num_docs: int) -> DataFrame:
        """Compute corpus-wide IDF weights for the query terms, keeping only positive weights."""
        postings = self.lists.join(
            query_terms.select("term").distinct(), "term", "left_semi"
        )
        doc_freqs = postings.groupBy("term").agg(F.sum("doc_count").alias("doc_count"))
        idf_ratio = F.lit(2.0 * num_docs + 2) / (2 * F.col("doc_count") + 1)
        return doc_freqs.withColumn("weight", F.floor(1000 * F.ln(idf_ratio))).filter(
            "weight > 0"
        )


def rank_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Run ``LexicalIndex.search`` against a temporary index built for this call."""
    with staged(_build_posting_lists(docs, SEGMENT_BYTES)) as postings:
        return LexicalIndex(postings).search(items, k)


def assign_segments_to_shards(metadata: DataFrame, num_shards: int) -> DataFrame:
    """Assign each (``task``, ``segment``) a ``shard`` round-robin, regardless of task skew."""
    key_cols = ["task", "segment"]
    numbered = with_row_number(
        metadata.select(*key_cols), [], key_cols, F.col("task"), "number"
    )
    return numbered.select(
        *key_cols, (F.col("number") % num_shards).cast("int").alias("shard")
    )


def _build_posting_lists(docs: DataFrame, segment_bytes: int) -> DataFrame:
    def index_partition(batches: Batches) -> Batches:
        text_chunks = chunks(batches, segment_bytes)
        segments = (
            chunk[start:][:MAX_DOCS]
            for chunk in text_chunks
            for start in range(0, len(chunk), MAX_DOCS)
        )
        for segment_id, batch in enumerate(segments):
            yield _invert_segment(
                batch.sort_by("doc_id"), TaskContext.get().partitionId(), segment_id
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(index_partition, _POSTING_LISTS_SCHEMA)


def _invert_segment(
    batch: pa.RecordBatch, partition_id: int, segment_id: int
) -> pa.RecordBatch:
    """Build the posting lists for one segment, whose documents are numbered in id order."""
    tokens = tokenize(batch["text"], split_punctuation=True)
    terms, docs, counts = count_pairs(tokens.ids, tokens.rows)
    metadata_term = tokens.ids[-1]
    starts = run_starts(terms)
    counts[terms == metadata_term] = tokens.sizes - 1
    offsets = np.append(starts, len(terms))
    metadata_selector = pa.array(
        np.zeros(len(starts), np.int8), mask=np.arange(len(starts)) != metadata_term
    )
    return pa.record_batch(
        {
            "task": np.full(len(starts), partition_id, np.int32),
            "segment": np.full(len(starts), segment_id, np.int32),
            "term": tokens.terms,
            "doc_count": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "term_count": np.add.reduceat(counts, starts),
            "docs": _pack_runs(offsets, docs.astype("<u2")),
            "counts": _pack_runs(offsets, counts.astype("<u4")),
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]).take(
                metadata_selector
            ),
        }
    )


def _pack_runs(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each run of numbers into a binary value to avoid per-element overhead in Spark."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _unpack_runs(runs: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(runs.to_numpy()), dtype)


def _count_query_terms(items: DataFrame) -> DataFrame:
    """Count the occurrences of each term in each distinct item."""
    distinct_items = items.select("item_id", text_or_empty().alias("text")).distinct()
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    query_terms = distinct_items.select(
        F.struct("item_id", text_digest().alias("digest")).alias("query"),
        F.explode(F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)).alias(
            "term"
        ),
    )
    return query_terms.groupBy("query", "term").agg(F.count("*").alias("repeats"))


def _build_weighted_queries(query_terms: DataFrame, weights: DataFrame) -> DataFrame:
    entries = F.expr(
        "collect_list(struct(term, weight * repeats AS weight)) AS entries"
    )
    return (
        null_safe_join(query_terms, weights, ["term"], "inner")
        .groupBy("query")
        .agg(entries)
    )


class _SegmentPostings:
    """The posting lists loaded on a shard for one segment."""

    def __init__(self, postings: pa.Table, corpus: Row):
        metadata = postings.filter(postings["doc_ids"].is_valid())
        self.doc_ids = metadata["doc_ids"].combine_chunks().flatten()
        doc_lengths = _unpack_runs(metadata["counts"], "<u4").astype(object)
        scaled_lengths = _B * doc_lengths * corpus.docs // max(corpus.terms, 1)
        self._norms = _K1 * (100 - _B + scaled_lengths.astype(np.int64))
        postings = postings.filter(postings["doc_ids"].is_null()).sort_by(
            [("doc_count", "descending")]
        )
        self._terms = postings["term"].combine_chunks()
        self._sizes = postings["doc_count"].to_numpy()
        self._docs = _unpack_runs(postings["docs"], "<u2")
        self._counts = _unpack_runs(postings["counts"], "<u4")

    def search(
        self, queries: pa.ListArray, min_scores: np.ndarray, k: int
    ) -> Iterator[ScoredDocs]:
        """Yield each query's top ``k`` documents, one block of queries at a time."""
        entries = queries.flatten()
        term_ids = lookup_term_indices(entries.field("term"), self._terms)
        query = run_ids(queries.value_lengths().to_numpy())[term_ids >= 0]
        weight = entries.field("weight").to_numpy()[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        posting_counts = np.bincount(query, self._sizes[term_ids], len(queries)).astype(
            np.int64
        )
        unique_term_ids, term_ids = np.unique(term_ids, return_inverse=True)
        tables = self._tables(unique_term_ids)
        cursors = Cursors(
            query, tables.offsets[term_ids], tables.offsets[term_ids + 1], weight
        )
        for block in slices_by_size(posting_counts, _BLOCK_POSTINGS):
            span = slice(*np.searchsorted(query, [block.start, block.stop]))
            yield top_k_documents(
                tables, Cursors(*(column[span] for column in cursors)), min_scores, k
            )

    def _tables(self, term_ids: np.ndarray) -> ImpactTables:
        indices = concat_ranges(
            offsets_of(self._sizes)[term_ids], self._sizes[term_ids]
        )
        docs, counts = (
            column[indices].astype(np.int64) for column in (self._docs, self._counts)
        )
        impacts = 10**9 * counts // (1000 * counts + self._norms[docs])
        return ImpactTables(self._sizes[term_ids], docs, impacts)


def _search_shard(corpus: Row, k: int, batches: Batches) -> Batches:
    """Load a shard's postings and run its queries. Postings must come first, sorted by segment."""
    posting_batches, segments = [], []
    for batch in batches:
        num_posting_rows = batch["query"].null_count
        if num_posting_rows:
            posting_batches.append(batch[:num_posting_rows])
        if num_posting_rows < len(batch):
            if posting_batches:
                segments = list(
                    _segments(pa.Table.from_batches(posting_batches), corpus)
                )
                posting_batches = []
            if segments:
                yield _search_segments(segments, batch[num_posting_rows:], k)


def _segments(postings: pa.Table, corpus: Row) -> Iterable[_SegmentPostings]:
    starts = run_starts(postings["task"].to_numpy(), postings["segment"].to_numpy())
    for start, stop in zip(starts, [*starts[1:], len(postings)]):
        yield _SegmentPostings(postings[start:stop], corpus)


def _search_segments(
    segments: list[_SegmentPostings], queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Search segments in order, using the current k-th score as the minimum for the next segment.

    Ties at that score are kept and resolved by the final ranking in Spark.
    """
    min_scores, doc_offset = np.ones(len(queries), np.int64), 0
    top_k = ScoredDocs(*np.zeros((3, 0), np.int64))
    for segment in segments:
        blocks = segment.search(queries["entries"], min_scores, k)
        hits = [block._replace(doc=block.doc + doc_offset) for block in blocks]
        candidates = ScoredDocs(*map(np.concatenate, zip(top_k, *hits)))
        order, rank = rank_within_query(*candidates)
        kth = order[rank == k - 1]
        min_scores[candidates.query[kth]] = candidates.score[kth]
        top_k = ScoredDocs(
            *(
                column[candidates.score >= min_scores[candidates.query]]
                for column in candidates
            )
        )
        doc_offset += len(segment.doc_ids)
    doc_ids = pa.concat_arrays([segment.doc_ids for segment in segments]).take(
        top_k.doc
    )
    query_keys = queries["query"].take(top_k.query)
    return pa.record_batch(
        {"query": query_keys, "doc_id": doc_ids, "score": top_k.score}
    )
