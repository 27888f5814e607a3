"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

Two texts share an edge if they share a band and their exact similarity meets the threshold.
Clusters are the connected components, computed without enumerating all pairs in any bucket:

1. Exact duplicates are collapsed into one node.
2. Each node is verified against one pivot in each of its buckets. This merges a group of near
   duplicates of any size at linear cost.
3. A bucket may still contain multiple clusters, e.g. when pages share a template. Its members are
   rebucketed by their rarest shingles, at least one of which two similar texts must share (prefix
   filtering). This prunes most candidates, and a second pivot pass merges most of the rest.
4. The remaining nodes are resolved exactly. They are packed into size-bounded blocks, and blocks
   that share a prefix shingle are compared within tasks, which skip already connected pairs and
   return only edges that merge two clusters.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.llm.arrays import to_list_array, run_ids, run_starts, slices_by_size
from tickmart.llm.probminhash import (
    Shingles,
    lsh_band_keys,
    build_shingles,
    compute_signatures,
    jaccard_similarities,
)
from tickmart.llm.texts import (
    CHUNK_BYTES,
    byte_sizes,
    chunks,
    text_digest,
    text_or_empty,
)
from tickmart.operators.graphs import connected_components
from tickmart.operators.rows import first_per_key, null_safe_join
from tickmart.sources.scratch import stage, staging

Batches = Iterable[pa.RecordBatch]
PersistFn = Callable[[DataFrame], DataFrame]

_EDGE_SCHEMA = "a long, b long"
_ROUNDING_TOLERANCE = 1e-9
_FILTER_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDuplicateMatcher:
    """Similarity settings and batch operations for near-duplicate detection.

    With the default bands, the probability that a pair shares no band is 6 in 100,000 at
    similarity 0.8 and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def sketch(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its LSH band keys in ``buckets``."""
        for chunk in chunks(batches):
            shingles = build_shingles(chunk["text"], self.shingle_words)
            keys = lsh_band_keys(
                compute_signatures(shingles, self.bands * self.band_rows), self.bands
            )
            buckets = to_list_array(np.arange(len(keys) + 1) * self.bands, keys.ravel())
            yield chunk.drop_columns("text").append_column("buckets", buckets)

    def list_shingles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Explode ``text`` into shingle hashes (``bucket``) and normalized weights (``share``)."""
        for chunk in chunks(batches):
            shingles = build_shingles(chunk["text"], self.shingle_words)
            text_indices = run_ids(shingles.sizes)
            normalized_weights = (
                shingles.weights
                / np.bincount(text_indices, shingles.weights)[text_indices]
            )
            rows = chunk.drop_columns("text").take(text_indices)
            rows = rows.append_column(
                "bucket", pa.array(shingles.hashes.view(np.int64))
            )
            yield rows.append_column("share", pa.array(normalized_weights))

    def verify_pairs(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the (``a``, ``b``) pairs whose ``text`` and ``pivot_text`` are similar."""
        for batch in batches:
            sizes = byte_sizes(batch["text"]) + byte_sizes(batch["pivot_text"])
            for pairs in map(batch.__getitem__, slices_by_size(sizes, CHUNK_BYTES)):
                pivot_starts = run_starts(pairs["b"].to_numpy())
                texts = pa.concat_arrays(
                    [pairs["text"], pairs["pivot_text"].take(pivot_starts)]
                )
                shingles = build_shingles(texts, self.shingle_words)
                runs = enumerate(pairwise([*pivot_starts, len(pairs)]), len(pairs))
                match_masks = [
                    self._similar(shingles, pivot, np.arange(*run))
                    for pivot, run in runs
                ]
                yield pairs.select(["a", "b"]).filter(np.concatenate(match_masks))

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges that merge the clusters of all similar rows that share a bucket.

        Probe-side rows (``is_guest``) are compared with build-side rows (``is_host``).
        """
        shingles = build_shingles(tile["text"].combine_chunks(), self.shingle_words)
        buckets = (
            tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        roots, edges = tile["root"].to_numpy().copy(), []
        is_probe = tile["is_guest"].to_numpy()
        build_rows = np.flatnonzero(tile["is_host"])
        for probe_row in np.flatnonzero(is_probe):
            candidates = build_rows[roots[build_rows] != roots[probe_row]]
            if probe_row in build_rows:
                candidates = candidates[candidates < probe_row]
            candidates = candidates[
                (buckets[candidates] == buckets[probe_row]).any(axis=1)
            ]
            batch_size = 8
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                for matched_root in np.unique(
                    roots[batch[self._similar(shingles, probe_row, batch)]]
                ):
                    edges.append((roots[probe_row], matched_root))
                    roots[roots == matched_root] = roots[probe_row]
                candidates = candidates[roots[candidates] != roots[probe_row]]
                batch_size = 8 * batch_size
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    def _similar(self, shingles: Shingles, text: int, others: np.ndarray) -> np.ndarray:
        return (
            jaccard_similarities(shingles, text, others)
            >= self.threshold - _ROUNDING_TOLERANCE
        )


def cluster_near_duplicates(
    docs: DataFrame,
    matcher: NearDuplicateMatcher = NearDuplicateMatcher(),
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, the text ``digest``, ``class_id`` and ``is_first`` for every row.

    ``class_id`` is the minimum ID in the cluster. ``is_first`` flags the row with that ID, breaking
    ties by lowest digest; duplicates of that row are also flagged. Null IDs sort last. Null text is
    treated as empty, and all texts without words form one cluster. Other columns are ignored, and
    empty input yields empty output. ``block_bytes`` limits the work per task and does not affect
    results.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )
    with staging() as keep:
        sketches = keep(
            texts.mapInArrow(
                matcher.sketch, "doc_id long, digest binary, buckets array<long>"
            ).withColumn("node", F.monotonically_increasing_id())
        )
        nodes = keep(first_per_key(sketches.drop("doc_id"), ["digest"], ["node"]))
        members = keep(_bucket_members(nodes))
        pivot_pairs = members.selectExpr("node AS a", "pivot AS b").distinct()
        candidate_ids = members.selectExpr(
            "explode(array(node, pivot)) AS node"
        ).distinct()
        candidates = keep(_join_texts(nodes.join(candidate_ids, "node"), texts))
        roots = connected_components(
            _verify_candidates(pivot_pairs, candidates, matcher), keep
        )
        roots = _resolve_mixed_buckets(
            members, candidates, roots, matcher, block_bytes, keep
        )
        digest_roots = _with_root(nodes.select("digest", "node"), roots).select(
            "digest", "root"
        )
        clustered = keep(
            null_safe_join(
                sketches.select("doc_id", "digest"), digest_roots, ["digest"]
            )
        )
        representatives = first_per_key(
            clustered, ["root"], [F.asc_nulls_last("doc_id"), "digest"]
        )
        representatives = representatives.selectExpr(
            "root", "doc_id AS class_id", "digest AS first_digest"
        )
        is_first = "doc_id <=> class_id AND digest = first_digest AS is_first"
        labeled = null_safe_join(clustered, representatives, ["root"])
        return stage(labeled.selectExpr("doc_id", "digest", "class_id", is_first))


def drop_near_duplicates(
    docs: DataFrame, matcher: NearDuplicateMatcher = NearDuplicateMatcher()
) -> DataFrame:
    """Keep the first row of each cluster, with all its columns.

    Ties on both ID and text are broken by the lowest row hash. See ``cluster_near_duplicates``
    for null handling and other edge cases.
    """
    representatives = cluster_near_duplicates(docs, matcher).filter("is_first")
    representatives = stage(representatives.groupBy("doc_id", "digest").count())
    keyed_rows = docs.select(
        "doc_id", text_digest().alias("digest"), F.struct("*").alias("row")
    )
    deduplicated = null_safe_join(
        keyed_rows, representatives, ["doc_id", "digest"], "left_semi"
    )
    if not representatives.filter("count > 1").isEmpty():
        with_tiebreaker = deduplicated.withColumn("tie", F.xxhash64(F.to_json("row")))
        deduplicated = first_per_key(with_tiebreaker, ["digest"], ["tie"])
    return deduplicated.select("row.*")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` (the minimum node) for each non-pivot member."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    with_pivot = null_safe_join(
        members, pivots.filter("size > 1").drop("size"), ["bucket"], "inner"
    )
    return with_pivot.filter("node <> pivot")


def _join_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join nodes to texts, deduplicating map-side so large duplicate groups do not cause skew."""
    return nodes.join(
        first_per_key(texts, ["digest"], ["doc_id"]).drop("doc_id"), "digest"
    )


def _verify_candidates(
    pivot_pairs: DataFrame, candidates: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    pairs = pivot_pairs.join(candidates.selectExpr("node AS a", "text"), "a")
    pairs = pairs.join(candidates.selectExpr("node AS b", "text AS pivot_text"), "b")
    return pairs.mapInArrow(matcher.verify_pairs, _EDGE_SCHEMA)


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _resolve_mixed_buckets(
    members: DataFrame,
    candidates: DataFrame,
    roots: DataFrame,
    matcher: NearDuplicateMatcher,
    block_bytes: int,
    keep: PersistFn,
) -> DataFrame:
    """Compare bucket members that are still in different clusters and return the updated roots."""
    unresolved = keep(
        _filter_mixed_buckets(_with_root(members, roots))
        .select("node", "root")
        .distinct()
    )
    if unresolved.isEmpty():
        return roots
    texts = unresolved.join(candidates.select("node", "text"), "node")
    prefix_shingles = keep(_prefix_filter_shingles(texts, matcher, keep))
    cross_cluster = prefix_shingles.filter("root <> pivot.root").groupBy("node", "root")
    best_pivots = keep(
        cross_cluster.agg(F.min_by("pivot", F.expr("lack + pivot.lack")).alias("pivot"))
    )
    if best_pivots.isEmpty():
        return roots
    verified_pairs = _verify_candidates(
        best_pivots.selectExpr("node AS a", "pivot.node AS b"), candidates, matcher
    )
    matched = best_pivots.join(verified_pairs.selectExpr("a AS node"), "node")
    roots = keep(
        _merged(roots, matched.selectExpr("root AS a", "pivot.root AS b"), keep)
    )
    unresolved = keep(
        _filter_mixed_buckets(
            _with_root(prefix_shingles.select("bucket", "node"), roots)
        )
    )
    if unresolved.isEmpty():
        return roots
    blocks = keep(_blocks(unresolved, candidates, block_bytes))
    tile_rows = _assign_blocks_to_tiles(
        _candidate_block_pairs(unresolved, blocks, keep), block_bytes
    ).join(blocks, "block")
    tiles = tile_rows.groupBy("host", "tile")
    return _merged(
        roots,
        tiles.applyInArrow(lambda tile: matcher.link_tile(tile), _EDGE_SCHEMA),
        keep,
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters, with the bucket ``size``."""
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.expr("min(root) < max(root)").alias("is_mixed")
    )
    return null_safe_join(members, bucket_stats.filter("is_mixed"), ["bucket"], "inner")


def _merged(roots: DataFrame, edges: DataFrame, keep: PersistFn) -> DataFrame:
    """Merge the clusters connected by ``edges`` and return the updated roots."""
    components = connected_components(edges, keep)
    remapped = roots.join(
        components.selectExpr("node AS root", "root AS new_root"), "root", "left"
    )
    return remapped.selectExpr("node", "coalesce(new_root, root) AS root").union(
        components
    )


def _prefix_filter_shingles(
    texts: DataFrame, matcher: NearDuplicateMatcher, keep: PersistFn
) -> DataFrame:
    """Return, as a ``bucket``, each shingle that could be the rarest shared by two similar texts.

    With shingles ordered from rare to frequent, let a and b be the fractions of each text's weight
    at or after that shingle. Their similarity is then at most 1 / (1 / a + 1 / b - 1). The ``lack``
    column holds 1 / a - 1, and a bucket's ``pivot`` is the member that minimizes it.
    """
    shingle_schema = "node long, root long, bucket long, share double"
    shared_shingles = _filter_mixed_buckets(
        keep(texts.mapInArrow(matcher.list_shingles, shingle_schema))
    )
    suffix_window = Window.partitionBy("node").orderBy(F.desc("size"), "bucket")
    prefix_ratio = 1 / F.sum("share").over(suffix_window) - 1
    max_ratio = 1 / matcher.threshold - 1 + _FILTER_TOLERANCE
    prefixes = shared_shingles.select(
        "bucket", "node", "root", prefix_ratio.alias("lack")
    )
    prefixes = keep(prefixes.filter(F.col("lack") <= max_ratio))
    pivots = prefixes.groupBy("bucket").agg(
        F.min(F.struct("lack", "node", "root")).alias("pivot")
    )
    return null_safe_join(prefixes, pivots, ["bucket"]).filter(
        F.expr("lack + pivot.lack") <= max_ratio
    )


def _blocks(
    unresolved: DataFrame, candidates: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each unresolved node to a ``block`` of about ``block_bytes`` of text.

    Large clusters get dedicated blocks, so blocks of the same cluster need not be compared. Other
    nodes are grouped by their largest bucket.
    """
    largest_buckets = unresolved.groupBy("node", "root").agg(
        F.max(F.struct("size", "bucket")).alias("top")
    )
    nodes = largest_buckets.join(candidates, "node").withColumn(
        "bytes", F.octet_length("text") + 256
    )
    clusters = nodes.groupBy("root").agg(
        (F.sum("bytes") > block_bytes / 4).alias("is_large")
    )
    blocking_key = F.expr("if(is_large, root, top.bucket)")
    nodes = null_safe_join(nodes, clusters, ["root"]).withColumn("home", blocking_key)
    block_counts = nodes.groupBy("home").agg(
        F.ceil(F.sum("bytes") / block_bytes).alias("parts")
    )
    block_id = F.expr("xxhash64(home, pmod(xxhash64(node), parts))").alias("block")
    return null_safe_join(nodes, block_counts, ["home"]).select(
        "node", "root", "bytes", "buckets", "text", block_id
    )


def _candidate_block_pairs(
    unresolved: DataFrame, blocks: DataFrame, keep: PersistFn
) -> DataFrame:
    """Return the block pairs that contain different clusters from the same bucket.

    The larger block is the build side (``host``) and the smaller is the probe side (``guest``).
    Blocks that contain only the bucket's dominant cluster appear on just one side of the join, so
    the cost of a huge cluster with a few outliers is linear in its size.
    """
    block_sizes = blocks.groupBy("block").agg(
        F.expr("struct(sum(bytes) AS bytes, block) AS one")
    )
    bucket_blocks = unresolved.join(blocks.select("node", "block"), "node").groupBy(
        "bucket", "block"
    )
    bucket_blocks = bucket_blocks.agg(
        F.expr("if(min(root) = max(root), min(root), NULL) AS sole")
    )
    bucket_blocks = keep(bucket_blocks.join(block_sizes, "block"))
    dominant_roots = bucket_blocks.groupBy("bucket", "sole").count().groupBy("bucket")
    dominant_roots = dominant_roots.agg(F.expr("max_by(sole, (count, sole)) AS main"))
    outlier_blocks = null_safe_join(bucket_blocks, dominant_roots, ["bucket"]).filter(
        "coalesce(sole <> main, true)"
    )
    pairs = bucket_blocks.join(
        outlier_blocks.selectExpr("bucket", "sole AS its", "one AS other"), "bucket"
    )
    return pairs.filter("coalesce(sole <> its, true)").selectExpr(
        "greatest(one, other).block AS host",
        "least(one, other).block AS guest",
        "least(one, other).bytes AS bytes",
    )


def _assign_blocks_to_tiles(block_pairs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign blocks to tiles of one build block and a size-bounded range of its probe blocks."""
    byte_offset = F.sum("bytes").over(
        Window.partitionBy("host").orderBy("guest")
    ) - F.col("bytes")
    tiled_pairs = block_pairs.distinct().withColumn(
        "tile", F.floor(byte_offset / block_bytes)
    )
    unpivot_expr = "stack(2, host, false, guest, true) AS (block, is_guest)"
    assignments = tiled_pairs.selectExpr("host", "tile", unpivot_expr).groupBy(
        "host", "tile", "block"
    )
    return assignments.agg(
        F.max("is_guest").alias("is_guest"), F.expr("block = host AS is_host")
    )
