"""Prefix trie of conversations, whose shared prefixes a trainer or server computes only once.

A turn's id is a 128-bit number derived from the SHA-256 of its role and text. A key is the id of
a starting node followed by the ids of the turns after it, each 16 bytes and big-endian, so texts
are never shuffled. The distinct keys are range-partitioned, and each task inserts its keys into
adaptive radix trees of bounded size. Only byte depths at a turn boundary become trie nodes.

A frequent prefix is therefore spread over many trees. Each tree receives the key that precedes its
first one, which identifies the nodes an earlier tree has already counted. Partial results for a
node on the boundary between trees can then be summed, and all other nodes need no merging.

A long conversation is split into chunks (see ``legs``), each with its own key. The trees of the
later chunks are aggregated first, and each chunk then brings the totals of the subtree below its
end node into its own tree.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickmart.llm.legs import (
    ID_BYTES,
    PersistFn,
    split_into_chunks,
    end_node_id,
    node_id,
    with_turn_content,
)
from tickmart.llm.radix_tree import RadixTree, common_prefix_length
from tickmart.operators.rows import null_safe_join
from tickmart.sources.scratch import stage, staging

TURNS_PER_TREE = 200_000
TURNS_PER_CHUNK = 4096

_BATCH_ROWS = 10_000
_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_SUM_COLUMNS = ("n_convs", *_SUBTREE_COLUMNS)
_NUMERIC_COLUMNS = ("conv_id", "depth", "parent_conv_id", "turn_bytes", *_SUM_COLUMNS)
_PARTIAL_NODE_SCHEMA = pa.schema(
    {"node_id": pa.binary(), "parent_id": pa.binary()}
    | dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())
    | {"is_border": pa.bool_()}
)

Batches = Iterator[pa.RecordBatch]


class PrefixTrie(NamedTuple):
    """A conversation trie. ``nodes`` has one row per distinct prefix, including the empty root:

    - ``node_id``, ``parent_id``: depend only on the prefix's turns and ``turns_per_leg``.
    - ``depth``: the number of turns in the prefix.
    - ``conv_id``, ``parent_conv_id``: the minimum conversation id of the node and of its parent.
      The node's own turn is turn number ``depth`` of ``conv_id``.
    - ``n_convs``: the number of conversations that start with the prefix.
    - ``n_children``, ``n_leaves``: the number of children, and of leaves at or below the node.
    - ``turn_bytes``: the UTF-8 size of the turn's text.
    - ``saved_tokens``: the bytes saved by prefix sharing, which is the sum of
      ``turn_bytes * (n_convs - 1)`` over the node and its descendants.

    ``endings`` maps each ``conv_id`` to the ``node_id`` at which the conversation ends.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return ``nodes`` with ``role`` and ``text`` from the turns the trie was built from.

        Together with ``endings``, this stores every conversation with shared prefixes deduplicated.
        The root's role and text are null; a null in a turn is returned as an empty string.
        """
        with staging() as persist:
            return stage(with_turn_content(self.nodes, turns, persist))

    def ending_digests(self) -> DataFrame:
        """Return ``node_id`` and ``ends_sha256``, a hash of the conversation ids that end there.

        The ids are sorted ascending and comma-joined per range partition. Hashing cannot be
        parallelized, so one task then streams a node's segments without materializing the list.
        """
        partitioned = self.endings.repartitionByRange("conv_id")
        ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        segments = (
            partitioned.withColumn("piece", F.spark_partition_id())
            .groupBy("node_id", "piece")
            .agg(ids.cast("binary").alias("ids"))
        )
        ordered = segments.repartition("node_id").sortWithinPartitions(
            "node_id", "piece"
        )
        return ordered.drop("piece").mapInArrow(
            _compute_node_digests, "node_id binary, ends_sha256 string"
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_tree: int = TURNS_PER_TREE,
    turns_per_leg: int = TURNS_PER_CHUNK,
) -> PrefixTrie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with ties
    broken by turn id; duplicate rows count as separate turns. Rows with a null ``conv_id`` are
    ignored. Ids in ``conversations`` that have no turns end at the root. With no conversations
    there are no nodes. Texts and conversations are never truncated. ``turns_per_tree`` bounds the
    size of a task and ``turns_per_leg`` the size of a row; neither affects the counts.
    """
    with staging() as persist:
        chunks, chained = split_into_chunks(
            turns, conversations, turns_per_leg, persist
        )
        chunks = _mark_as_last_chunk(chunks)
        if chained is not None:
            later_nodes = _build_partial_nodes(
                _mark_as_last_chunk(chained.where("start > 0")), turns_per_tree, persist
            )
            chunk_roots = _merge_boundary_nodes(later_nodes.where("parent_id IS NULL"))
            chunks = chunks.unionByName(
                persist(_with_subtree_totals(chained, chunk_roots))
            )
        # The root of a later chunk duplicates the end node of the previous chunk.
        is_duplicate = F.expr("parent_id IS NULL AND depth > 0")
        partial_nodes = _build_partial_nodes(chunks, turns_per_tree, persist).where(
            ~is_duplicate
        )
        endings = chunks.where("is_last").select(
            "conv_id", end_node_id().alias("node_id")
        )
        return PrefixTrie(
            stage(
                _combine_nodes(
                    partial_nodes, persist(_merge_boundary_nodes(partial_nodes))
                )
            ),
            stage(endings),
        )


def _mark_as_last_chunk(chunks: DataFrame) -> DataFrame:
    zero_totals = dict.fromkeys(_SUBTREE_COLUMNS, F.lit(0).cast("long"))
    return chunks.withColumns(zero_totals | {"is_last": F.lit(True)})


def _with_subtree_totals(chunks: DataFrame, chunk_roots: DataFrame) -> DataFrame:
    """Add the subtree totals below each chunk's end node. The window has one small row per chunk.

    A chunk root's totals go only to the earlier chunks of its minimum ``conv_id``, so each ancestor
    counts them once. The root itself was counted as a leaf there, so one leaf is subtracted.
    """
    join_keys = ["conv_id", "start"]
    desc_window = Window.partitionBy("conv_id").orderBy(F.desc("start"))
    later_chunks = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    joined = chunks.select(join_keys).join(
        chunk_roots.withColumnRenamed("depth", "start"), join_keys, "left"
    )
    totals = joined.select(
        *join_keys,
        F.lag("n_children").over(desc_window).alias("n_children"),
        F.sum(F.col("n_leaves") - 1).over(later_chunks).alias("n_leaves"),
        F.sum("saved_tokens").over(later_chunks).alias("saved_tokens"),
        F.lag("start").over(desc_window).isNull().alias("is_last"),
    )
    return chunks.join(totals.fillna(0, list(_SUBTREE_COLUMNS)), join_keys)


def _build_partial_nodes(
    chunks: DataFrame, turns_per_tree: int, persist: PersistFn
) -> DataFrame:
    """Range-partition the distinct chunks and compute each local tree's partial node aggregates."""
    total_size = chunks.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(total_size / turns_per_tree), parallelism)
    distinct = chunks.groupBy(
        F.concat("stem", "ids").alias("key"), "sizes", "start"
    ).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *(F.sum(name).alias(name) for name in _SUBTREE_COLUMNS),
    )
    partitioned = distinct.repartitionByRange(num_partitions, "key")
    paths = persist(partitioned.withColumn("range", F.spark_partition_id()))
    return persist(
        paths.unionByName(_preceding_keys(paths), allowMissingColumns=True)
        .repartitionById(num_partitions, "range")
        .sortWithinPartitions("range", "key")
        .select(*_Path._fields)
        .mapInArrow(
            partial(_build_local_tries, turns_per_tree),
            from_arrow_schema(_PARTIAL_NODE_SCHEMA),
        )
    )


def _preceding_keys(paths: DataFrame) -> DataFrame:
    """Assign each range's last key to the next range. The window has only one row per range."""
    last_keys = paths.groupBy("range").agg(F.max("key").alias("key"))
    return last_keys.withColumn(
        "range", F.lead("range").over(Window.orderBy("range"))
    ).dropna()


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    return (
        partial_nodes.where("is_border")
        .groupBy("node_id", "parent_id", "depth", "turn_bytes")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )


def _combine_nodes(partial_nodes: DataFrame, boundary: DataFrame) -> DataFrame:
    """Union all nodes. Only children of boundary nodes need a join to get ``parent_conv_id``."""
    interior = partial_nodes.where("NOT is_border")
    is_resolved = F.col("parent_conv_id").isNotNull()
    parents = boundary.selectExpr("node_id AS parent_id", "conv_id AS parent_conv_id")
    unresolved = (
        interior.where(~is_resolved).select(*boundary.columns).unionByName(boundary)
    )
    columns = ["node_id", "parent_id", *_NUMERIC_COLUMNS]
    resolved = null_safe_join(unresolved, parents, ["parent_id"]).select(*columns)
    return interior.where(is_resolved).select(*columns).unionByName(resolved)


class _Path(NamedTuple):
    """A distinct chunk. A marker row for a range's preceding key has only ``key`` set."""

    key: bytes
    sizes: list[int] | None
    start: int | None
    conv_id: int | None
    n_convs: int | None
    n_children: int | None
    n_leaves: int | None
    saved_tokens: int | None


@dataclass(slots=True)
class _Share:
    """A node's partial aggregates within one local tree."""

    node_id: bytes
    parent: "_Share | None"
    depth: int
    turn_bytes: int
    is_inherited: bool = False
    is_border: bool = False
    conv_id: float = math.inf
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    @property
    def parent_id(self) -> bytes | None:
        return self.parent.node_id if self.parent else None

    @property
    def parent_conv_id(self) -> float | None:
        return (
            self.parent.conv_id if self.parent and not self.parent.is_border else None
        )


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _build_local_tries(turns_per_tree: int, batches: Batches) -> Batches:
    paths, num_turns, preceding_key = [], 0, None
    for path in map(_Path._make, _rows(batches)):
        if paths and (path.sizes is None or num_turns >= turns_per_tree):
            yield from _to_record_batches(_compute_partial_nodes(paths, preceding_key))
            paths, num_turns, preceding_key = [], 0, paths[-1].key
        if path.sizes is None:
            preceding_key = path.key
        else:
            paths.append(path)
            num_turns += len(path.sizes) + 1
    if paths:
        yield from _to_record_batches(_compute_partial_nodes(paths, preceding_key))


def _compute_partial_nodes(
    paths: list[_Path], preceding_key: bytes | None
) -> list[_Share]:
    """Aggregate one tree's nodes. Nodes shared with the preceding key were already counted."""
    nodes = _build_turn_nodes(paths)
    if preceding_key is not None:
        prefix_length = common_prefix_length(
            preceding_key, paths[0].key, 0, len(preceding_key)
        )
        inherited = nodes[: prefix_length // ID_BYTES]
        for node in inherited:
            node.is_inherited = node.is_border = True
        if prefix_length == len(preceding_key):
            # The previous tree counted its last key as a leaf, but this tree extends that key.
            inherited[-1].n_leaves -= 1
    parent = None
    for node in reversed(nodes):
        is_new = not node.is_inherited
        # Nodes are in preorder, so a parent immediately precedes its first child.
        node.n_leaves += node is not parent
        node.saved_tokens += (node.n_convs - is_new) * node.turn_bytes
        if parent := node.parent:
            parent.is_border |= node.is_border
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += is_new
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens
    return nodes


def _build_turn_nodes(paths: list[_Path]) -> list[_Share]:
    """Build a tree's chunk roots and turn nodes in preorder, counting only chunks that end at each.

    Chunk roots, end nodes of continued chunks and the last node are marked as boundary nodes,
    because other trees may contribute to them.
    """
    tree = RadixTree()
    paths_by_key = {path.key: path for path in paths}
    for path in paths:
        tree.insert(path.key, path)
    nodes, ancestors = [], []
    for num_ids, key, ending_path in islice(tree.prefixes(ID_BYTES), 1, None):
        chunk = paths_by_key[key]
        root_id = key[:ID_BYTES]
        num_turns = num_ids - 1
        del ancestors[num_turns:]
        if num_turns:
            parent = ancestors[-1][0]
            hasher = ancestors[-1][1].copy()
            hasher.update(key[num_turns * ID_BYTES : num_ids * ID_BYTES])
            current_id = node_id(root_id, hasher.digest())
            node = _Share(
                current_id, parent, chunk.start + num_turns, chunk.sizes[num_turns - 1]
            )
        else:
            node = _Share(root_id, None, chunk.start, 0, is_border=True)
            hasher = hashlib.sha256()
        if ending_path:
            node.conv_id, node.n_convs = ending_path.conv_id, ending_path.n_convs
            node.n_children, node.n_leaves = (
                ending_path.n_children,
                ending_path.n_leaves,
            )
            node.saved_tokens = ending_path.saved_tokens
            node.is_border |= ending_path.n_children > 0
        nodes.append(node)
        ancestors.append((node, hasher))
    nodes[-1].is_border = True
    return nodes


def _to_record_batches(nodes: Iterable[_Share]) -> Batches:
    for rows in batched(
        map(attrgetter(*_PARTIAL_NODE_SCHEMA.names), nodes), _BATCH_ROWS
    ):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PARTIAL_NODE_SCHEMA)


def _compute_node_digests(batches: Batches) -> Batches:
    def hash_segments(segments: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for index, (_, ids) in enumerate(segments):
            hasher.update(b"," + ids if index else ids)
        return hasher.hexdigest()

    nodes = (
        (node, hash_segments(segments))
        for node, segments in groupby(_rows(batches), itemgetter(0))
    )
    for rows in batched(nodes, _BATCH_ROWS):
        yield pa.record_batch(list(map(list, zip(*rows))), ["node_id", "ends_sha256"])
