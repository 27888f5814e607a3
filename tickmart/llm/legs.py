"""Split conversations into chunks of turn ids so that no row or task holds a long conversation.

All conversations are split at the same depths. A chunk's ``stem`` is the id of its parent trie
node, where the previous chunk ends. Identical chunks with the same ``stem`` therefore represent the
same path in the trie.
"""

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm.texts import text_or_empty
from tickmart.operators.rows import semi_join, null_safe_join, without
from tickmart.operators.sequences import with_row_number

ID_BYTES = 16
ROOT_ID = bytes(ID_BYTES)

PersistFn = Callable[[DataFrame], DataFrame]


def node_id(parent_id: bytes, digest: bytes) -> bytes:
    """Return the id of the node reached from ``parent_id``, given the SHA-256 of the turn ids."""
    return hashlib.sha256(parent_id + digest[:ID_BYTES]).digest()[:ID_BYTES]


def end_node_id() -> Column:
    """Return the id of the trie node where a chunk ends."""
    end_id = _short_hash(F.concat("stem", _short_hash(F.col("ids"))))
    return F.when(F.length("ids") > 0, end_id).otherwise(F.col("stem"))


def split_into_chunks(
    turns: DataFrame,
    conversations: DataFrame | None,
    turns_per_chunk: int,
    persist: PersistFn,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the chunks of single-chunk conversations and those of longer ones (or None).

    Each chunk has a ``conv_id``, a ``start`` depth, a parent node id (``stem``), its turn ``ids``
    concatenated into one byte string, and the ``sizes`` of the turn texts.
    """
    entries = persist(_build_turn_entries(turns, conversations))
    lengths = entries.groupBy("conv_id").agg(F.count("entry").alias("length"))
    long_convs = persist(lengths.filter(F.col("length") > turns_per_chunk))
    short_convs = _group_into_chunks(
        without(entries, long_convs, ["conv_id"]), F.lit(0)
    )
    single_chunks = persist(short_convs.withColumn("stem", F.lit(ROOT_ID)))
    if long_convs.isEmpty():
        return single_chunks, None
    numbered = _with_depth(
        semi_join(entries.filter("entry IS NOT NULL"), long_convs, ["conv_id"]), persist
    )
    chunks = persist(
        _group_into_chunks(
            numbered, F.expr(f"depth - 1 - (depth - 1) % {turns_per_chunk:d}")
        )
    )
    parent_ids = (
        chunks.select("conv_id", "start", _short_hash(F.col("ids")).alias("digest"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "start")
        .mapInArrow(_chain_digests, "conv_id long, start long, stem binary")
    )
    return single_chunks, persist(chunks.join(parent_ids, ["conv_id", "start"]))


def with_turn_content(
    positions: DataFrame, turns: DataFrame, persist: PersistFn
) -> DataFrame:
    """Add the ``role`` and ``text`` of the turn at each ``conv_id`` and ``depth``, null if absent.

    Turns are numbered without their text, and duplicate texts are shuffled only once per task.
    """
    numbered = _with_depth(_build_turn_entries(turns, None), persist)
    turn_ids = numbered.selectExpr("conv_id", "depth", "entry.id AS turn_id")
    contents = turns.select(
        _role().alias("role"), text_or_empty().alias("text")
    ).distinct()
    with_ids = null_safe_join(positions, turn_ids, ["conv_id", "depth"])
    return null_safe_join(
        with_ids, contents.withColumn("turn_id", _turn_id()), ["turn_id"]
    ).drop("turn_id")


def _role() -> Column:
    return F.coalesce(F.col("role").cast("string"), F.lit(""))


def _turn_id() -> Column:
    return _short_hash(
        F.concat_ws(":", F.octet_length(_role()), _role(), text_or_empty())
    )


def _short_hash(content: Column) -> Column:
    return F.substring(F.unhex(F.sha2(content, 256)), 1, ID_BYTES)


def _build_turn_entries(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Build an ``entry`` without text for each turn, plus a null one per id in ``conversations``."""
    conv_id = F.col("conv_id").cast("long")
    entry = F.struct(
        "turn", _turn_id().alias("id"), F.octet_length(text_or_empty()).alias("size")
    )
    entries = turns.select(conv_id, entry.alias("entry"))
    if conversations is not None:
        conv_ids = conversations.select(conv_id).distinct()
        entries = entries.unionByName(conv_ids, allowMissingColumns=True)
    return entries.filter("conv_id IS NOT NULL")


def _with_depth(entries: DataFrame, persist: PersistFn) -> DataFrame:
    """Add each entry's ``depth``. The ``copy`` salt lets duplicate rows span range partitions."""
    salted = persist(entries.withColumn("copy", F.monotonically_increasing_id()))
    partitioned = salted.repartitionByRange("conv_id", "entry", "copy").drop("copy")
    with_partition_id = persist(partitioned.withColumn("range", F.spark_partition_id()))
    return with_row_number(
        with_partition_id, ["conv_id"], ["entry"], F.col("range"), "depth"
    )


def _group_into_chunks(entries: DataFrame, start: Column) -> DataFrame:
    return (
        entries.groupBy("conv_id", start.cast("long").alias("start"))
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .selectExpr(
            "conv_id",
            "start",
            "unhex(array_join(transform(entries.id, id -> hex(id)), '')) AS ids",
            "entries.size AS sizes",
        )
    )


def _chain_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's ``digest`` with its ``stem``. A conversation's chunks must be sorted."""
    end_id = ROOT_ID
    for batch in batches:
        parent_ids = []
        for start, digest in zip(
            batch["start"].to_pylist(), batch["digest"].to_pylist()
        ):
            parent_ids.append(end_id if start else ROOT_ID)
            end_id = node_id(parent_ids[-1], digest)
        yield batch.drop_columns("digest").append_column(
            "stem", pa.array(parent_ids, pa.binary())
        )
