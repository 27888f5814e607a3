"""Consistent-hash sharding with a lookup table (Eisenbud et al., "Maglev", NSDI 2016).

Slot counts differ by at most one between shards, and adding or removing a shard reassigns close to
the minimum number of rows. The table depends only on the shard IDs and the table size, never on
the data, so assigning rows requires no shuffle or extra pass.
"""

import hashlib
import math
from collections.abc import Iterable
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.binding import constant

MAX_TABLE_SIZE = 1 << 22


def build_maglev_table(shards: Iterable[int], size: int) -> list[int]:
    """Build the slot-to-shard table, giving each shard its next free slot in round-robin order.

    Each shard's probe sequence starts at a hashed offset and advances by a hashed step. Because the
    table size is prime, the sequence visits every slot.
    """
    shards = sorted(set(shards))
    if not 0 < len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(f"need 1 <= shards <= table size <= {MAX_TABLE_SIZE}")
    if size < 2 or any(size % factor == 0 for factor in range(2, math.isqrt(size) + 1)):
        raise ValueError(f"the table size must be prime, and {size} is not")
    cursors = {shard: _hash("start", shard) % size for shard in shards}
    steps = {shard: _hash("step", shard) % (size - 1) + 1 for shard in shards}
    slot_to_shard: list[int | None] = [None] * size
    for shard in islice(cycle(shards), size):
        slot = cursors[shard]
        while slot_to_shard[slot] is not None:
            slot = (slot + steps[shard]) % size
        slot_to_shard[slot], cursors[shard] = shard, slot
    return slot_to_shard


def assign_shards(
    df: DataFrame, key: Column | str, shards: Iterable[int], table_size: int = 65_537
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to and the ``shard`` that owns the slot.

    Equal keys share a slot, so duplicate rows are co-located. Null is hashed like any other key.
    Existing ``slot`` and ``shard`` columns are replaced. Empty input produces empty output. With at
    least 100 slots per shard, slot counts differ by at most 1% between shards.
    """
    slot_to_shard = constant(build_maglev_table(shards, table_size), "array<int>")
    lookup = df.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )
    with_slot = df.withColumn(
        "slot", F.pmod(F.xxhash64(key), table_size).cast("int")
    ).drop("shard")
    # Safe to broadcast: the lookup table has at most MAX_TABLE_SIZE rows of two integers.
    sharded_df = with_slot.join(
        F.broadcast(lookup), with_slot["slot"] == lookup["slot"], "left"
    )
    return sharded_df.drop(lookup["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are split across tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _hash(salt: str, shard: int) -> int:
    return int.from_bytes(hashlib.sha256(f"{salt}:{shard}".encode()).digest()[:8])
