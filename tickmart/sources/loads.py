"""Transactional tables with atomic multi-table commits.

Every write goes to a new ``write_id=<id>`` directory. A load commits by recording its directories
in a small commit log, ``finished_loads``, and readers scan only the directories recorded there.
Writes from a failed load are never committed, so no rollback or repair is needed.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickmart.operators.rows import without
from tickmart.sources import files
from tickmart.sources.scratch import ZSTD_WRITE_OPTIONS, staged
from tickmart.sources.tables import IncrementalTable, VersionedTable, partition_value


class PartitionWrite(NamedTuple):
    """The output of one write to one table partition. Write IDs sort in write order."""

    table_name: str
    write_id: str
    part: str | None


class CommitSnapshot(NamedTuple):
    """A version of ``finished_loads`` and the partition writes it references."""

    version: int = 0
    folders: frozenset[PartitionWrite] = frozenset()


class LoadTransaction:
    """An in-progress load, tracking the partition writes that will be visible once it commits."""

    def __init__(self, start: CommitSnapshot):
        self.folders = set(start.folders)
        self._number = start.version + 1
        self._steps = count()

    def new_write_id(self) -> str:
        """Generate a write ID. A random suffix avoids collisions with failed attempts at this load."""
        return f"{self._number:09}_{next(self._steps):04}_{uuid4().hex[:12]}"


class CommitLog:
    """Log of committed partition writes that have not been superseded by a later load.

    Each load adds a row per partition it writes; compaction reduces these to one per partition.
    ``is_new`` flags the rows added by the latest commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        ddl = "table_name STRING, write_id STRING, part STRING, is_new BOOLEAN"
        self.table = VersionedTable(spark, path, ddl, PartitionWrite._fields)
        self._last_read = CommitSnapshot()

    def current(self) -> CommitSnapshot:
        snapshot = self._last_read
        version = self.table.version()
        if version != snapshot.version:
            rows = (
                self.table.read_version(version)
                .select(*PartitionWrite._fields)
                .collect()
            )
            snapshot = self._last_read = CommitSnapshot(
                version, frozenset(map(PartitionWrite._make, rows))
            )
        return snapshot

    def folders(self) -> Collection[PartitionWrite]:
        """Return committed writes, with the transaction's own changes applied inside ``running``."""
        return (
            _ACTIVE_TRANSACTIONS.get({}).get(self.table.path) or self.current()
        ).folders

    @contextmanager
    def running(self) -> Iterator[LoadTransaction]:
        """Open a transaction that commits on success. Nested blocks join the outer transaction."""
        active_txns = _ACTIVE_TRANSACTIONS.get({})
        if self.table.path in active_txns:
            yield active_txns[self.table.path]
            return
        start = self.current()
        txn = LoadTransaction(start)
        token = _ACTIVE_TRANSACTIONS.set(active_txns | {self.table.path: txn})
        try:
            yield txn
        finally:
            _ACTIVE_TRANSACTIONS.reset(token)
        if txn.folders != start.folders:
            self._finish(start, frozenset(txn.folders))

    def stream(self) -> DataFrame:
        """Stream the partition writes added by each commit."""
        return self.table.stream().filter("is_new").select(*PartitionWrite._fields)

    def _finish(self, start: CommitSnapshot, writes: frozenset[PartitionWrite]) -> None:
        if self.table.version() != start.version:
            raise files.LockLost(
                f"another load has finished in {self.table.path} meanwhile"
            )
        rows = [
            write._asdict() | {"is_new": write not in start.folders} for write in writes
        ]
        columns = {
            name: [row[name] for row in rows] for name in self.table.schema.names
        }
        self.table.replace(
            self.table.spark.createDataFrame(pa.table(columns), self.table.schema)
        )
        self._last_read = CommitSnapshot(self.table.version(), writes)


@dataclass(frozen=True, eq=False)
class TransactionalTable(IncrementalTable):
    """A table whose readers see only committed loads. Supports at most one partition column.

    A write outside ``loads.running()`` commits in its own transaction.
    """

    loads: CommitLog = field(kw_only=True)

    def folders(self, partitions: Collection | None = None) -> list[PartitionWrite]:
        """Return this table's active writes, optionally filtered by partition value."""
        table_writes = [
            write for write in self.loads.folders() if write.table_name == self.name
        ]
        if partitions is None:
            return table_writes
        partition_values = {
            None if value is None else str(value) for value in partitions
        }
        return [write for write in table_writes if write.part in partition_values]

    def exists(self) -> bool:
        return bool(self.folders())

    def partitions(self) -> list[str | None]:
        """Return the stored partition values as sorted strings, nulls first."""
        return sorted(
            {write.part for write in self.folders()}, key=lambda value: value or ""
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        return self.scan(self.folders(partitions)).drop("write_id")

    def scan(self, writes: Iterable[PartitionWrite]) -> DataFrame:
        """Read the given partition writes, including the ``write_id`` column."""
        paths = sorted(map(self.location, writes))
        if not paths:
            return self._scan([], None).selectExpr("*", "string(NULL) AS write_id")
        schema = StructType(list(self.schema)).add("write_id", "string")
        return self.spark.read.load(
            paths, self.file_format, schema, basePath=self.path
        ).to(schema)

    def location(self, write: PartitionWrite) -> str:
        partition_dir = f"/{self._folder_name(write.part)}" if self.partition_by else ""
        return f"{self.path}/write_id={write.write_id}{partition_dir}"

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new, and return them read back from storage."""
        with self.loads.running() as txn:
            write_id, partition_values = txn.new_write_id(), [None]
            self._write(df, f"{self.path}/write_id={write_id}")
            if self.partition_by:
                partition_paths = files.glob(
                    self.spark, f"{self.path}/write_id={write_id}/*=*"
                )
                partition_values = list(map(partition_value, partition_paths))
            new_writes = {
                PartitionWrite(self.name, write_id, value) for value in partition_values
            }
            txn.folders |= new_writes
        return self.scan(new_writes)

    def insert_absent(self, df: DataFrame) -> DataFrame:
        """Append rows whose key is not already in the table. The input is evaluated only once."""
        if not self.exists():
            return self.append(df)
        with staged(self._conform(df), **ZSTD_WRITE_OPTIONS) as batch_df:
            return self.append(self.absent(batch_df))

    def replace(self, df: DataFrame, partitions: Collection | None = None) -> None:
        """Overwrite the whole table, or only ``partitions``, which must cover all rows in ``df``."""
        with self.loads.running() as txn:
            superseded_writes = self._all_folders(partitions)
            TransactionalTable.append(self, df)
            txn.folders -= set(superseded_writes)

    def folder_counts(self) -> Counter:
        """Count the directories scanned when reading each partition."""
        return Counter(write.part for write in self._all_folders(None))

    def compact(self, partitions: Collection) -> None:
        """Compact each given partition into a single directory of large, sorted files."""
        if partitions:
            self.replace(self.read(partitions), partitions)

    def superseded_folders(self) -> list[str]:
        """List superseded directories and those left by failed loads, for retention cleanup."""
        version, writes = self.loads.current()
        active_writes = {
            (write.write_id, write.part)
            for write in writes
            if write.table_name == self.name
        }

        def is_superseded(path: str) -> bool:
            write_id, _, partition_dir = path.rpartition("/write_id=")[2].partition("/")
            is_txn_closed = int(write_id.partition("_")[0]) <= version
            return (
                is_txn_closed
                and (write_id, partition_value(partition_dir) or None)
                not in active_writes
            )

        pattern = f"{self.path}/write_id=*{'/*=*' if self.partition_by else ''}"
        return list(filter(is_superseded, files.glob(self.spark, pattern)))

    def _all_folders(self, partitions: Collection | None) -> list[PartitionWrite]:
        return self.folders(partitions)

    def _write_options(self) -> dict[str, str]:
        return super()._write_options() | ZSTD_WRITE_OPTIONS

    def _merge(self, batch_df: DataFrame) -> None:
        self.replace(without(self.read(), batch_df, self.key).unionByName(batch_df))


class FactTable(TransactionalTable):
    """A large transactional table that uses merge-on-read for occasional updates.

    An update writes a tombstone for the old row's key to a side table and appends the new row,
    avoiding a full partition rewrite. Compaction applies the tombstones and drops them.
    """

    @cached_property
    def withdrawn(self) -> TransactionalTable:
        """Tombstones: keys that delete rows from earlier writes, partitioned like those rows."""
        schema = StructType(
            [self.schema[name] for name in (*self.key, *self.partition_by)]
        )
        layout = schema.toDDL(), self.key, self.partition_by
        return TransactionalTable(
            self.spark, f"{self.path}_withdrawn", *layout, loads=self.loads
        )

    def without_withdrawn(self) -> str:
        """Return SQL that anti-joins ``{stored}`` against later tombstones in ``{withdrawn}``."""
        join_condition = " AND ".join(
            f"fact.{name} <=> note.{name}" for name in self.key
        )
        return f"""SELECT * FROM {{stored}} AS fact ANTI JOIN {{withdrawn}} AS note
            ON {join_condition} AND fact.write_id < note.write_id"""

    def read(self, partitions: Collection | None = None) -> DataFrame:
        writes = self._all_folders(partitions)
        df = self.scan(write for write in writes if write.table_name == self.name)
        if tombstone_writes := [
            write for write in writes if write.table_name != self.name
        ]:
            join_inputs = {
                "stored": df,
                "withdrawn": self.withdrawn.scan(tombstone_writes),
            }
            df = self.spark.sql(self.without_withdrawn(), **join_inputs)
        return df.drop("write_id")

    def withdraw(self, df: DataFrame) -> None:
        """Write tombstones for rows, given their keys and the columns their partitions derive from."""
        self.withdrawn.append(df.withColumns(self._derived()))

    def insert_first(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Like ``insert_absent``, but replace a stored row if the new one is earlier in ``order_by``."""
        if not (order_by and self.exists()):
            return self.insert_absent(df)
        with self.loads.running(), self.admitted(
            self._conform(df), order_by
        ) as upserts_df:
            if not upserts_df.filter("displaces").isEmpty():
                self.withdraw(upserts_df.filter("displaces"))
            return self.append(upserts_df)

    def superseded_folders(self) -> list[str]:
        return super().superseded_folders() + self.withdrawn.superseded_folders()

    def _all_folders(self, partitions: Collection | None) -> list[PartitionWrite]:
        # Use a transaction so that both lists come from the same snapshot.
        with self.loads.running():
            return self.folders(partitions) + self.withdrawn.folders(partitions)

    def _merge(self, batch_df: DataFrame) -> None:
        with self.loads.running():
            self.withdraw(self.matching(batch_df))
            self.append(batch_df)


_ACTIVE_TRANSACTIONS: ContextVar[dict[str, LoadTransaction]] = ContextVar(
    "running_loads"
)
