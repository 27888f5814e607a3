"""Keyed tables stored as plain Parquet or JSON directories.

Writes never delete or overwrite files, so concurrent reads are safe and an interrupted job can be
rerun. Input rows must be unique on the table's key, and each table supports only one writer at a
time.
"""

import json
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tickmart.operators.rows import semi_join, null_safe_join, last_per_key, without
from tickmart.sources import files
from tickmart.sources.inputs import BYTES_PER_BATCH
from tickmart.sources.scratch import ZSTD_WRITE_OPTIONS, staged
from tickmart.sources.settings import at_most

# By default, Spark's JSON writer truncates timestamps to milliseconds.
_WRITE_OPTIONS = {
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    "parquet": {},
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Batches up to this size are looked up with an IN list; larger ones use a range filter.
_MAX_IN_LIST_SIZE = 500
_TIMESTAMP_PREFIX_LENGTH = len("YYYYMMDDTHHmmss")
# By default Spark runs one task per directory, and task startup costs more than the listing itself.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_LOG_PARTITION_BYTES = 8 * 2**20


def partition_value(folder: str) -> str | None:
    """Parse the partition value from a ``column=value`` directory name."""
    value = unquote(folder.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value


@dataclass(frozen=True, eq=False)
class KeyedTable(ABC):
    """Base class for keyed tables. A table that has never been written reads as empty.

    The first partition column must have low cardinality (a date, for example) and be the same for
    rows with the same key, so that a write lists and reads only the affected partitions.
    ``derived`` defines the partition columns computed from other columns, and ``store_options``
    holds the Hadoop settings used for writes.
    """

    spark: SparkSession
    path: str
    columns: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    derived: Mapping[str, Column] = field(default_factory=dict)
    file_format: str = "parquet"
    store_options: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @abstractmethod
    def exists(self) -> bool:
        """Return whether any data has been written."""

    @abstractmethod
    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current row for each key, optionally filtered on the first partition column."""

    @abstractmethod
    def _merge(self, batch_df: DataFrame) -> None:
        """Upsert a staged batch into an existing table."""

    @abstractmethod
    def _create(self, df: DataFrame) -> None:
        """Write the table's initial rows."""

    def upsert(self, df: DataFrame, ignoring: Sequence[str] = ()) -> None:
        """Insert or replace rows by key, leaving all other rows unchanged.

        A row that differs only in the ``ignoring`` columns is not updated.
        """
        if not self.exists():
            self._create(df)
            return
        with staged(self._conform(df)) as batch_df:
            if ignoring:
                compare_cols = [
                    name for name in self.schema.names if name not in ignoring
                ]
                self.upsert(without(batch_df, self.matching(batch_df), compare_cols))
            elif not batch_df.isEmpty():
                self._merge(batch_df)

    def near(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` touches."""
        if not (self.partition_by and self.exists()):
            return self.read()
        partition_col = self._derived().get(self.partition_by[0], self.partition_by[0])
        return self.read(
            [value for (value,) in df.select(partition_col).distinct().collect()]
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the existing rows whose key is in ``df``. Small batches avoid a shuffle."""
        return semi_join(self.near(df), df, self.key)

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` with a new key. Evaluates ``df`` up to three times."""
        return without(df, self.matching(df), self.key) if self.exists() else df

    @contextmanager
    def admitted(
        self, df: DataFrame, order_by: Sequence[str] = (), keep_last: bool = False
    ) -> Iterator[DataFrame]:
        """Stage rows with a new key and, given ``order_by``, rows that outrank the existing row.

        The first row in sort order is kept, unless ``keep_last``. ``displaces`` flags replacements.
        """
        with staged(
            df.withColumn("displaces", F.lit(False)), **ZSTD_WRITE_OPTIONS
        ) as batch_df:
            if not self.exists():
                yield batch_df
                return
            accepted_df = (
                self._winning(batch_df, order_by, keep_last)
                if order_by
                else self.absent(batch_df)
            )
            with staged(accepted_df, **ZSTD_WRITE_OPTIONS) as staged_df:
                yield staged_df

    def _winning(
        self, df: DataFrame, order_by: Sequence[str], keep_last: bool
    ) -> DataFrame:
        sort_key = F.struct(*order_by)
        existing_sort_key = F.col("_rival")
        existing_df = self.matching(df).select(*self.key, sort_key.alias("_rival"))
        joined_df = null_safe_join(df, existing_df, self.key).withColumn(
            "displaces", existing_sort_key.isNotNull()
        )
        takes_precedence = (
            sort_key > existing_sort_key if keep_last else sort_key < existing_sort_key
        )
        return joined_df.filter(existing_sort_key.isNull() | takes_precedence).drop(
            "_rival"
        )

    def _derived(self) -> dict[str, Column]:
        return dict(self.derived)

    def _conform(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumns(self._derived())
            .selectExpr(*self.schema.names)
            .to(self.schema)
        )

    def _folder_name(self, value: object, level: int = 0) -> str:
        return f"{self.partition_by[level]}={_NULL_PARTITION if value in (None, '') else value}"

    def _scan(
        self, paths: list[str], partitions: Collection | None, level: int = 0
    ) -> DataFrame:
        """Read the paths that belong to the requested partitions."""
        if partitions is not None:
            dir_names = {self._folder_name(value, level) for value in partitions}
            paths = [
                path for path in paths if dir_names & set(map(unquote, path.split("/")))
            ]
        if not paths:
            null_array = f"CAST(NULL AS ARRAY<STRUCT<{self.columns}>>)"
            return self.spark.sql(f"SELECT inline({null_array}) LIMIT 0")
        with at_most(
            self.spark,
            _LISTING_PARALLELISM_KEY,
            self.spark.sparkContext.defaultParallelism,
        ):
            df = self.spark.read.load(
                paths, self.file_format, self.schema, basePath=self.path
            )
        return df.to(self.schema)

    def _write(self, df: DataFrame, folder: str) -> None:
        """Write evenly sized files sorted by key, rebalancing to split skewed partitions."""
        files.assert_locks_held()
        partition_cols = self._levels()
        (
            self._conform(df)
            .hint("rebalance", *partition_cols)
            .sortWithinPartitions(*dict.fromkeys([*partition_cols, *self.key]))
            .write.options(
                **self._write_options(), **self.store_options, **files.commit_options()
            )
            .save(folder, self.file_format, "append", partition_cols)
        )

    def _write_options(self) -> dict[str, str]:
        return _WRITE_OPTIONS[self.file_format]

    def _levels(self) -> list[str]:
        """Return the partition columns for the next write."""
        return list(self.partition_by)


@dataclass(frozen=True, eq=False)
class IncrementalTable(KeyedTable):
    """An append-mostly table that supports key lookups for each batch.

    ``lookup_by`` names a key column whose batch values are pushed down to the scan, so that row
    groups that cannot contain them are skipped.
    """

    lookup_by: str | None = None

    @abstractmethod
    def append(self, df: DataFrame) -> DataFrame | None:
        """Append rows whose keys are known to be new."""

    def near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` touches, filtered on ``lookup_by``."""
        if not (self.lookup_by and self.exists()):
            return super().near(df)
        partition_cols = [
            self._derived().get(name, name) for name in self.partition_by[:1]
        ]
        keys_df = df.select(
            F.struct(*partition_cols).alias("partition"), self._lookup().alias("value")
        )
        stats = keys_df.selectExpr(
            "collect_set(partition) AS partitions",
            "string(min(value)) AS least",
            "string(max(value)) AS greatest",
            "count(*) AS size",
            "count(value) AS known",
        ).first()
        existing_df = self.read(
            [value for (value,) in stats.partitions] if partition_cols else None
        )
        if stats.known < stats.size:
            return existing_df
        return (
            self._narrowed(existing_df, keys_df, stats)
            if stats.size
            else existing_df.limit(0)
        )

    def _create(self, df: DataFrame) -> None:
        self.append(df)

    def _lookup(self) -> Column:
        return F.col(self.lookup_by)

    def _narrowed(
        self, existing_df: DataFrame, keys_df: DataFrame, stats: Row
    ) -> DataFrame:
        column = self._lookup()
        data_type = self.schema[self.lookup_by].dataType
        if stats.size <= _MAX_IN_LIST_SIZE and data_type == StringType():
            return existing_df.filter(
                column.isin({row.value for row in keys_df.collect()})
            )
        bounds = (
            F.lit(bound).cast(data_type) for bound in (stats.least, stats.greatest)
        )
        return existing_df.filter(column.between(*bounds))

    def _write_options(self) -> dict[str, str]:
        """Enable Parquet Bloom filters so batch lookups of unordered IDs can skip row groups."""
        is_string = (
            self.lookup_by and self.schema[self.lookup_by].dataType == StringType()
        )
        if not is_string or self.file_format != "parquet":
            return super()._write_options()
        return {
            "parquet.bloom.filter.adaptive.enabled": "true",
            f"parquet.bloom.filter.enabled#{self.lookup_by}": "true",
            f"parquet.bloom.filter.fpp#{self.lookup_by}": "0.0001",
            f"parquet.bloom.filter.candidates.number#{self.lookup_by}": "10",
        }


class AppendTable(IncrementalTable):
    """A single-directory table whose appends are immediately visible and can be streamed.

    Occasional updates go to a corrections table and are merged on read, so a correction never
    rewrites a daily partition. The table keeps the partition columns of its first write, because
    Spark cannot read mixed partition layouts.
    """

    def exists(self) -> bool:
        return files.has_data(self.spark, self.path)

    def read(self, partitions: Collection | None = None, level: int = 0) -> DataFrame:
        """Read current rows; ``partitions`` filters the partition column at index ``level``."""
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            pattern = "/".join(f"{name}=*" for name in self.partition_by[: level + 1])
            paths = files.glob(self.spark, f"{self.path}/{pattern}")
        base_df = self._scan(paths, partitions, level)
        if not self._corrections.exists():
            return base_df
        corrections_df = self._corrections.read(None if level else partitions)
        if level:
            corrections_df = corrections_df.filter(
                F.col(self.partition_by[level]).isin(*partitions)
            )
        return without(base_df, corrections_df, self.key).unionByName(corrections_df)

    def partitions(self) -> list[str | None]:
        """List the values of the first partition column as sorted strings, null first."""
        paths = files.glob(self.spark, f"{self.path}/{self.partition_by[0]}=*")
        return sorted(set(map(partition_value, paths)), key=lambda value: value or "")

    def stream(self) -> DataFrame:
        """Stream rows as originally written, without corrections. The table may still be empty."""
        files.ensure_directory(self.spark, self.path)
        # Partition columns come last in each batch, which Spark can't infer from an empty directory.
        partition_cols = self._levels()
        column_names = [
            name for name in self.schema.names if name not in partition_cols
        ] + partition_cols
        read_schema = StructType([self.schema[name] for name in column_names])
        return self.spark.readStream.load(
            self.path, self.file_format, read_schema, maxBytesPerTrigger=BYTES_PER_BATCH
        ).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        self._write(df, self.path)

    def insert_absent(self, df: DataFrame) -> None:
        """Insert rows with a new key. ``df`` is evaluated several times, so stage it first."""
        self.append(self.absent(self._conform(df)))

    @property
    def _corrections(self) -> "VersionedTable":
        path = f"{self.path}_corrections"
        return VersionedTable(
            self.spark, path, self.columns, self.key, self.partition_by[:1]
        )

    def _merge(self, batch_df: DataFrame) -> None:
        with staged(self.matching(batch_df).selectExpr(*self.key)) as existing_keys_df:
            if existing_keys_df.isEmpty():
                self.append(batch_df)
                return
            self._corrections.upsert(semi_join(batch_df, existing_keys_df, self.key))
            self.append(without(batch_df, existing_keys_df, self.key))

    def _levels(self) -> list[str]:
        existing_cols = files.discover_partition_columns(self.spark, self.path)
        return super()._levels() if existing_cols is None else existing_cols


class ChangeLog(AppendTable):
    """A table that retains every version of a row, numbered from 1 in the ``revision`` column.

    ``read`` returns the latest revision per key. Each change is appended as a new row in a new
    file, so ``stream`` provides a complete change feed.
    """

    def history(
        self, partitions: Collection | None = None, level: int = 0
    ) -> DataFrame:
        """Read all revisions."""
        return super().read(partitions, level)

    def read(self, partitions: Collection | None = None, level: int = 0) -> DataFrame:
        return last_per_key(self.history(partitions, level), self.key, ["revision"])

    def upsert(self, df: DataFrame, ignoring: Sequence[str] = ()) -> None:
        """Append a revision for each new or changed row. ``ignoring`` columns are not compared."""
        df = df.withColumn("revision", F.lit(1))
        if not self.exists():
            self.append(df)
            return
        content = F.struct(
            *(n for n in self.schema.names if n not in (*ignoring, "revision"))
        )
        with staged(self._conform(df)) as batch_df:
            latest_df = self.matching(batch_df).select(
                *self.key,
                content.alias("_content"),
                F.col("revision").alias("_revision"),
            )
            changed_df = null_safe_join(batch_df, latest_df, self.key).filter(
                ~content.eqNullSafe(F.col("_content"))
            )
            self.append(
                changed_df.withColumn("revision", F.expr("coalesce(_revision, 0) + 1"))
            )

    def _write(self, df: DataFrame, folder: str) -> None:
        """Cap task size: Spark counts compressed bytes, and repetitive log rows expand greatly."""
        with at_most(
            df.sparkSession, _ADVISORY_PARTITION_SIZE_KEY, _LOG_PARTITION_BYTES
        ):
            super()._write(df, folder)


@dataclass(frozen=True, eq=False)
class PollLog(AppendTable):
    """Responses stored as JSON by ``collection_id``, which is prefixed with the poll timestamp.

    JSON has no statistics for data skipping. Instead, the last partition column, ``span``, records
    the min and max timestamp of each write, so a run reads only writes that overlap its own polls.
    """

    file_format: str = "json"
    lookup_by: str = "collection_id"

    def _lookup(self) -> Column:
        return F.rpad(
            F.coalesce(self.lookup_by, F.lit("")), _TIMESTAMP_PREFIX_LENGTH, "-"
        )

    def _narrowed(
        self, existing_df: DataFrame, keys_df: DataFrame, stats: Row
    ) -> DataFrame:
        span_start, span_end = (
            extract("span", F.lit(_TIMESTAMP_PREFIX_LENGTH))
            for extract in (F.left, F.right)
        )
        return existing_df.filter(
            (span_start <= stats.greatest) & (span_end >= stats.least)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        if "span" not in df.columns:
            span_df = df.agg(
                F.concat_ws("~", F.min(self._lookup()), F.max(self._lookup()))
            )
            df = df.withColumn("span", span_df.scalar())
        return super()._conform(df)


class VersionedTable(KeyedTable):
    """A copy-on-write table for frequently updated rows, such as articles and current state.

    Each write stores whole partitions (or the whole table, if unpartitioned) in a new version
    directory, after recording each partition's current version in a manifest. However many versions
    exist, a reader needs only the latest manifest and, if that write committed, its partitions.
    """

    def exists(self) -> bool:
        return bool(self._current(self._last_version()))

    def read(self, partitions: Collection | None = None) -> DataFrame:
        snapshot = self._current(self._last_version()).items()
        return self._scan(
            [f"{self.path}/version={v}/{name}" for name, v in snapshot], partitions
        )

    def version(self) -> int:
        """Return the latest committed version that holds a current partition, or 0 if none does."""
        return max(self._current(self._last_version()).values(), default=0)

    def read_version(self, version: int) -> DataFrame:
        """Read the rows written by a single committed version."""
        return self._scan([f"{self.path}/version={version}"] if version else [], None)

    def stream(self) -> DataFrame:
        """Stream the rows of each new version of an unpartitioned table."""
        files.ensure_directory(self.spark, self.path)
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        return reader.load(self.path, self.file_format, self.schema)

    def replace(self, df: DataFrame, clearing: Collection = ()) -> None:
        """Atomically overwrite the partitions that ``df`` touches, leaving the others unchanged.

        Partitions listed in ``clearing`` are overwritten even if ``df`` has no rows for them.
        """
        files.assert_locks_held()
        last_version = self._last_version()
        manifest = {
            "before": self._current(last_version),
            "cleared": list(map(self._folder_name, clearing)),
        }
        files.write_text_atomic(
            self.spark, self._note(last_version + 1), json.dumps(manifest)
        )
        self._write(df, f"{self.path}/version={last_version + 1}")

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer use, for a retention policy to remove."""
        success_markers = files.glob(self.spark, f"{self.path}/version=*/_SUCCESS")
        snapshot = self._current(self._last_version()).items()
        active_suffixes = tuple(f"/version={v}/{name}" for name, v in snapshot)
        version_dirs = [marker.removesuffix("/_SUCCESS") for marker in success_markers]
        paths = [
            f"{folder}/{name}"
            for folder in version_dirs
            for name in self._written(folder)
        ]
        return [
            path.rstrip("/") for path in paths if not path.endswith(active_suffixes)
        ]

    def _create(self, df: DataFrame) -> None:
        self.replace(df)

    def _merge(self, batch_df: DataFrame) -> None:
        self.replace(
            without(self.near(batch_df), batch_df, self.key).unionByName(batch_df)
        )

    def _note(self, version: int) -> str:
        return f"{self.path}/_versions/{version}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search, as manifests are numbered without gaps."""

        def is_unused(version: int) -> bool:
            return not files.is_file(self.spark, self._note(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def _current(self, last_version: int) -> dict[str, int]:
        """Map each partition directory name (empty if unpartitioned) to its current version."""
        if not last_version:
            return {}
        manifest = json.loads(
            files.read_text_file(self.spark, self._note(last_version))
        )
        version_dir = f"{self.path}/version={last_version}"
        if not files.is_file(self.spark, f"{version_dir}/_SUCCESS"):
            return manifest["before"]
        retained = {
            name: v
            for name, v in manifest["before"].items()
            if name not in manifest["cleared"]
        }
        return retained | dict.fromkeys(self._written(version_dir), last_version)

    def _written(self, folder: str) -> list[str]:
        if not self.partition_by:
            return [""]
        paths = files.glob(self.spark, f"{folder}/{self.partition_by[0]}=*")
        return [path.rpartition("/")[2] for path in paths]
