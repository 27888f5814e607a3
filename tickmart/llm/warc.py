"""Deterministic sharded WARC archive writer and reader.

Records are range-partitioned and sorted by URL and page id. Each task writes its range as gzip
members to files of bounded compressed size. Output is byte-identical for any input partitioning.
Each file is written to a temporary path and renamed to include its digest, which makes retried and
speculative tasks idempotent. The manifest is committed last, and only the files it lists belong to
the archive. Payloads are shuffled once, unless the input contains duplicate rows.
"""

import gzip
import hashlib
import io
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickmart.functions.binding import constant
from tickmart.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    format_record,
    parse_records,
)
from tickmart.operators.rows import first_per_key, null_safe_join, without
from tickmart.sources import files
from tickmart.sources.scratch import staging

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": "string",
        "shard": "int32",
        "records": "int64",
        "bytes": "int64",
        "sha256": "string",
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "record_id": "string",
        "refers_to": "int64",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "payload": "binary",
        "file": "string",
    }
)
_PAGE_COLUMNS = ["url", "page_id", "sha1"]
_CAPTURE_KEY = [*_PAGE_COLUMNS, "copy"]
_COPY_BATCH_SIZE = 1 << 14
_SAMPLES_PER_SHARD = 32
_READ_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class ArchiveLayout:
    """Record and sharding options. The same layout and rows produce byte-identical output.

    One shard is created per ``shard_bytes`` of payload, up to ``max_shards``, after which shards
    grow instead. Files roll over before their compressed size would exceed ``file_bytes``.
    """

    date: str = "1970-01-01T00:00:00Z"
    revisit_min_bytes: int = 0
    shard_bytes: int = 16 << 20
    max_shards: int = 20_000
    file_bytes: int = 1_000_000_000
    gzip_level: int = 4


def write_archive(
    pages_df: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    The payload is the UTF-8 HTML, with null treated as empty. Identical payloads of at least
    ``revisit_min_bytes`` are deduplicated: the row with the highest page id (then URL) becomes the
    response record, and all others, including its exact duplicates, become revisit records. A null
    page id sorts lowest and its header is omitted; a null URL is written as ``about:invalid``.
    Other columns are ignored, and empty input produces an empty manifest. ``folder`` must be
    accessible to all executors. Raises ``FileExistsError`` if it already contains a manifest.
    """
    spark = pages_df.sparkSession
    if files.has_data(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds an archive already")
    files.ensure_directory(spark, folder)
    write_partition = partial(_write_shards, _resolve_arrow_uri(spark, folder), layout)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records_df = pages_df.select(
        F.col("url").cast("string"),
        F.col("page_id").cast("long"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        payload.alias("payload"),
    )
    with staging() as stage:
        keys_df = stage(
            records_df.select(*_PAGE_COLUMNS, F.length("payload").alias("bytes"))
        )
        duplicates_df = stage(
            keys_df.groupBy(*_PAGE_COLUMNS).count().where("count > 1")
        )
        keys_df, records_df = _with_copy_index(
            keys_df, duplicates_df
        ), _with_copy_index(records_df, duplicates_df)
        boundaries = _sample_shard_boundaries(keys_df, layout)
        # Each revisit marker sorts just before its page, which avoids a join on the payload rows.
        with_markers_df = records_df.unionByName(
            _find_revisits(keys_df, layout), allowMissingColumns=True
        )
        sharded_df = with_markers_df.withColumn(
            "shard", _range_partition_id(boundaries)
        )
        sorted_df = sharded_df.repartitionById(
            len(boundaries) + 1, "shard"
        ).sortWithinPartitions(
            _range_key(), *_CAPTURE_KEY, F.col("payload").isNotNull()
        )
        manifest_df = sorted_df.mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
        manifest_df.write.options(**files.commit_options()).json(
            f"{folder}/manifest", mode="append"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed manifest: ``file``, ``shard``, ``records``, ``bytes`` and ``sha256``."""
    if not files.is_file(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{folder}/manifest"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``Record`` with its ``file``. Files are streamed; corruption fails the job."""
    manifest_df = read_manifest(spark, folder)
    partitioned_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "file")
    read_partition = partial(_read_files, _resolve_arrow_uri(spark, folder))
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's PyArrow URI, failing fast if PyArrow cannot open its filesystem."""
    uri = files.qualified(spark, folder)
    if not files.arrow_reaches(uri):
        raise ValueError(
            f"archives are read and written by PyArrow, which cannot open {uri}"
        )
    return files.to_arrow_uri(uri)


def _with_copy_index(df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among rows with the same URL, page id and payload.

    ``duplicates_df`` holds each duplicate group's ``count``. Groups are deduplicated and exploded
    again in batches, so no task processes a whole group and indexes do not depend on partitioning.
    """
    indexed_df = df.withColumn("copy", F.lit(0).cast("long"))
    if duplicates_df.isEmpty():
        return indexed_df
    deduplicated_df = first_per_key(
        null_safe_join(df, duplicates_df, _PAGE_COLUMNS, "inner"),
        _PAGE_COLUMNS,
        ["count"],
    )
    batches_df = deduplicated_df.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {_COPY_BATCH_SIZE}L)) AS start"
    )
    partitioned_df = batches_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *_PAGE_COLUMNS, "start"
    )
    copy_expr = f"explode(sequence(start, least(start + {_COPY_BATCH_SIZE}, count) - 1)) AS copy"
    return without(indexed_df, duplicates_df, _PAGE_COLUMNS).unionByName(
        partitioned_df.selectExpr(*df.columns, copy_expr)
    )


def _find_revisits(keys_df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return the key of each row with a duplicate payload, along with its ``original`` page."""
    eligible_df = keys_df.where(F.col("bytes") >= layout.revisit_min_bytes)
    duplicate_hashes_df = eligible_df.groupBy("sha1").count().where("count > 1")
    originals_df = first_per_key(
        eligible_df, ["sha1"], [F.desc("page_id"), F.desc("url")]
    )
    originals_df = originals_df.join(duplicate_hashes_df, "sha1").selectExpr(
        "sha1", "(url, page_id) AS original"
    )
    return null_safe_join(
        eligible_df.select(*_CAPTURE_KEY), originals_df, ["sha1"], "inner"
    )


def _range_key() -> Column:
    return F.struct(
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("page_id", F.lit(-(2**63))).alias("page_id"),
        F.hex("sha1").alias("sha1"),
        "copy",
    )


def _sample_shard_boundaries(keys_df: DataFrame, layout: ArchiveLayout) -> list[dict]:
    """Compute shard start keys from a bounded sample weighted by payload size.

    Spark's range partitioner samples per partition, so its boundaries vary between runs.
    This sample depends only on the data, and only about twice the sample size is ever ranked.
    """
    weight = F.col("bytes") + 512
    total_weight = keys_df.agg(F.sum(weight)).first()[0] or 1
    num_shards = min(math.ceil(total_weight / layout.shard_bytes), layout.max_shards)
    sample_size = num_shards * _SAMPLES_PER_SHARD
    priority = F.pmod(F.xxhash64(*_CAPTURE_KEY), 2**53) / 2**53 / weight
    candidates_df = keys_df.select(
        priority.alias("priority"), _range_key().alias("key")
    )
    candidates_df = candidates_df.where(
        F.col("priority") < 2 * sample_size / total_weight
    )
    sample = sorted(
        row.key for row in candidates_df.orderBy("priority", "key").take(sample_size)
    )
    boundaries = {
        sample[len(sample) * shard // num_shards]
        for shard in range(1, num_shards)
        if sample
    }
    return [boundary.asDict() for boundary in sorted(boundaries)]


def _range_partition_id(boundaries: list[dict]) -> Column:
    """Count the sorted boundaries at or below the row's key, using binary search."""
    fields_ddl = "url: string, page_id: long, sha1: string, copy: long"
    boundary_array = constant(boundaries, f"array<struct<{fields_ddl}>>")
    key = _range_key()

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)


def _write_shards(
    folder: str, layout: ArchiveLayout, batches: Batches
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[offset : offset + 64]
        for batch in batches
        for offset in range(0, len(batch), 64)
    )
    rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
        entries = _write_files(
            folder, shard, _to_gzip_members(shard_rows, layout), layout.file_bytes
        )
        yield _to_record_batch(list(entries), _MANIFEST_SCHEMA)


def _to_gzip_members(rows: Iterable[dict], layout: ArchiveLayout) -> Iterator[bytes]:
    """Yield one gzip member per page. The rows must already be sorted."""
    for capture, capture_rows in groupby(
        rows, lambda row: Capture(*(row[name] for name in _CAPTURE_KEY))
    ):
        original = capture
        for row in capture_rows:
            if row["payload"] is None:
                original = capture._replace(**row["original"], copy=0)
            else:
                record = format_record(capture, row["payload"], layout.date, original)
                yield zlib.compress(record, layout.gzip_level, wbits=31)


def _write_files(
    folder: str, shard: int, members: Iterator[bytes], max_bytes: int
) -> Iterator[tuple]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(f"{root}/_unfinished")
    member = next(members, None)
    file_counter = count()
    while member:
        temp_path = f"{root}/_unfinished/{uuid4().hex}"
        digest = hashlib.sha256()
        size = 0
        record_count = 0
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as output:
            while member and (not record_count or size + len(member) <= max_bytes):
                output.write(member)
                digest.update(member)
                size, record_count, member = (
                    size + len(member),
                    record_count + 1,
                    next(members, None),
                )
        filename = (
            f"{shard:05d}-{next(file_counter):05d}-{digest.hexdigest()[:16]}.warc.gz"
        )
        if filesystem.get_file_info(f"{root}/{filename}").is_file:
            filesystem.delete_file(temp_path)
        else:
            filesystem.move(temp_path, f"{root}/{filename}")
        yield filename, shard, record_count, size, digest.hexdigest()


class _HashingReader(io.RawIOBase):
    """Stream wrapper that computes a SHA-256 digest of the bytes read."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self.digest = hashlib.sha256()

    def read(self, size: int = -1) -> bytes:
        content = self._source.read(size if size >= 0 else None)
        self.digest.update(content)
        return content


def _read_files(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_stream(
            f"{root}/{entry['file']}", compression=None
        ) as source:
            reader, rows, buffered_bytes = _HashingReader(source), [], 0
            for record in parse_records(gzip.GzipFile(fileobj=reader, mode="rb")):
                if buffered_bytes > _READ_BYTES:
                    yield _to_record_batch(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
                rows.append((*record, entry["file"]))
                buffered_bytes += len(record.payload or b"") + 512
        if reader.digest.hexdigest() != entry["sha256"]:
            raise CorruptArchiveError(f"{entry['file']} does not match the manifest")
        yield _to_record_batch(rows, _RECORD_SCHEMA)
