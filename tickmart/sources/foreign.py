"""Read externally written silver files with inconsistent schemas.

A writer that infers types from a few rows may store a column as an integer in one file, a double in
another, and the null type where all values are null. Spark's Parquet scan applies one schema to all
its files, so tasks read the footers first and files with the same schema are then scanned together.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import cache, reduce
from itertools import batched
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from tickmart.sources import files
from tickmart.sources.inputs import SCHEMAS
from tickmart.sources.landing_zone import DAYS_PER_LISTING
from tickmart.sources.listing import is_hidden
from tickmart.sources.scratch import staged

FILES_PER_SCAN = 100_000

# Timestamp types that Spark cannot read as TIMESTAMP_NTZ, mapped to (Spark read type, expression
# for epoch microseconds, offset in hours to Seoul local time).
_EPOCH_TIME_CONVERSIONS = {
    "instant": ("timestamp", "unix_micros({0})", 9),
    "instant_ns": ("bigint", "({0} - pmod({0}, 1000)) div 1000", 9),
    "clock_ns": ("bigint", "({0} - pmod({0}, 1000)) div 1000", 0),
}


def read_silver_files(
    spark: SparkSession,
    table_name: str,
    paths: Sequence[str],
    skipping: Collection[str] = (),
    files_per_scan: int = FILES_PER_SCAN,
) -> DataFrame:
    """Recursively read ``*.parquet`` files from ``paths``, cast to the table's declared schema.

    Column types may differ between files. ISO timestamp and date strings keep their wall-clock
    value, and unparseable strings become null; timezone-aware timestamps are converted to Seoul
    local time. Fractional values in integer columns are rounded half to even. Missing columns are
    null, and a null ``silver_path`` defaults to the path of the source file.

    Columns in ``skipping`` are excluded, so files that differ only in those columns share a scan.
    At most ``files_per_scan`` paths pass through Python at a time.
    """
    declared_fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if field.name not in skipping
    ]
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}

    def scan_files(schema_json: str, scan_paths: Sequence[str]) -> DataFrame:
        stored_types = json.loads(schema_json)
        ddl_fields = [
            f"{name} {_EPOCH_TIME_CONVERSIONS.get(dtype, [dtype])[0]}"
            for name, dtype in stored_types.items()
        ]
        df = spark.read.load(
            list(scan_paths),
            "parquet",
            ", ".join(ddl_fields or ["none INT"]),
            **options,
        )
        return df.select(
            *(
                _cast_to_declared_type(field, stored_types.get(field.name))
                for field in declared_fields
            )
        )

    files_df = spark.read.load(list(paths), "binaryFile", **options)
    if not all(files.arrow_reaches(files.qualified(spark, path)) for path in paths):
        source_col = F.col("content")
    else:
        source_col = files.to_arrow_uri_column(F.col("_metadata.file_path"))
    schemas_df = files_df.select(
        "_metadata.file_path",
        _read_footer_schema(source_col, declared_fields).alias("layout"),
    )
    with staged(schemas_df) as staged_df:
        distinct_schemas = [
            schema_json
            for (schema_json,) in staged_df.select("layout").distinct().collect()
        ]
        if len(distinct_schemas) <= 1:
            return scan_files(next(iter(distinct_schemas), "{}"), paths)
        scan_dfs = [
            scan_files(
                schema_json, [files.to_glob_pattern(row.file_path) for row in batch]
            )
            for schema_json in distinct_schemas
            for batch in batched(
                _iter_files_with_schema(staged_df, schema_json), files_per_scan
            )
        ]
    return reduce(DataFrame.union, scan_dfs)


def group_paths_by_days(
    spark: SparkSession, paths: Sequence[str], days: int = DAYS_PER_LISTING
) -> list[list[str]]:
    """Split the contents of ``paths`` into groups of paths covering at most ``days`` days each.

    The Spark driver indexes every file in a scan, so a long history is read one group at a time.
    Days are partition directories such as ``price_date=...``, at the top level or below one other
    partition column. Everything outside those partitions counts as one additional day.
    """
    paths_by_day = defaultdict(list)
    for path in paths:
        entries = _list_to_day_partitions(spark, path.rstrip("/"))
        if not entries:
            paths_by_day[""].append(path)
        for entry in entries:
            day = entry.rpartition("/")[2].partition("date=")[2]
            paths_by_day[day].append(files.to_glob_pattern(quote(entry)))
    if len(paths_by_day) <= days:
        return [list(paths)]
    day_groups = batched(sorted(paths_by_day), days)
    return [
        [path for day in group for path in paths_by_day[day]] for group in day_groups
    ]


def _list_to_day_partitions(spark: SparkSession, root: str) -> list[str]:
    """List the contents of ``root`` down to its day partitions, or return [] if it has none."""

    def glob_visible(pattern: str) -> list[str]:
        return [
            path
            for path in files.glob(spark, f"{root}/{pattern}")
            if not is_hidden(path)
        ]

    if glob_visible("*date=*"):
        return glob_visible("*")
    if not glob_visible("[^.]*=*/*date=*"):
        return []
    nested_paths = glob_visible("[^.]*=*/*")
    parent_dirs = {path.rpartition("/")[0] for path in nested_paths}
    return nested_paths + [
        path for path in glob_visible("*") if path not in parent_dirs
    ]


def _iter_files_with_schema(schemas_df: DataFrame, schema_json: str) -> Iterator:
    matching_df = schemas_df.where(F.col("layout") == schema_json).select("file_path")
    return matching_df.hint("rebalance").toLocalIterator()


def _cast_to_declared_type(field: StructField, stored_type: str | None) -> Column:
    """Cast a column to its declared type. ``stored_type`` is None if it is missing or untyped."""
    column = F.col(field.name) if stored_type else F.lit(None)
    if stored_type in _EPOCH_TIME_CONVERSIONS:
        _, micros_template, offset_hours = _EPOCH_TIME_CONVERSIONS[stored_type]
        epoch = F.expr(f"TIMESTAMP_NTZ '1970-01-01 {offset_hours:02}:00:00'")
        column = F.timestamp_add(
            "MICROSECOND", F.expr(micros_template.format(field.name)), epoch
        )
    elif field.dataType == LongType() and (stored_type or "").startswith(
        ("double", "decimal")
    ):
        column = F.bround(column)
    column = column.try_cast(field.dataType)
    if field.name == "silver_path":
        column = F.coalesce(column, "_metadata.file_path")
    return column.alias(field.name)


def _read_footer_schema(
    source_col: Column, declared_fields: list[StructField]
) -> Column:
    """Return a Parquet file's types for the declared columns as JSON, omitting untyped columns.

    If ``source_col`` holds URIs, only the footers are fetched. Pass the file contents instead for
    storage that only Spark can access.
    """
    column_names = [field.name for field in declared_fields]

    def get_stored_type(
        arrow_type: pa.DataType, physical_type: str | None
    ) -> str | None:
        if pa.types.is_null(
            arrow_type.value_type if pa.types.is_list(arrow_type) else arrow_type
        ):
            return None
        if pa.types.is_integer(arrow_type):
            return "decimal(20,0)" if arrow_type == pa.uint64() else "bigint"
        if pa.types.is_floating(arrow_type):
            return "double"
        if not pa.types.is_timestamp(arrow_type):
            return from_arrow_type(arrow_type).simpleString()
        if arrow_type.unit == "ns" and physical_type == "INT64":
            return "instant_ns" if arrow_type.tz else "clock_ns"
        return "instant" if arrow_type.tz else "timestamp_ntz"

    def read_schema_json(parquet_file: pa.NativeFile) -> str:
        with parquet_file:
            parquet_schema = pq.read_metadata(parquet_file).schema
        physical_types = {
            column.path: column.physical_type for column in parquet_schema
        }
        arrow_types = {
            field.name: field.type for field in parquet_schema.to_arrow_schema()
        }
        stored_types = {
            name: get_stored_type(arrow_types[name], physical_types.get(name))
            for name in column_names
            if name in arrow_types
        }
        return json.dumps(
            {name: dtype for name, dtype in stored_types.items() if dtype}
        )

    @F.arrow_udf("string")
    def read_footers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_filesystem = cache(fs.FileSystem.from_uri)

        def open_file(source: str | bytes) -> pa.NativeFile:
            if isinstance(source, bytes):
                return pa.BufferReader(source)
            uri = urlsplit(source)
            arrow_fs, root = get_filesystem(f"{uri.scheme}://{uri.netloc}/")
            return arrow_fs.open_input_file(root.rstrip("/") + unquote(uri.path))

        for batch in batches:
            yield pa.array(
                [read_schema_json(open_file(source.as_py())) for source in batch],
                pa.string(),
            )

    return read_footers(source_col)
