"""Readers for a landing zone that stores one file per response, manifest or check result.

Each reader returns the schema of the corresponding input table, so jobs can run on either. When
``days`` is given, response readers list only those date partitions, regardless of history size.
"""

from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmart.functions.parsing import parse_json_object, parse_seoul_time
from tickmart.operators.rows import with_column_evaluated_once
from tickmart.sources import files, listing
from tickmart.sources.inputs import SCHEMAS
from tickmart.sources.scratch import stage

Days = Collection[date | str]

# Spark lists up to this many directories on the driver; above that, it runs one task per directory.
_SMALL_SCAN_MAX_FILES = 32
_NULL_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")


def read_broker_files(spark: SparkSession, root: str, days: Days = ()) -> DataFrame:
    """Payloads under ``stock_code=/collected_date=/collection_id=``; empty for an empty file."""
    folders = "stock_code STRING, collected_date DATE, collection_id STRING"
    pattern = _build_day_glob("stock_code", "collected_date", days)
    return _read_whole_text_files(spark, root, folders, pattern).selectExpr(
        "collection_id", "stock_code", "collected_date", "text AS payload", "file_path"
    )


def read_feed_texts(spark: SparkSession, root: str, days: Days = ()) -> DataFrame:
    """Each ``text`` and ``file_path`` under ``source_feed=/collected_date=/collection_id=``."""
    folders = "source_feed STRING, collected_date DATE, collection_id STRING"
    return _read_whole_text_files(
        spark, root, folders, _build_day_glob("source_feed", "collected_date", days)
    )


def read_feed_files(spark: SparkSession, root: str, days: Days = ()) -> DataFrame:
    """Parse ``read_feed_texts`` into poll records, including each payload's own collection ID."""
    payload_id_expr = "record.collection_id AS found_collection_id"
    return _parse_json_records(
        read_feed_texts(spark, root, days), SCHEMAS["feed_payloads"], payload_id_expr
    )


def read_disclosure_files(spark: SparkSession, root: str, days: Days = ()) -> DataFrame:
    """Pages under ``bgn_de=/end_de=/collection_id=/page_no=``. A range counts as its last day."""
    folders = "bgn_de STRING, end_de STRING, collection_id STRING, page_no INT"
    range_glob = _build_day_glob(
        "bgn_de", "end_de", [str(day).replace("-", "") for day in days]
    )
    pages = _read_whole_text_files(
        spark, root, folders, f"{range_glob or '/*/*'}/*/page_no=*"
    )
    return _parse_json_records(pages, SCHEMAS["disclosure_pages"])


def read_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifests under ``source=/created_date=/collection_id=``; filters on these skip folders."""
    folders = "source STRING, created_date DATE, collection_id STRING"
    ddl = SCHEMAS["silver_manifests"].replace("TIMESTAMP_NTZ", "STRING")
    manifests = _parse_json_records(_read_whole_text_files(spark, root, folders), ddl)
    return manifests.withColumn("created_at", parse_seoul_time(F.col("created_at")))


def read_quality_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read each JSON file under ``root`` as one version of a check result."""
    text_df = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return text_df.selectExpr(
        "_metadata.file_path AS result_path",
        """timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time),
            TIMESTAMP_NTZ '1970-01-01 09:00:00') AS written_at""",
        "value AS result_json",
    )


def read_numbered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained UTF-8 CSV file, adding ``line_no`` in file order.

    Empty fields are returned as empty strings.
    """
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', encoding="UTF-8"
    )
    renamed_df = raw_df.toDF(
        *[name.lstrip("\N{BYTE ORDER MARK}").strip('"') for name in raw_df.columns]
    )
    # A multiline CSV file is never split, so the generated IDs follow file order.
    return renamed_df.fillna("").select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), "*"
    )


def _build_day_glob(parent_level: str, level: str, days: Days) -> str:
    partition_dirs = ",".join(sorted({f"{level}={day}" for day in days}))
    return f"/{parent_level}=*/{{{partition_dirs}}}" if days else ""


def _read_whole_text_files(
    spark: SparkSession, root: str, folders: str, pattern: str = ""
) -> DataFrame:
    """List and read files on the executors. ``folders`` is the DDL of the partition columns.

    Falls back to Spark's text reader for small inputs, and for filesystems or compression codecs
    that only Spark supports.
    """
    uri = files.qualified(spark, root)
    partition_cols = StructType.fromDDL(folders).names
    if not files.arrow_reaches(uri):
        return _scan_text_files(spark, root, folders, pattern)
    files_df = stage(listing.all_files(spark, root, pattern))
    path = F.col("file_path")
    in_partition = path.contains(f"/{partition_cols[0]}=")
    needs_spark = F.regexp_extract(path, r"\.\w+\z", 0).isin(*listing.SPARK_ONLY_CODECS)
    file_count, spark_only_count = files_df.agg(
        F.count_if(in_partition), F.count_if(needs_spark)
    ).first()
    if spark_only_count or file_count <= _SMALL_SCAN_MAX_FILES:
        return _scan_text_files(spark, root, folders, pattern)
    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    text_df = listing.with_text(
        repartitioned_df.select(*_extract_partition_values(folders), path), uri, "text"
    )
    return text_df.filter(in_partition | (F.col("text") == "")).select(
        "text", *partition_cols, path
    )


def _scan_text_files(
    spark: SparkSession, root: str, folders: str, pattern: str
) -> DataFrame:
    empty_files_df = _list_empty_files(spark, root, folders, pattern)
    if not (files.has_data(spark, root) and files.glob(spark, root + pattern)):
        return empty_files_df
    reader = spark.read.schema(f"text STRING, {folders}").option("basePath", root)
    text_df = reader.text(root + pattern, wholetext=True)
    return text_df.select("*", "_metadata.file_path").unionByName(empty_files_df)


def _list_empty_files(
    spark: SparkSession, root: str, folders: str, pattern: str
) -> DataFrame:
    """Return a row with empty ``text`` for each zero-byte file, which Spark lists but never scans."""
    empty_files_df = listing.empty_files(spark, root, pattern)
    return empty_files_df.select(
        F.lit("").alias("text"), *_extract_partition_values(folders), "file_path"
    )


def _extract_partition_values(folders: str) -> Iterator[Column]:
    """Yield partition columns parsed from ``file_path``, matching Spark's partition discovery."""
    for field in StructType.fromDDL(folders):
        value = listing.folder_value(F.col("file_path"), field.name)
        yield F.when(~value.isin(*_NULL_PARTITION_VALUES), value).try_cast(
            field.dataType
        ).alias(field.name)


def _parse_json_records(text_df: DataFrame, ddl: str, *extra_exprs: str) -> DataFrame:
    """Parse each file. Partition values override JSON fields, so corrupt files stay identifiable."""
    parsed_df = with_column_evaluated_once(
        text_df, "record", parse_json_object(F.col("text"), ddl)
    )
    field_names = parsed_df.schema["record"].dataType.names
    columns = [
        name if name in text_df.columns else f"record.{name}" for name in field_names
    ]
    return parsed_df.selectExpr(*columns, *extra_exprs)
