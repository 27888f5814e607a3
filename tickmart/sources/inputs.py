"""Schemas and readers for input tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tickmart.sources import files

# Process a large backlog in micro-batches of this size, so an interruption loses at most one batch.
BYTES_PER_BATCH = 64 * 2**30

DISCLOSURE_REQUEST = """STRUCT<params STRUCT<
    crtfc_key STRING, bgn_de STRING, end_de STRING, last_reprt_at STRING, sort STRING,
    sort_mth STRING, page_count STRING>>"""

DISCLOSURE_RESPONSE = """STRUCT<status_code INT, body STRUCT<
    status STRING, message STRING, total_count INT, total_page INT,
    list ARRAY<STRUCT<
        rcept_no STRING, rcept_dt STRING, corp_code STRING, corp_name STRING, stock_code STRING,
        corp_cls STRING, report_nm STRING, flr_nm STRING, rm STRING>>>>"""

SCHEMAS = {
    "broker_payloads": """
        collection_id STRING, stock_code STRING, collected_date DATE, payload STRING""",
    "feed_payloads": """
        collection_id STRING, source STRING, source_feed STRING, source_feed_name STRING,
        source_feed_url STRING, collected_at STRING,
        response STRUCT<status_code INT, body STRING>""",
    "disclosure_pages": f"""
        collection_id STRING, page_no INT, source STRING, endpoint STRING, collected_at STRING,
        request {DISCLOSURE_REQUEST}, response {DISCLOSURE_RESPONSE}""",
    "silver_quotes": """
        silver_path STRING, source STRING, collection_id STRING, stock_code STRING,
        stock_name STRING, market_division_code STRING, market_name STRING, industry_name STRING,
        price_at TIMESTAMP_NTZ, price_date DATE, collected_at TIMESTAMP_NTZ,
        processed_at TIMESTAMP_NTZ, current_price DOUBLE, open_price DOUBLE, high_price DOUBLE,
        low_price DOUBLE, base_price DOUBLE, change_value DOUBLE, change_rate DOUBLE,
        volume_accumulated BIGINT, trade_amount_accumulated DOUBLE, per DOUBLE, pbr DOUBLE,
        eps DOUBLE, bps DOUBLE, is_trading_halted BOOLEAN, is_credit_available BOOLEAN""",
    "silver_bars": """
        silver_path STRING, source STRING, collection_id STRING, stock_code STRING,
        stock_name STRING, market_division_code STRING, price_date DATE,
        collected_at TIMESTAMP_NTZ, processed_at TIMESTAMP_NTZ, open_price DOUBLE,
        high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, volume_accumulated BIGINT,
        trade_amount_accumulated DOUBLE, change_rate DOUBLE""",
    "silver_articles": """
        silver_path STRING, source STRING, collection_id STRING, source_feed STRING,
        source_feed_name STRING, article_id STRING, article_url STRING, title STRING,
        description STRING, author STRING, category_names ARRAY<STRING>,
        published_at TIMESTAMP_NTZ, published_date DATE, collected_at TIMESTAMP_NTZ,
        processed_at TIMESTAMP_NTZ, label_scope STRING, label_driver STRING,
        label_direction STRING""",
    "silver_manifests": """
        collection_id STRING, source STRING, created_date DATE, created_at TIMESTAMP_NTZ,
        silver_paths ARRAY<STRING>""",
    "load_ledger": """
        silver_path STRING, source STRING, loaded_at TIMESTAMP_NTZ, dag_id STRING,
        run_id STRING""",
    "quality_files": "result_path STRING, written_at TIMESTAMP_NTZ, result_json STRING",
    "graph_nodes": """
        line_no BIGINT, node_id STRING, node_type STRING, label STRING, article_url STRING,
        published_at STRING""",
    "graph_edges": "line_no BIGINT, src_id STRING, relation STRING, dst_id STRING, evidence STRING",
    "title_rules": "rule_no BIGINT, kind STRING, term STRING, regex STRING",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_input_with_file_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, to expose missing columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    path = f"{data_dir}/{table_name}.parquet"
    if files.is_file(spark, path):
        # The streaming file source requires a directory or glob, so pass a single file as a glob.
        path = f"{data_dir}/{{{table_name}}}.parquet"
    return reader.parquet(path)
