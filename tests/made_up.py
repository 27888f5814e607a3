"""Factories for small test inputs. All names, prices, keys and tokens are synthetic."""

import json
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmart.operators.broker import DAILY_TR_ID, QUOTE_TR_ID
from tickmart.sources.inputs import SCHEMAS

MONDAY = date(2025, 3, 31)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is an input table name or DDL string."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from the same inputs as ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows if len(columns) > 1 else [value for (value,) in rows], key=str)


def at(time_str: str, day: date = MONDAY) -> datetime:
    return datetime.fromisoformat(f"{day}T{time_str}")


def make_quote_document(
    collection_id: str, time_str: str = "10:00:00", code="000100", **output
) -> dict:
    prices = {
        "stck_prpr": "100",
        "stck_oprc": "99",
        "stck_hgpr": "101",
        "stck_lwpr": "98",
    }
    return {
        "source": "broker_api",
        "collected_at": f"{MONDAY}T{time_str}+09:00",
        "collection_id": collection_id,
        "stock": {
            "stock_code": code,
            "stock_name": "가나",
            "market_division_code": "J",
        },
        "request": {
            "headers": {"tr_id": QUOTE_TR_ID, "appkey": "made-up-key"},
            "params": {},
        },
        "response": {
            "status_code": 200,
            "body": {"rt_cd": "0", "output": prices | output},
        },
    }


def make_daily_document(collection_id: str, bars, time_str: str = "19:00:00") -> dict:
    return make_quote_document(collection_id, time_str) | {
        "request": {
            "headers": {"tr_id": DAILY_TR_ID},
            "params": {"FID_INPUT_DATE_1": "20250331"},
        },
        "response": {"body": {"rt_cd": 0, "output2": bars}},
    }


def payload(content: dict | str | None, collection_id: str | None = None) -> dict:
    return {
        "collection_id": collection_id or content["collection_id"],
        "stock_code": "000100",
        "collected_date": MONDAY,
        "payload": json.dumps(content) if isinstance(content, dict) else content,
    }


def make_rss_item(
    article_no: str,
    title: str = "제목",
    published: str = "Mon, 31 Mar 2025 09:00:00 +0900",
) -> str:
    return f"<item><no>{article_no}</no><title>{title}</title><pubDate>{published}</pubDate></item>"


def make_poll(
    collection_id: str, time_str: str, *items: str, feed: str = "markets", body=...
) -> dict:
    rss = f"<rss><channel>{''.join(items)}</channel></rss>"
    return {
        "collection_id": collection_id,
        "source": "news_rss",
        "source_feed": feed,
        "collected_at": f"{MONDAY}T{time_str}+09:00",
        "response": {"status_code": 200, "body": rss if body is ... else body},
    }


def make_filing(
    receipt_no: str | None, day: str = "20250331", code: str = "", **overrides
) -> dict:
    return {"rcept_no": receipt_no, "rcept_dt": day, "stock_code": code} | overrides


def make_disclosure_page(
    collection_id: str, *filings, page_no=1, status="000", total_page=1
) -> dict:
    request_params = {
        "crtfc_key": "made-up-key",
        "bgn_de": "20250330",
        "end_de": "20250331",
    }
    return {
        "collection_id": collection_id,
        "page_no": page_no,
        "source": "filings",
        "collected_at": f"{MONDAY}T19:00:00+09:00",
        "request": {"params": request_params},
        "response": {
            "body": {"status": status, "total_page": total_page, "list": list(filings)}
        },
    }


def _silver(path: str, written: str) -> dict:
    return {
        "silver_path": path,
        "source": "test",
        "collection_id": f"of-{path}",
        "collected_at": at(written),
        "processed_at": at(written),
    }


def make_quote(
    path: str, time_str: str, price=100.0, code="000100", written=None, **overrides
) -> dict:
    quote_fields = {
        "stock_code": code,
        "price_at": at(time_str),
        "price_date": MONDAY,
        "current_price": price,
    }
    return _silver(path, written or time_str) | quote_fields | overrides


def make_bar(
    day: str, close=100.0, code="000100", written="19:00", **overrides
) -> dict:
    bar_fields = {
        "stock_code": code,
        "price_date": date.fromisoformat(day),
        "close_price": close,
    }
    return _silver(f"{code}/{day}/{written}", written) | bar_fields | overrides


def make_article(
    path: str, article_no: str, title: str | None = "제목", written="10:00", **overrides
) -> dict:
    article_fields = {
        "article_id": article_no,
        "title": title,
        "source_feed": "markets",
    }
    time_fields = {"published_at": at("09:00"), "published_date": MONDAY}
    return _silver(path, written) | article_fields | time_fields | overrides


def make_manifest(
    collection_id: str, time_str: str, paths, source="broker_quote", day=MONDAY
) -> dict:
    time_fields = {"created_at": at(time_str, day), "created_date": day}
    return {
        "collection_id": collection_id,
        "source": source,
        "silver_paths": paths,
    } | time_fields


def make_load_marker(path: str, time_str: str, source: str = "broker_quote") -> dict:
    run_fields = {
        "loaded_at": at(time_str),
        "dag_id": "scheduled_load",
        "run_id": time_str,
    }
    return {"silver_path": path, "source": source} | run_fields


def make_result_file(
    path: str, time_str: str, status: str | None = "pass", written=None, **overrides
) -> dict:
    result = {"source": "feed", "stage": "raw", "check_name": "shape", "status": status}
    result_json = json.dumps(
        result | {"checked_at": f"{MONDAY}T{time_str}+09:00"} | overrides
    )
    return {
        "result_path": path,
        "written_at": at(written or time_str),
        "result_json": result_json,
    }
