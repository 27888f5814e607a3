"""Parse raw broker JSON payloads into typed quotes and daily bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import compact_text, in_market_hours
from tickmart.functions.parsing import (
    parse_day,
    parse_flag,
    parse_json_object,
    parse_number,
    parse_seoul_time,
)
from tickmart.functions.text import is_missing
from tickmart.operators.rows import with_column_evaluated_once

# Broker wire format: transaction ids, and mappings from output columns to API field names.
QUOTE_TR_ID = "FHKST01010100"
DAILY_TR_ID = "FHKST03010100"
QUOTE_STRING_FIELDS = {
    "market_name": "rprs_mrkt_kor_name",
    "industry_name": "bstp_kor_isnm",
}
QUOTE_NUMERIC_FIELDS = {
    "current_price": "stck_prpr",
    "open_price": "stck_oprc",
    "high_price": "stck_hgpr",
    "low_price": "stck_lwpr",
    "base_price": "stck_sdpr",
    "change_value": "prdy_vrss",
    "change_rate": "prdy_ctrt",
    "volume_accumulated": "acml_vol",
    "trade_amount_accumulated": "acml_tr_pbmn",
    "per": "per",
    "pbr": "pbr",
    "eps": "eps",
    "bps": "bps",
}
QUOTE_FLAG_FIELDS = {
    "is_trading_halted": "temp_stop_yn",
    "is_credit_available": "crdt_able_yn",
}
REQUIRED_PRICE_FIELDS = ("stck_prpr", "stck_oprc", "stck_hgpr", "stck_lwpr")
BAR_NUMERIC_FIELDS = {
    "open_price": "stck_oprc",
    "high_price": "stck_hgpr",
    "low_price": "stck_lwpr",
    "close_price": "stck_clpr",
    "volume_accumulated": "acml_vol",
    "trade_amount_accumulated": "acml_tr_pbmn",
    "change_rate": "prdy_ctrt",
}

STOCK_FIELDS = ("stock_code", "stock_name", "market_division_code")
QUOTE_COLUMNS = (
    "collection_id",
    "source",
    *STOCK_FIELDS,
    *QUOTE_STRING_FIELDS,
    "price_at",
    "price_date",
    "collected_at",
    *QUOTE_NUMERIC_FIELDS,
    *QUOTE_FLAG_FIELDS,
)
BAR_COLUMNS = (
    "collection_id",
    "position",
    "source",
    *STOCK_FIELDS,
    "price_date",
    "collected_at",
    *BAR_NUMERIC_FIELDS,
)


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} STRING" for name in names)


_QUOTE_SCHEMA = _string_fields_ddl(
    *(QUOTE_STRING_FIELDS | QUOTE_NUMERIC_FIELDS | QUOTE_FLAG_FIELDS).values()
)
_BAR_SCHEMA = _string_fields_ddl("stck_bsop_date", *BAR_NUMERIC_FIELDS.values())
# Keep bars as strings until exploded: one element of the wrong type would null a typed array.
_PAYLOAD_SCHEMA = f"""
    source STRING, collected_at STRING, collection_id STRING, stock MAP<STRING, STRING>,
    authentication STRUCT<
        request STRUCT<body MAP<STRING, STRING>>, response STRUCT<body MAP<STRING, STRING>>>,
    request STRUCT<headers MAP<STRING, STRING>, params STRUCT<FID_INPUT_DATE_1 STRING>>,
    response STRUCT<body STRUCT<
        rt_cd STRING, msg_cd STRING, msg1 STRING,
        output STRUCT<{_QUOTE_SCHEMA}>, output2 ARRAY<STRING>>>"""
# JSON can Unicode-escape any letter or digit, which a search of the raw text would miss.
_ASCII_ESCAPE = "\\u00"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload once for use by the other functions in this module.

    Adds ``doc`` (null unless the text is one well-formed JSON object), ``call`` (the broker's
    transaction id) and ``collected_at``. The folder's stock code is renamed to ``polled_code``,
    since the payload has its own. Duplicates are kept: they are cheaper to drop from narrow rows.
    """
    df = payloads.withColumnRenamed("stock_code", "polled_code")
    df = with_column_evaluated_once(
        df, "doc", parse_json_object(F.col("payload"), _PAYLOAD_SCHEMA)
    )
    df = with_column_evaluated_once(
        df, "collected_at", parse_seoul_time(F.col("doc.collected_at"))
    )
    return df.withColumn("call", F.col("doc.request.headers.tr_id"))


def is_successful_response() -> Column:
    """Return whether the broker response has the success code."""
    return F.expr("doc.response.body.rt_cd <=> '0'")


def has_stock() -> Column:
    """Return whether the payload's ``stock`` is a non-empty object."""
    return F.expr("coalesce(size(doc.stock) > 0, false)")


def is_price_missing(field: str) -> Column:
    return is_missing(F.col(f"doc.response.body.output.{field}"))


def filter_quote_polls(parsed_df: DataFrame) -> DataFrame:
    """Keep quote polls, plus malformed payloads whose request type is unknown."""
    return parsed_df.filter(F.col("doc").isNull() | (F.col("call") == QUOTE_TR_ID))


def prefilter_off_hours(payloads: DataFrame) -> DataFrame:
    """Select a superset of the payloads ``filter_off_hours_polls`` keeps, without parsing JSON."""
    payload = F.col("payload")
    timestamps = F.regexp_extract_all(payload, F.lit(r'"(\d{4}-\d\d-\d\dT[^"]*)'))
    has_off_hours_timestamp = F.exists(
        F.transform(timestamps, parse_seoul_time), lambda ts: ~in_market_hours(ts)
    )
    return payloads.filter(payload.contains(_ASCII_ESCAPE) | has_off_hours_timestamp)


def filter_off_hours_polls(parsed_df: DataFrame) -> DataFrame:
    """Keep quote polls collected outside market hours."""
    return filter_quote_polls(parsed_df).filter(~in_market_hours(F.col("collected_at")))


def quote_rejection_reason() -> Column:
    """Return why a payload with all required fields is rejected from silver, or null if valid."""
    is_timestamp_null = F.col("collected_at").isNull()
    return F.when(is_timestamp_null, "unreadable_time").when(~has_stock(), "bad_stock")


def with_quote_columns(parsed_df: DataFrame) -> DataFrame:
    """Add the typed silver quote columns, using the collection time as the snapshot time."""
    output = F.col("doc.response.body.output")
    return parsed_df.withColumns(
        _origin_columns()
        | {
            "price_at": F.col("collected_at"),
            "price_date": F.col("collected_at").cast("date"),
        }
        | {name: output[field] for name, field in QUOTE_STRING_FIELDS.items()}
        | {
            name: parse_number(output[field])
            for name, field in QUOTE_NUMERIC_FIELDS.items()
        }
        | {name: parse_flag(output[field]) for name, field in QUOTE_FLAG_FIELDS.items()}
    )


def validate_quotes(parsed_df: DataFrame) -> DataFrame:
    """Return one typed row per quote poll, with its market-hours and validation ``outcome``."""
    is_valid = (
        is_successful_response()
        & has_stock()
        & F.expr("doc.collection_id <=> collection_id")
    )
    for field in REQUIRED_PRICE_FIELDS:
        is_valid &= ~is_price_missing(field)
    outcome = (
        F.when(F.col("collected_at").isNull(), "unreadable")
        .when(~in_market_hours(F.col("collected_at")), "off_hours")
        .when(~is_valid, "failed_check")
        .otherwise("silver")
    )
    return (
        with_quote_columns(filter_quote_polls(parsed_df))
        .withColumn("outcome", outcome)
        .selectExpr(*QUOTE_COLUMNS, "polled_code", "collected_date", "outcome")
        .dropDuplicates(["collection_id"])
    )


def parse_daily_payloads(payloads: DataFrame) -> DataFrame:
    """Parse daily-bar payloads, prefiltering the raw text to avoid parsing other request types."""
    payload = F.col("payload")
    candidates_df = payloads.filter(
        payload.contains(DAILY_TR_ID) | payload.contains(_ASCII_ESCAPE)
    )
    return parse_payloads(candidates_df).filter(F.col("call") == DAILY_TR_ID)


def daily_rejection_reason() -> Column:
    """Return the rejection reason for a daily-bar payload, or null if valid."""
    return (
        F.when(~is_successful_response(), "bad_status")
        .when(F.col("doc.stock.stock_code").isNull(), "no_stock_code")
        .when(F.col("collected_at").isNull(), "unreadable_time")
    )


def flatten_bars(parsed_df: DataFrame) -> DataFrame:
    """Explode valid daily payloads into one row per bar, with the bar's JSON as ``content``.

    ``reason`` holds the rejection reason and is null for valid bars. A response without bars
    produces a placeholder at position 0 on the requested date, to record that it was requested.
    """
    exploded_df = (
        parsed_df.filter(
            (F.col("call") == DAILY_TR_ID) & daily_rejection_reason().isNull()
        )
        .withColumns(_origin_columns())
        .selectExpr(
            "collection_id",
            "source",
            *STOCK_FIELDS,
            "collected_at",
            "doc.request.params.FID_INPUT_DATE_1 AS requested_day",
            "doc.response.body.output2 AS bars",
        )
        .dropDuplicates(["collection_id"])
        .selectExpr("* EXCEPT (bars)", "posexplode_outer(bars) AS (index, content)")
    )
    bar = F.col("bar")
    raw_date = F.expr("if(index IS NULL, requested_day, bar.stck_bsop_date)")
    return (
        with_column_evaluated_once(
            exploded_df, "bar", F.from_json("content", _BAR_SCHEMA)
        )
        .withColumns(
            {
                "position": F.expr("coalesce(index + 1, 0)"),
                "price_date": parse_day(raw_date),
            }
            | {
                name: parse_number(bar[field])
                for name, field in BAR_NUMERIC_FIELDS.items()
            }
        )
        .selectExpr(
            *BAR_COLUMNS, "if(price_date IS NULL, 'undated', NULL) AS reason", "content"
        )
    )


def with_deterministic_collection_ids(parsed_df: DataFrame) -> DataFrame:
    """Derive an id from each payload's timestamp and content hash, so replays get the same id."""
    digest = F.substring(F.sha2("payload", 256), 1, 8)
    return (
        parsed_df.filter("collected_at IS NOT NULL")
        .select(
            "collection_id",
            "collected_at",
            (~is_missing(F.col("doc.collection_id"))).alias("had_id"),
            F.concat_ws("_", compact_text(F.col("collected_at")), digest).alias(
                "stable_id"
            ),
        )
        .distinct()
    )


def _origin_columns() -> dict[str, Column]:
    stock_columns = {name: F.col(f"doc.stock.{name}") for name in STOCK_FIELDS}
    return {"source": F.col("doc.source")} | stock_columns
