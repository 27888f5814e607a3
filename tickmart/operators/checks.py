"""Data quality checks for the raw, bronze and silver stages.

Each check adds ``status`` (pass or fail) and ``reason`` (the first rule that failed) to its rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import timestamp_ntz_lit
from tickmart.functions.parsing import json_parse_error, parse_json_object
from tickmart.functions.text import is_missing, names_where
from tickmart.operators import broker, feeds, ledger
from tickmart.operators.rows import with_column_evaluated_once, with_match_flag

REQUIRED_QUOTE_COLUMNS = ("stock_code", "price_at", "current_price", "collection_id")
REQUIRED_ARTICLE_COLUMNS = ("article_id", "title", "published_at", "collection_id")


class QualityError(RuntimeError):
    """Raised when data fails a blocking quality check."""


@dataclass(frozen=True)
class Check:
    """A check's identifiers, and the key and detail columns recorded in its results."""

    source: str
    stage: str
    name: str
    subject: Sequence[str] = ("collection_id",)
    details: Sequence[str] = ()

    def result_path(self, job: str) -> Column:
        """Build the result path for a job and subject key. The path is stable across reruns."""
        return F.concat_ws("/", F.lit(job), *self.subject, F.lit(self.name))

    def results(
        self, checked_df: DataFrame, job: str, checked_at: datetime | None = None
    ) -> DataFrame:
        """Return one result record per checked row."""
        subject_key = F.concat_ws("/", *self.subject)
        collection_id_expr = (
            "collection_id" if "collection_id" in checked_df.columns else "string(NULL)"
        )
        return checked_df.select(
            self.result_path(job).alias("result_path"),
            F.lit(job).alias("dag_id"),
            subject_key.alias("run_id"),
            F.lit(f"validate_{self.stage}").alias("task_id"),
            F.lit(self.source).alias("source"),
            F.lit(self.stage).alias("stage"),
            F.lit(self.name).alias("check_name"),
            "status",
            F.expr("coalesce('failed: ' || reason, 'passed') AS message"),
            F.to_json(F.struct("reason", *self.details)).alias("details"),
            timestamp_ntz_lit(checked_at).alias("checked_at"),
            F.expr(collection_id_expr).alias("collection_id"),
        )


RAW_QUOTE = Check(
    ledger.QUOTES_SOURCE,
    "raw",
    "quote_payload",
    details=["missing_fields", "rt_cd", "error"],
)
BRONZE_BROKER = Check(
    ledger.QUOTES_SOURCE,
    "bronze",
    "broker_record",
    details=["found_collection_id", "error"],
)
SILVER_QUOTE = Check(
    ledger.QUOTES_SOURCE, "silver", "quote_file", ["silver_path"], ["null_columns"]
)
SILVER_QUOTE_ROWS = Check(
    ledger.QUOTES_SOURCE, "silver", "quote_rows", details=["obstacle"]
)
RAW_DAILY = Check("broker_daily", "raw", "daily_payload")
RAW_PAGE = Check("filings", "raw", "list_page", ["collection_id", "page_no"])
RAW_FEED = Check(
    ledger.NEWS,
    "raw",
    "feed_poll",
    details=["missing_fields", "item_count", "xml_error"],
)
BRONZE_FEED = Check(ledger.NEWS, "bronze", "feed_record", details=["xml_error"])
SILVER_NEWS = Check(
    ledger.NEWS,
    "silver",
    "article_files",
    ["collection_id", "created_date"],
    ["invalid_paths"],
)
# In-lake variant of the same check, which runs before the poll has a dated manifest.
SILVER_POLL = replace(SILVER_NEWS, subject=["collection_id"])
FILE_DETAIL_COLUMNS = ("found_collection_id", "error", "file_path")
BROKER_FILE = Check(
    ledger.QUOTES_SOURCE, "bronze", "broker_file", details=FILE_DETAIL_COLUMNS
)
FEED_FILE = Check(ledger.NEWS, "bronze", "feed_file", details=FILE_DETAIL_COLUMNS)
BAR_FILE = replace(SILVER_QUOTE, source=RAW_DAILY.source, name="bar_file")
ARTICLE_FILE = replace(SILVER_QUOTE, source=ledger.NEWS, name="article_file")
# Check and required columns per table, for externally produced silver files.
# As in the collectors, a placeholder bar has no close price and an article's title is optional.
SILVER_FILE_CHECKS = {
    "silver_quotes": (SILVER_QUOTE, REQUIRED_QUOTE_COLUMNS),
    "silver_bars": (BAR_FILE, ("stock_code", "price_date", "collection_id")),
    "silver_articles": (ARTICLE_FILE, ("article_id", "published_at", "collection_id")),
}


def apply_check_rules(df: DataFrame, **rules: Column) -> DataFrame:
    """Evaluate failure conditions in order. Rows that already failed keep their existing reason."""
    existing_reason = [F.col("reason")] if "reason" in df.columns else []
    reason = F.coalesce(
        *existing_reason,
        *[F.when(condition, name) for name, condition in rules.items()],
    )
    checked_df = df.withColumn("reason", reason)
    return checked_df.withColumn("status", F.expr("if(reason IS NULL, 'pass', 'fail')"))


def filter_passed(checked_df: DataFrame) -> DataFrame:
    """Keep only the rows that passed and can proceed to the next stage."""
    return checked_df.filter("status = 'pass'")


def filter_failed(checked_df: DataFrame) -> DataFrame:
    """Keep rows whose status is not exactly ``pass``, including null."""
    return checked_df.filter("NOT status <=> 'pass'")


def require_passed(checked_df: DataFrame) -> None:
    """Raise ``QualityError`` if any row failed, for callers that cannot accept partial data.

    The error reports failure counts by source, stage, check and message, or by reason for rows not
    yet converted to results. These columns have low cardinality, as the checks define their values.
    """
    candidate_columns = ("source", "stage", "check_name", "message", "reason")
    group_columns = [name for name in candidate_columns if name in checked_df.columns]
    failure_counts = filter_failed(checked_df).groupBy(*group_columns).count().collect()
    if failure_counts:
        lines = sorted(
            " ".join(
                [
                    *(f"{name}={row[name]}" for name in group_columns),
                    f"({row['count']})",
                ]
            )
            for row in failure_counts
        )
        total = sum(row["count"] for row in failure_counts)
        raise QualityError("\n  ".join([f"{total} rows failed their check:", *lines]))


def require_columns(df: DataFrame, required_columns: Sequence[str], table: str) -> None:
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise QualityError(
            f"{table} lacks required columns: {', '.join(missing_columns)}"
        )


def with_json_error(parsed_df: DataFrame) -> DataFrame:
    """Add the parse ``error`` where ``doc`` is null. The message never includes payload text."""
    malformed_payload = F.when(F.col("doc").isNull(), F.coalesce("payload", F.lit("")))
    return parsed_df.withColumn("error", json_parse_error(malformed_payload))


def raw_quotes(parsed_df: DataFrame) -> DataFrame:
    """Check that each quote payload is a JSON object with a success code and required fields."""
    is_object = F.col("doc").isNotNull()
    has_output = F.col("doc.response.body.output").isNotNull()
    stock_json = F.coalesce(F.get_json_object("payload", "$.stock"), F.lit(""))
    missing_conditions = {
        "collection_id": is_missing(F.col("doc.collection_id")),
        "collected_at": is_missing(F.col("doc.collected_at")),
        "stock": ~broker.has_stock() & stock_json.isin("", "null", "{}", "[]"),
        "response.body.output": ~has_output,
    } | {
        f"response.body.output.{field}": has_output & broker.is_price_missing(field)
        for field in broker.REQUIRED_PRICE_FIELDS
    }
    detail_columns = {
        "missing_fields": F.when(is_object, names_where(missing_conditions)),
        "rt_cd": F.col("doc.response.body.rt_cd"),
        "msg_cd": F.col("doc.response.body.msg_cd"),
    }
    return apply_check_rules(
        with_json_error(parsed_df).withColumns(detail_columns),
        not_object=~is_object,
        bad_status=~broker.is_successful_response(),
        missing_fields=F.col("missing_fields").isNotNull(),
    )


def check_bronze_records(parsed_df: DataFrame) -> DataFrame:
    """Check that each stored ``payload`` is non-empty, parses and has the expected collection id.

    Adds ``file_size``, ``found_collection_id`` and, for malformed JSON, the parse ``error``.
    """
    details_df = with_json_error(parsed_df).selectExpr(
        "* EXCEPT (error)",
        "bigint(coalesce(octet_length(payload), 0)) AS file_size",
        "doc.collection_id AS found_collection_id",
        "if(payload <> '', error, NULL) AS error",
    )
    return apply_check_rules(
        details_df,
        missing_or_empty=F.expr("file_size = 0"),
        bad_json=F.expr("doc IS NULL"),
        id_mismatch=F.expr("NOT found_collection_id <=> collection_id"),
    )


def check_silver_quote_files(
    quotes_df: DataFrame, manifests_df: DataFrame
) -> DataFrame:
    """Check that each written or listed quote file exists and has no nulls in required columns."""
    require_columns(
        quotes_df, ["silver_path", *REQUIRED_QUOTE_COLUMNS], "the silver quote table"
    )
    null_flags = {name: F.col(name).isNull() for name in REQUIRED_QUOTE_COLUMNS}
    null_flags["current_price"] |= F.isnan("current_price")
    written_df = quotes_df.withColumns(null_flags).selectExpr(
        "silver_path", *null_flags, "true AS is_written"
    )
    listed_df = ledger.get_file_listings(
        manifests_df.filter(F.col("source") == ledger.QUOTES_SOURCE)
    )
    agg_exprs = [
        f"any({name}) IS TRUE AS {name}"
        for name in (*null_flags, "is_written", "is_listed")
    ]
    file_stats_df = (
        written_df.unionByName(
            listed_df.selectExpr("silver_path", "true AS is_listed"),
            allowMissingColumns=True,
        )
        .groupBy("silver_path")
        .agg(*map(F.expr, agg_exprs))
        .select(
            "silver_path",
            # Each file holds one snapshot, so extra rows with the same path are duplicates.
            F.col("is_written").cast("bigint").alias("row_count"),
            names_where({name: F.col(name) for name in null_flags}).alias(
                "null_columns"
            ),
            "is_listed",
        )
    )
    return apply_check_rules(
        file_stats_df,
        missing_file=F.expr("row_count = 0"),
        null_values=F.expr("null_columns IS NOT NULL"),
    )


def check_file_completeness(
    df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Check that each silver file in ``df`` has no null or NaN values in required columns."""
    require_columns(df, ["silver_path", *required_columns], "the silver table")
    double_columns = {name for name, dtype in df.dtypes if dtype == "double"}
    null_flags = {
        name: F.bool_or(
            F.isnull(name) | F.isnan(name) if name in double_columns else F.isnull(name)
        )
        for name in required_columns
    }
    file_stats_df = df.groupBy("silver_path").agg(
        names_where(null_flags).alias("null_columns"),
        F.min("collection_id").alias("collection_id"),
    )
    return apply_check_rules(
        file_stats_df, null_values=F.expr("null_columns IS NOT NULL")
    )


def raw_feeds(parsed_df: DataFrame) -> DataFrame:
    """Check that each poll has an id, a timestamp and well-formed XML with at least one item."""
    required_fields = ("collection_id", "collected_at", "response.body")
    detail_columns = {
        "missing_fields": names_where(
            {name: is_missing(F.col(name)) for name in required_fields}
        ),
        "has_channel": F.col("feed.has_channel"),
        "item_count": F.array_size("feed.items"),
    }
    return apply_check_rules(
        parsed_df.withColumns(detail_columns),
        bad_xml=F.expr("feed IS NULL"),
        incomplete=F.expr("missing_fields IS NOT NULL OR item_count = 0"),
    )


def check_bronze_feed_records(parsed_df: DataFrame) -> DataFrame:
    """Check that each stored poll exists under its id and still parses as XML.

    The input is the expected ids joined to the records read from storage. A record with invalid
    JSON has no id, so it is reported as missing.
    """
    return apply_check_rules(
        parsed_df,
        missing_or_bad_json=F.expr("response IS NULL"),
        bad_xml=F.expr("feed IS NULL"),
        id_mismatch=has_collection_id_mismatch(parsed_df),
    )


def check_bronze_feed_files(files_df: DataFrame) -> DataFrame:
    """Check that each poll file is non-empty, has valid JSON and XML, and matches its folder's id.

    The input has the folder's ``collection_id`` and the file's ``text`` (null for a missing file).
    Adds ``found_collection_id`` and, for malformed JSON or XML, the parse ``error``.
    """
    schema = "collection_id STRING, response STRUCT<body STRING>"
    is_empty = is_missing(F.col("text"))
    is_object = F.col("record").isNotNull()
    parsed_df = with_column_evaluated_once(
        files_df, "record", parse_json_object(F.col("text"), schema)
    )
    error = F.when(is_object, feeds.xml_error(F.col("record.response.body"))).otherwise(
        json_parse_error(F.when(~is_empty & ~is_object, F.col("text")))
    )
    details_df = parsed_df.withColumn(
        "found_collection_id", F.col("record.collection_id")
    )
    return apply_check_rules(
        with_column_evaluated_once(details_df, "error", error),
        missing_or_empty=is_empty,
        bad_json=~is_object,
        bad_xml=F.col("error").isNotNull(),
        id_mismatch=has_collection_id_mismatch(details_df),
    )


def has_collection_id_mismatch(polls_df: DataFrame) -> Column:
    """Return whether a poll's id differs from its folder's. Only single-file polls have both."""
    has_both_ids = "found_collection_id" in polls_df.columns
    return F.expr(
        "NOT found_collection_id <=> collection_id" if has_both_ids else "false"
    )


def check_silver_news_polls(
    articles_df: DataFrame, manifests_df: DataFrame
) -> DataFrame:
    """Check that each poll lists at least one article file and that all listed files exist."""
    require_columns(
        articles_df,
        ["silver_path", *REQUIRED_ARTICLE_COLUMNS],
        "the silver article table",
    )
    entries_df = ledger.explode_manifest_entries(
        manifests_df.filter(F.col("source") == ledger.NEWS)
    )
    poll_stats_df = (
        with_match_flag(entries_df, articles_df, ["silver_path"], "is_written")
        .groupBy("collection_id", "created_date")
        .agg(
            F.count("silver_path").alias("path_count"),
            F.count_if("is_written").alias("row_count"),
            ledger.paths_in_list_order(~F.col("is_written")).alias("invalid_paths"),
        )
    )
    return apply_check_rules(
        poll_stats_df,
        no_paths=F.expr("path_count = 0"),
        invalid_files=F.expr("row_count < path_count"),
    )
