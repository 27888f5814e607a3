"""Per-stage data quality checks, post-load verification and hourly result summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions.clock import floor_time
from tickmart.jobs import gate
from tickmart.jobs.journal import record_results
from tickmart.operators import broker, checks, feeds, ledger, monitoring, star
from tickmart.operators.incidents import group_failures_into_incidents
from tickmart.plans.dataset import Dataset
from tickmart.sources.inputs import read_input_with_file_schema
from tickmart.sources.scratch import stage, staged

_VERDICT_COLUMNS = ("status", "reason")


def check_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each non-daily broker payload is a successful quote with all required fields."""
    data = Dataset(spark, data_dir)
    parsed = broker.parse_payloads(data["broker_payloads"])
    checked = checks.raw_quotes(
        parsed.filter(~F.col("call").eqNullSafe(broker.DAILY_TR_ID))
    )
    detail_cols = ["missing_fields", "rt_cd", "msg_cd", "error"]
    findings = checked.select("collection_id", *_VERDICT_COLUMNS, *detail_cols)
    return _record_findings(data, checks.RAW_QUOTE, findings.distinct()).drop("error")


def check_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each feed poll has its required fields and well-formed XML with at least one item."""
    data = Dataset(spark, data_dir)
    checked = checks.raw_feeds(feeds.parse_polls(data["feed_payloads"]))
    detail_cols = ["missing_fields", "has_channel", "item_count"]
    findings = checked.select(
        "collection_id", *_VERDICT_COLUMNS, *detail_cols, "xml_error"
    )
    with feeds.limit_arrow_batch_size(findings):
        return _record_findings(data, checks.RAW_FEED, findings).drop("xml_error")


def check_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed broker file exists, parses and matches its folder's collection ID."""
    data = Dataset(spark, data_dir)
    checked = checks.check_bronze_records(
        broker.parse_payloads(data["broker_payloads"])
    )
    findings = checked.select(
        "collection_id", *_VERDICT_COLUMNS, "file_size", "found_collection_id", "error"
    )
    return _record_findings(data, checks.BRONZE_BROKER, findings.distinct()).drop(
        "error"
    )


def check_silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each written or manifest-listed quote file exists and has its required values."""
    data = Dataset(spark, data_dir)
    quotes = read_input_with_file_schema(spark, data_dir, "silver_quotes")
    checked = checks.check_silver_quote_files(quotes, data["silver_manifests"])
    findings = checked.select(
        "silver_path", *_VERDICT_COLUMNS, "row_count", "null_columns", "is_listed"
    )
    return _record_findings(data, checks.SILVER_QUOTE, findings)


def check_silver_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each feed poll lists article files, and report any that are missing."""
    data = Dataset(spark, data_dir)
    articles = read_input_with_file_schema(spark, data_dir, "silver_articles")
    checked = checks.check_silver_news_polls(articles, data["silver_manifests"])
    findings = checked.select(
        "collection_id",
        "created_date",
        *_VERDICT_COLUMNS,
        "path_count",
        "row_count",
        "invalid_paths",
    )
    return _record_findings(data, checks.SILVER_NEWS, findings)


def enforce_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only quote and news collections that pass the quality gate, and return all outcomes."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    payloads = data["broker_payloads"]
    gate.collect_and_load(lake, payloads, data["feed_payloads"], data.classifier())
    skipped = broker.filter_off_hours_polls(
        broker.parse_payloads(broker.prefilter_off_hours(payloads))
    )
    return gate.get_collection_outcomes(lake, skipped)


def verify_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quote files whose row is not in the ledger-derived mart under their collection ID."""
    data = Dataset(spark, data_dir)
    quotes = data["silver_quotes"].select(
        *star.FILE_ORDER, *star.QUOTE_KEY, "collection_id"
    )
    quote_files = stage(
        star.with_loaded_flag(
            quotes.distinct(), data["load_ledger"], ledger.QUOTES_SOURCE
        )
    )
    mart_quotes = star.deduplicate_quotes(quote_files.filter("is_marked"))
    return star.find_unverified_quote_files(quote_files, mart_quotes).select(
        "silver_path",
        *star.QUOTE_KEY,
        "collection_id",
        "problem",
        "mart_collection_id",
        "is_marked",
    )


def verify_news_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll's articles that the ledger-derived mart lacks or loaded from another poll."""
    data = Dataset(spark, data_dir)
    articles = data["silver_articles"]
    loaded = star.with_loaded_flag(articles, data["load_ledger"], ledger.NEWS).filter(
        "is_marked"
    )
    return star.verify_news_polls(articles, star.deduplicate_articles(loaded))


def current_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each result file into a typed table, skipping unreadable files."""
    data = Dataset(spark, data_dir)
    table = data.new_lake().ops.current_results
    table.replace(monitoring.current_results_with_history(data["quality_files"]))
    return table.read()


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each check's consecutive failures into incidents, with the resolution time, if any."""
    writes = monitoring.parse_result_writes(Dataset(spark, data_dir)["quality_files"])
    with staged(writes.filter("checked_at IS NOT NULL")) as valid_writes:
        return group_failures_into_incidents(
            valid_writes, "written_at", floor_time(F.col("written_at"), 60)
        )


def hourly_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results in each hourly summary by source, stage and status."""
    results = monitoring.current_results(Dataset(spark, data_dir)["quality_files"])
    return monitoring.count_quality_results(results)


def hourly_quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failures for each hourly summary. The alert text lists at most five."""
    results = monitoring.current_results(Dataset(spark, data_dir)["quality_files"])
    failures = monitoring.get_quality_failures(results)
    return failures.select(
        "check_at", "result_path", *monitoring.RESULT_FIELDS, "checked_at"
    )


def hourly_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert text for each hourly summary."""
    results = monitoring.current_results(Dataset(spark, data_dir)["quality_files"])
    return monitoring.build_quality_reports(
        stage(results.drop("dag_id", "run_id", "task_id"))
    )


def hourly_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly health status from failed checks and stale load backlog."""
    data = Dataset(spark, data_dir)
    backlog = monitoring.compute_backlog(data["silver_manifests"], data["load_ledger"])
    return monitoring.compute_health_status(
        hourly_quality_counts(spark, data_dir), backlog
    )


def _record_findings(
    data: Dataset, check: checks.Check, findings: DataFrame
) -> DataFrame:
    findings = stage(findings)
    record_results(data.new_lake(), check.results(findings, "audit"))
    return findings
