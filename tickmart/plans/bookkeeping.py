"""Queries for manifests, the load ledger, backlog and collection completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.jobs import upkeep
from tickmart.operators import coverage, feeds, ledger, monitoring, star
from tickmart.plans.dataset import HISTORY_START, RUN_AT, Dataset


def pending_silver_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unloaded files in the manifests and whether a scheduled run will still load them."""
    data = Dataset(spark, data_dir)
    return upkeep.record_late_files(
        data.new_lake(), *_read_manifests_and_ledger(data), RUN_AT
    )


def verify_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest with any of its files that have no ledger entry."""
    return ledger.verify_ledger_entries(
        *_read_manifests_and_ledger(Dataset(spark, data_dir))
    )


def hourly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed and pending file counts and the oldest pending age per source and hour."""
    return monitoring.compute_backlog(
        *_read_manifests_and_ledger(Dataset(spark, data_dir))
    )


def silver_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each silver file from its collection through its manifests to its load run."""
    data = Dataset(spark, data_dir)
    return ledger.build_file_lineage(
        _get_written_files(data), *_read_manifests_and_ledger(data)
    )


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's ledger entries, including files already loaded by another run."""
    return ledger.summarize_load_runs(Dataset(spark, data_dir)["load_ledger"])


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from manifest to mart, per source and day."""
    return monitoring.load_latency_quantiles(
        *_read_manifests_and_ledger(Dataset(spark, data_dir))
    )


def approx_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative counts of distinct files in the manifests."""
    return monitoring.estimate_distinct_files(
        Dataset(spark, data_dir)["silver_manifests"]
    )


def repair_missing_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create manifests for silver files that are neither listed in a manifest nor loaded."""
    data = Dataset(spark, data_dir)
    return upkeep.repair_manifests(
        data.new_lake(), _get_written_files(data), *_read_manifests_and_ledger(data)
    ).selectExpr(
        "source",
        "collection_id",
        "created_at",
        "created_date",
        "silver_paths",
        "bigint(size(silver_paths)) AS file_count",
    )


def compact_silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the single-row quote files and summarize the output per day and stock."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    upkeep.compact_quotes(lake, data["silver_quotes"])
    return (
        lake.silver.compacted_quotes.read()
        .groupBy("price_date", "stock_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count("current_price").alias("priced_count"),
            F.min("price_at").alias("first_price_at"),
            F.max("price_at").alias("last_price_at"),
        )
    )


def daily_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build backfill requests for weekdays on which a stock has no daily close."""
    bars = Dataset(spark, data_dir)["silver_bars"]
    return coverage.build_backfill_requests(bars, HISTORY_START, RUN_AT.date())


def quote_polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive market minutes in which a tracked stock has no snapshot."""
    return coverage.find_polling_gaps(Dataset(spark, data_dir)["silver_quotes"])


def reconcile_quotes_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stock's intraday quotes with the broker's bar for the same day."""
    data = Dataset(spark, data_dir)
    quotes = star.build_quote_facts(data["silver_quotes"])
    bars = star.build_bar_facts(data["silver_bars"])
    return coverage.reconcile_daily_prices(quotes, bars)


def adjusted_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that the broker restated after the first-write-wins mart stored them."""
    return coverage.find_adjusted_closes(Dataset(spark, data_dir)["silver_bars"])


def renamed_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stocks whose latest quoted name differs from the first-write-wins dimension."""
    return coverage.find_renamed_stocks(Dataset(spark, data_dir)["silver_quotes"])


def feed_poll_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new articles per poll and flag polls that may have missed articles."""
    return feeds.count_new_articles_per_poll(
        _get_article_observations(Dataset(spark, data_dir))
    )


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title or timestamp changes between polls, which the first-write-wins mart ignores."""
    return feeds.find_article_revisions(
        _get_article_observations(Dataset(spark, data_dir))
    )


def _read_manifests_and_ledger(data: Dataset) -> tuple[DataFrame, DataFrame]:
    return data["silver_manifests"], data["load_ledger"]


def _get_written_files(data: Dataset) -> DataFrame:
    return ledger.get_written_files(data["silver_quotes"], data["silver_articles"])


def _get_article_observations(data: Dataset) -> DataFrame:
    return feeds.get_article_observations(feeds.parse_polls(data["feed_payloads"]))
