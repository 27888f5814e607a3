"""Streaming queries that process all available input files and return the persisted results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.jobs.gate import get_held_files
from tickmart.jobs.mart import EVENT_TIMELINE, PRICE_TIMELINE, Mart
from tickmart.operators import ledger
from tickmart.operators.rows import null_safe_join, with_match_flag
from tickmart.operators.star import QUOTE_KEY
from tickmart.plans.dataset import Dataset
from tickmart.streaming import alerts, chaining, news, quotes


def stream_collect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest quote payloads and return each one's outcome: silver, or its rejection reason."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    quotes.collect(lake, dataset.stream("broker_payloads")).awaitTermination()
    silver_df = lake.silver.quotes.read().selectExpr(
        "collection_id",
        "'silver' AS outcome",
        "stock_code",
        "price_at",
        "current_price",
    )
    rejected_df = lake.ops.quarantine.read().selectExpr(
        "collection_id", "reason AS outcome"
    )
    return silver_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver quotes into an empty mart and return the quote facts."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    quotes.load(lake, dataset.stream("silver_quotes")).awaitTermination()
    measure_cols = ["current_price", "change_rate", "volume_accumulated"]
    timeline_df = Mart(lake).read(PRICE_TIMELINE)
    return timeline_df.select(
        "stock_code", "price_at", "price_date", *measure_cols, "collection_id"
    )


def stream_screened_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream only files that pass quality checks into the mart and return the quote facts."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    quotes.load(
        lake, dataset.stream("silver_quotes"), only_passed=True
    ).awaitTermination()
    timeline_df = Mart(lake).read(PRICE_TIMELINE)
    return timeline_df.select(
        *QUOTE_KEY, "current_price", "collection_id", "silver_path"
    )


def stream_last_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver quotes and return each stock's latest quote time and last known price."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    quotes.track_last_quotes(lake, dataset.stream("silver_quotes")).awaitTermination()
    return lake.mart.last_quotes.read()


def stream_news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed polls and return the classified events, deduplicated by article."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    news.load(
        lake, dataset.stream("feed_payloads"), dataset.classifier()
    ).awaitTermination()
    timeline_df = Mart(lake).read(EVENT_TIMELINE)
    return timeline_df.select(
        "event_id",
        "event_at",
        "event_title",
        "event_url",
        "source_feed",
        "collection_id",
        "collected_at",
        "impact_scope",
        "driver_category",
        "impact_direction",
    )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quality results and count failed check attempts per hour, source and stage."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    alerts.watch_quality(lake, dataset.stream("quality_files")).awaitTermination()
    return lake.ops.quality_alerts.read().drop("checked_date")


def stream_overdue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream manifests and ledger entries and return files that were loaded late or not at all."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    manifests_df = dataset.stream("silver_manifests")
    ledger_df = dataset.stream("load_ledger")
    alerts.watch_overdue(lake, manifests_df, ledger_df).awaitTermination()
    return lake.ops.overdue_files.read().drop("file_day")


def stream_payloads_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline and return quote facts with their file and ledger entry counts."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    join_keys = list(QUOTE_KEY)
    chaining.run_streaming_pipeline(lake, dataset.stream("broker_payloads"))
    ledger_counts_df = (
        lake.ops.ledger.read().groupBy("silver_path").agg(F.count("*").alias("marks"))
    )
    audit_counts_df = (
        lake.silver.quotes.read()
        .join(ledger_counts_df, "silver_path", "left")
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("coalesce(sum(marks), 0) AS ledger_marks"),
        )
    )
    latest_df = lake.mart.last_quotes.read().selectExpr(
        "stock_code", "last_price_at AS price_at", "true AS is_latest"
    )
    facts_df = (
        Mart(lake)
        .read(PRICE_TIMELINE)
        .select(*join_keys, "collection_id", "current_price")
    )
    return (
        facts_df.join(audit_counts_df, join_keys, "left")
        .join(latest_df, join_keys, "left")
        .fillna({"is_latest": False})
    )


def stream_gated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline with the quality gate and return each quote file's status.

    The status shows whether the file is recorded in the ledger, served by the mart, or held and why.
    """
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    join_keys = ["silver_path"]
    chaining.run_streaming_pipeline(
        lake, dataset.stream("broker_payloads"), only_passed=True
    )
    silver_df = lake.silver.quotes.read().select(
        "collection_id", *QUOTE_KEY, *join_keys
    )
    ledger_status_df = with_match_flag(
        silver_df, lake.ops.ledger.read(), join_keys, "is_marked"
    )
    status_df = with_match_flag(
        ledger_status_df, Mart(lake).read(PRICE_TIMELINE), join_keys, "is_served"
    )
    return null_safe_join(
        status_df, get_held_files(lake).select(*join_keys, "held_for"), join_keys
    ).drop(*join_keys)


def stream_feeds_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline and return each article file with its audit counts and event."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    chaining.run_streaming_pipeline(
        lake, polls=dataset.stream("feed_payloads"), classifier=dataset.classifier()
    )
    distinct_paths = F.array_distinct("silver_paths")
    manifests_df = lake.silver.manifests.read().withColumn(
        "silver_paths", distinct_paths
    )
    audit_counts_df = (
        ledger.file_moments(manifests_df, lake.ops.ledger.read())
        .groupBy("silver_path")
        .agg(
            F.count("first_listed_at").alias("manifest_count"),
            F.count("loaded_at").alias("ledger_marks"),
        )
    )
    events_df = (
        Mart(lake)
        .read(EVENT_TIMELINE)
        .selectExpr(
            "source_record_id AS article_id",
            "event_id",
            "collection_id AS event_collection_id",
            "event_at",
            "event_title",
            "impact_scope",
            "driver_category",
            "impact_direction",
        )
    )
    articles_table = lake.silver.articles
    articles_df = articles_table.read().select(
        *articles_table.key, "collection_id", "title", "silver_path"
    )
    with_counts_df = articles_df.join(audit_counts_df, "silver_path", "left").drop(
        "silver_path"
    )
    return null_safe_join(with_counts_df, events_df, ["article_id"])
