"""Ingestion of landed responses into bronze, silver and, for bars and filings, the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.headlines.classifier import CLASSIFICATION_COLUMNS
from tickmart.jobs import collect_filings, collect_prices, landing
from tickmart.jobs import collect_news as news_jobs
from tickmart.jobs.journal import quarantine, to_quarantine_rows, with_run_metadata
from tickmart.jobs.mart import DAILY_PRICES, EVENT_TIMELINE, Mart
from tickmart.operators import broker, feeds, ledger, star
from tickmart.operators.rows import with_match_flag
from tickmart.plans.dataset import Dataset
from tickmart.sources.scratch import stage


def collect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver quotes that pass the market-hours filter and the raw and bronze checks."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake(stock_folders=True)
    collect_prices.collect_quotes(lake, data["broker_payloads"])
    check_results = lake.ops.check_results.read().filter("stage = 'silver'")
    statuses = check_results.selectExpr(
        "run_id AS silver_path", "status AS silver_status"
    )
    quotes = lake.silver.quotes.read().join(statuses, "silver_path")
    return quotes.selectExpr(*broker.QUOTE_COLUMNS, "silver_status")


def collect_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new payloads into a mart seeded with the silver bars and return the daily prices."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake(stock_folders=True)
    with lake.loading():
        Mart(lake).add_bars(with_run_metadata(data["silver_bars"], "import"))
    collect_prices.collect_bars(lake, data["broker_payloads"])
    daily = (
        Mart(lake).read(DAILY_PRICES).withColumn("is_new", F.col("dag_id") != "import")
    )
    return daily.select(*star.DAILY_PRICE_COLUMNS, "is_new").drop("source")


def collect_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new polls and return the classified silver articles with each row's upsert action."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    classifier = data.classifier()
    news_jobs.import_articles(lake, data["silver_articles"], classifier)
    news_jobs.collect_news(lake, data["feed_payloads"], classifier)
    table = lake.silver.articles
    polled_files = ledger.get_file_listings(lake.silver.manifests.read())
    articles = with_match_flag(
        table.read(), data["silver_articles"], table.key, "was_stored"
    )
    return with_match_flag(
        articles, polled_files, ["silver_path"], "was_polled"
    ).selectExpr(
        *table.key,
        "collection_id",
        "article_url",
        "title",
        "description",
        "author",
        "category_names",
        "published_at",
        "collected_at",
        *CLASSIFICATION_COLUMNS,
        "if(was_polled, if(was_stored, 'replaced', 'inserted'), 'kept') AS action",
    )


def collect_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load filings into an empty mart and return their events, joined to stocks by code."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    collect_filings.collect_filings(lake, data["disclosure_pages"])
    events = Mart(lake).read(EVENT_TIMELINE).select(*star.EVENT_COLUMNS)
    return events.drop("event_source_type", "event_url", "source_record_id")


def route_source_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed response with its type and whether it was accepted into bronze."""
    data = Dataset(spark, data_dir)
    return landing.route_responses(
        data.new_lake(),
        data["broker_payloads"],
        data["feed_payloads"],
        data["disclosure_pages"],
    )


def redact_payload_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return broker payloads and disclosure requests with their tokens and keys redacted."""
    data = Dataset(spark, data_dir)
    return landing.archive_masked(
        data.new_lake(), data["broker_payloads"], data["disclosure_pages"]
    )


def assign_collection_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each broker payload a deterministic ID that is stable across replays."""
    payloads = Dataset(spark, data_dir)["broker_payloads"]
    return broker.with_deterministic_collection_ids(broker.parse_payloads(payloads))


def flatten_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten daily payloads into one typed row per bar, quarantining bars without a date."""
    data = Dataset(spark, data_dir)
    bars = stage(broker.flatten_bars(broker.parse_payloads(data["broker_payloads"])))
    quarantine(data.new_lake(), to_quarantine_rows(bars, "bar"))
    return bars.filter("reason IS NULL").selectExpr(*broker.BAR_COLUMNS)


def parse_feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed polls into one typed row per dated item, quarantining invalid polls and items."""
    data = Dataset(spark, data_dir)
    checked_polls = news_jobs.screen_polls(data["feed_payloads"])
    with feeds.limit_arrow_batch_size(checked_polls):
        polls = stage(checked_polls)
    items = feeds.flatten_feed_items(polls)
    rejected_dfs = news_jobs.rejected_polls(polls), to_quarantine_rows(
        items, "feed_item"
    )
    quarantine(data.new_lake(), *rejected_dfs)
    return items.filter("reason IS NULL").selectExpr(*feeds.ITEM_COLUMNS)


def upsert_disclosure_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver filings and return the latest collected version of each with a version count."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    collect_filings.upsert_silver_filings(lake, data["disclosure_pages"])
    return lake.silver.filings.read().drop("source", "collected_at")


def disclosure_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages reported by each collection's first page and whether they were fetched."""
    data = Dataset(spark, data_dir)
    return collect_filings.plan_page_requests(data.new_lake(), data["disclosure_pages"])
