"""Silver-to-mart loads: scheduled runs, recovery, restart and rebuild."""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions.clock import timestamp_ntz_lit
from tickmart.jobs import landing, restore, screening, serve, upkeep
from tickmart.jobs.collect_news import ingest_news
from tickmart.jobs.collect_prices import ingest_quotes
from tickmart.jobs.journal import with_run_metadata
from tickmart.jobs.load import (
    RECOVERY_FILE_LIMIT,
    Loader,
    NewsLoader,
    QuoteLoader,
    count_outcomes,
)
from tickmart.jobs.mart import DAILY_PRICES, EVENT_TIMELINE, PRICE_TIMELINE, VIEWS, Mart
from tickmart.operators import events, ledger, prices, star
from tickmart.operators.rows import null_safe_join, top_n_per_key, with_match_flag
from tickmart.plans.dataset import RECOVERY_START, RUN_AT, SECOND_LOAD_FROM, Dataset
from tickmart.sources.lake import SERVING_SCHEMA, Lake
from tickmart.sources.scratch import stage, staging
from tickmart.streaming.quotes import load_batch

_LABEL_COLUMNS = ("impact_scope", "driver_category", "impact_direction")


def load_quotes_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the mart from the ledger, run one scheduled load and return its quotes."""
    data = Dataset(spark, data_dir)
    timeline = _run_scheduled_load(data, _create_quote_loader(data, data.new_lake()))
    return timeline.select(*star.PRICE_TIMELINE_COLUMNS, "is_new").drop(
        "source", "collected_at"
    )


def load_news_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the mart from the ledger, run one scheduled load and return its news events."""
    data = Dataset(spark, data_dir)
    loader = _create_news_loader(data, data.new_lake(), classifier=data.classifier())
    timeline = _run_scheduled_load(data, loader).select(
        *star.EVENT_COLUMNS, *_LABEL_COLUMNS, "is_new"
    )
    return timeline.drop(
        "stock_code", "stock_name", "event_source_type", "source_record_id"
    )


def catch_up_scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty mart from all manifests and count load outcomes per source and run."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    for loader in _create_loaders(data, lake):
        loader.catch_up()
    reports = lake.ops.load_reports.read().withColumnRenamed("loaded_at", "run_at")
    return count_outcomes(reports, "source", "run_at")


def recover_silver_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the last week's first 100 pending files per source and return their outcomes."""
    reports = _run_recovery(
        Dataset(spark, data_dir), start=RECOVERY_START, end=RUN_AT.date()
    )
    ranked = top_n_per_key(
        reports, ["source"], ledger.LISTING_ORDER, RECOVERY_FILE_LIMIT, "place"
    )
    return ranked.selectExpr(
        *ledger.FILE_KEY,
        "bigint(place) AS file_no",
        "listed_by AS collection_id",
        "listed_on AS created_date",
        "outcome",
    )


def recover_full_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover every file not marked as loaded and count load outcomes per source and day."""
    reports = _run_recovery(Dataset(spark, data_dir), max_files=None)
    dated_reports = reports.withColumnRenamed("listed_on", "created_date")
    return count_outcomes(dated_reports, "source", "created_date")


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between the fact and ledger writes, rerun it and audit both per file."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()

    def load_backlog(**options):
        for loader in _create_loaders(data, Lake(spark, lake.root), **options):
            loader.recover(max_files=None, order=star.FILE_ORDER)

    with suppress(InterruptedError):
        load_backlog(before_marking=_simulate_interruption)
    load_backlog()
    written_files = ledger.get_written_files(
        lake.mart.quotes.read(), lake.mart.events.read()
    )
    return ledger.audit_loads(
        data["silver_manifests"], written_files, lake.ops.ledger.read()
    )


def roll_back_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failed recovery and return daily view totals before, after and once retried."""
    data = Dataset(spark, data_dir)
    reader_session = spark.newSession()
    lake = data.new_lake()
    classifier = data.classifier()
    healthy_loaders = _create_loaders(data, lake, classifier=classifier)
    failing_loaders = _create_loaders(
        data, lake, classifier=classifier, before_marking=_simulate_interruption
    )
    steps = [
        ("start", healthy_loaders, lambda loader: loader.restore(data["load_ledger"])),
        ("failed", failing_loaders, lambda loader: loader.recover(max_files=None)),
        ("scheduled", healthy_loaders, lambda loader: loader.run_scheduled(RUN_AT)),
        ("recovered", healthy_loaders, lambda loader: loader.recover(max_files=None)),
    ]
    measures = ["row_count", "collection_count", "classified_count", "price_total"]

    def read_daily_totals(step: str, loader: Loader) -> DataFrame:
        totals = serve.daily_totals(reader_session, lake.schema, loader.view)
        label_exprs = f"'{step}' AS moment", f"'{loader.source}' AS source"
        return totals.selectExpr(*label_exprs, "data_date", *measures)

    Mart(lake).publish(PRICE_TIMELINE, EVENT_TIMELINE)
    with staging() as materialize:
        snapshots = []
        for step, loaders, run_step in steps:
            for loader in loaders:
                with suppress(InterruptedError):
                    run_step(loader)
            snapshots.append(
                materialize(
                    _union_all(read_daily_totals(step, loader) for loader in loaders)
                )
            )
        return stage(_union_all(snapshots))


def publish_serving_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and query daily totals from another session after each of two loads."""
    data = Dataset(spark, data_dir)
    reader_session = spark.newSession()
    mart = Mart(data.new_lake(schema=SERVING_SCHEMA))
    classifier = data.classifier()
    measures = ["row_count", "stock_count", "classified_count", "price_total"]

    def read_daily_totals(load_no: int, view: str) -> DataFrame:
        label_exprs = f"{load_no} AS load_no", f"'{view}' AS view_name"
        totals = serve.daily_totals(reader_session, SERVING_SCHEMA, view)
        return totals.selectExpr(*label_exprs, "data_date", *measures)

    mart.publish(*VIEWS, take_over=True)
    with staging() as materialize:
        snapshots = []
        for load_no, (quotes, bars, articles) in enumerate(
            _split_into_two_loads(data), 1
        ):
            filings = data.filings().filter(F.lit(load_no == 2))
            mart.build(
                quotes,
                bars,
                classifier.classify(star.deduplicate_articles(articles)),
                filings,
            )
            snapshots.append(
                materialize(
                    _union_all(read_daily_totals(load_no, view) for view in VIEWS)
                )
            )
        return stage(_union_all(snapshots))


def maintain_last_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's stock list, materialized as one row per stock, after two loads."""
    data = Dataset(spark, data_dir)
    mart = Mart(data.new_lake())
    for quotes, bars, _ in _split_into_two_loads(data):
        with mart.lake.loading():
            mart.add_quotes(with_run_metadata(quotes, "import"))
            mart.add_bars(with_run_metadata(bars, "import"))
    return _union_all(
        mart.stock_list(view).selectExpr(
            f"'{basis}' AS basis",
            "stock_code",
            "CAST(last_trade_date AS TIMESTAMP_NTZ) AS last_trade_at",
            "last_close_price",
        )
        for basis, view in (("daily", DAILY_PRICES), ("intraday", PRICE_TIMELINE))
    )


def compact_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quote facts per day after applying late-arriving corrections and compacting."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    for quotes, *_ in reversed(list(_split_into_two_loads(data))):
        load_batch(lake, quotes)
    upkeep.compact_mart(lake, before=date.max)
    table = lake.mart.quotes
    return (
        table.scan(table.folders())
        .groupBy("trade_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("stock_id").alias("stock_count"),
            F.sum("current_price").alias("price_total"),
            F.count_distinct("write_id").alias("folder_count"),
        )
    )


def rebuild_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from all silver data and filings, and summarize each table."""
    data = Dataset(spark, data_dir)
    mart = Mart(data.new_lake())
    mart.build(
        data["silver_quotes"],
        data["silver_bars"],
        data.classified_articles(),
        data.filings(),
    )
    return mart.summary()


def rebuild_gated_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild with the quality gate and return each silver file's check result and fact count."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    restore.rebuild_from_external(
        lake, *data.silver(), data.classifier(), only_passed=True
    )
    tables = lake.mart.quotes, lake.mart.bars, lake.mart.events
    source_paths = reduce(
        DataFrame.union, (table.read().select("silver_path") for table in tables)
    )
    fact_counts = source_paths.groupBy("silver_path").agg(
        F.count("*").alias("fact_rows")
    )
    return null_safe_join(
        screening.get_screening_results(lake), fact_counts, ["silver_path"]
    ).fillna({"fact_rows": 0})


def replay_bronze_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a lake from bronze and summarize its silver and fact tables per day."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    landing.route_responses(
        lake, data["broker_payloads"], data["feed_payloads"], data["disclosure_pages"]
    )
    restore.replay_bronze(lake, data.classifier())
    return restore.daily_inventory(lake)


def stock_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock dimension with gapless surrogate keys from quotes, then bars, then filings."""
    data = Dataset(spark, data_dir)
    mart = Mart(data.new_lake())
    with mart.lake.loading():
        mart.add_stocks(star.extract_stocks_from_quotes(data["silver_quotes"]))
        mart.add_stocks(star.extract_stocks_from_bars(data["silver_bars"]))
        mart.add_stocks(star.extract_stocks_from_filings(data.filings()))
    return mart.tables.stocks.read().drop("created_at", "updated_at")


def fill_stock_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the stock dimension from daily bars, then backfill its null attributes from quotes."""
    data = Dataset(spark, data_dir)
    mart = Mart(data.new_lake())
    with mart.lake.loading():
        mart.add_stocks(star.extract_stocks_from_bars(data["silver_bars"]))
    mart.fill_stock_attributes(data["silver_quotes"])
    return mart.tables.stocks.read().selectExpr(
        "stock_code",
        *star.STOCK_ATTRIBUTES,
        """CASE WHEN first_load = 'quotes' THEN 'inserted'
                WHEN updated_at <> created_at THEN 'filled'
                ELSE 'unchanged' END AS action""",
    )


def quotes_raw_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new payloads into silver, load them into the mart and return the stock list."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    with lake.loading():
        Mart(lake).add_quotes(with_run_metadata(data["silver_quotes"], "import"))
    ingest_quotes(lake, data["broker_payloads"])
    QuoteLoader(lake).recover(max_files=None, order=["price_at", "collection_id"])
    stocks = prices.last_prices(
        prices.intraday_chart(Mart(lake).read(PRICE_TIMELINE)),
        F.expr("count(*) AS quote_count"),
        F.expr("count_if(dag_id <> 'import') AS new_count"),
    )
    return stocks.withColumnRenamed("last_trade_date", "last_trade_at")


def news_raw_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new polls into a mart seeded with silver articles and return top events per scope."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    classifier = data.classifier()
    with lake.loading():
        Mart(lake).add_news(
            with_run_metadata(classifier.classify(data.articles()), "import")
        )
    ingest_news(lake, data["feed_payloads"], classifier)
    timeline = Mart(lake).read(EVENT_TIMELINE)
    totals = timeline.groupBy(F.col("impact_scope").alias("scope")).agg(
        F.expr("count(*) AS scope_event_count"),
        F.expr("count_if(dag_id <> 'import') AS scope_new_count"),
    )
    return (
        events.top_events(timeline)
        .join(totals, "scope")
        .select(
            "impact_scope",
            "scope_rank",
            "event_id",
            "event_at",
            "event_title",
            "driver_category",
            "impact_direction",
            "scope_event_count",
            "scope_new_count",
        )
    )


def _simulate_interruption() -> None:
    raise InterruptedError("stopped between facts and marks")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _split_into_two_loads(data: Dataset) -> Iterator[list[DataFrame]]:
    """Yield silver quotes, bars and articles in two batches, split at ``SECOND_LOAD_FROM``."""
    is_first_load = F.col("processed_at") < timestamp_ntz_lit(SECOND_LOAD_FROM)
    for predicate in (is_first_load, ~is_first_load):
        yield [
            data[f"silver_{name}"].filter(predicate)
            for name in ("quotes", "bars", "articles")
        ]


def _create_quote_loader(data: Dataset, lake: Lake, **options) -> Loader:
    return QuoteLoader(lake, data["silver_quotes"], data["silver_manifests"], **options)


def _create_news_loader(data: Dataset, lake: Lake, **options) -> Loader:
    return NewsLoader(
        lake, data["silver_articles"], data["silver_manifests"], **options
    )


def _create_loaders(data: Dataset, lake: Lake, **options) -> list[Loader]:
    return [
        _create_quote_loader(data, lake, **options),
        _create_news_loader(data, lake, **options),
    ]


def _run_scheduled_load(data: Dataset, loader: Loader) -> DataFrame:
    loader.restore(data["load_ledger"])
    loader.run_scheduled(RUN_AT)
    reports = loader.lake.ops.load_reports.read()
    return with_match_flag(
        loader.mart.read(loader.view), reports, ["silver_path"], "is_new"
    )


def _run_recovery(data: Dataset, **recovery_options) -> DataFrame:
    lake = data.new_lake()
    for loader in _create_loaders(data, lake, classifier=data.classifier()):
        loader.restore(data["load_ledger"])
        loader.recover(**recovery_options)
    return lake.ops.load_reports.read()
