"""Restore a lake from its remaining layers or from external silver files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.parsing import extract_date
from tickmart.headlines.classifier import TitleClassifier
from tickmart.jobs import screening
from tickmart.jobs.collect_filings import ingest_filings
from tickmart.jobs.collect_news import replay_news
from tickmart.jobs.collect_prices import ingest_bars, ingest_quotes
from tickmart.jobs.journal import with_run_metadata
from tickmart.jobs.load import Loader, NewsLoader, QuoteLoader
from tickmart.jobs.mart import VIEWS, Mart
from tickmart.jobs.upkeep import compact_quotes
from tickmart.operators import star
from tickmart.sources.foreign import group_paths_by_days, read_silver_files
from tickmart.sources.lake import Lake
from tickmart.sources.scratch import staging
from tickmart.sources.tables import AppendTable


def replay_bronze(
    lake: Lake,
    classifier: TitleClassifier,
    since: date | None = None,
    only_passed: bool = False,
) -> None:
    """Restore silver, manifests, mart and ledger for all four sources from the lake's bronze layer.

    Duplicate keys resolve to the earliest poll, as in incremental loading. Every step inserts only
    missing rows, so the replay is idempotent and safe to interrupt.

    With ``since``, earlier polls are skipped and their broker and feed partitions are not read.
    There is no end date, because silver must end up with the latest version of each article.
    If the lake was loaded with ``only_passed``, set it here too, or failed files will be loaded.
    """

    def load(loader_class: type[Loader]) -> None:
        loader_class(lake, only_passed=only_passed).recover(
            since, max_files=None, order=loader_class.poll_order
        )

    bronze = lake.bronze
    ingest_quotes(lake, _read_since(bronze.quotes, since))
    compact_quotes(lake, _read_since(lake.silver.quotes, since))
    load(QuoteLoader)
    ingest_bars(lake, _read_since(bronze.daily, since))
    replay_news(lake, _read_since(bronze.feeds, since), classifier)
    load(NewsLoader)
    pages = bronze.disclosures.read()
    if since:
        pages = pages.filter(
            F.coalesce(extract_date(F.col("collected_at")) >= since, F.lit(True))
        )
    ingest_filings(lake, pages)
    Mart(lake).publish(*VIEWS)


def _read_since(table: AppendTable, since: date | None) -> DataFrame:
    """Read the date partitions on or after ``since``, plus the null-date partition."""
    if since is None:
        return table.read()
    return table.read(
        [day for day in table.partitions() if day is None or day >= str(since)]
    )


def rebuild_from_lake(lake: Lake, only_passed: bool = False) -> None:
    """Build the mart from the lake's full silver tables, bypassing manifests and the ledger.

    With ``only_passed``, each quote and article needs a stored passing silver check result.
    """
    silver = lake.silver
    with staging() as materialize:
        quotes = (
            materialize(screening.read_passed_quotes(lake))
            if only_passed
            else silver.quotes.read()
        )
        news = (
            materialize(screening.read_passed_articles(lake))
            if only_passed
            else silver.articles.read()
        )
        filings = silver.filing_entries.read()
        Mart(lake).build(
            quotes, silver.bars.read(), star.deduplicate_articles(news), filings
        )


def rebuild_from_external(
    lake: Lake,
    quotes: DataFrame,
    bars: DataFrame,
    articles: DataFrame,
    filings: DataFrame,
    classifier: TitleClassifier,
    only_passed: bool = False,
) -> None:
    """Build the mart from full external silver tables.

    With ``only_passed``, files are validated first; see ``screening.screen_files``. A failed file
    is dropped before deduplication, so the next file with the same key is used instead.
    """
    inputs = {"silver_quotes": quotes, "silver_bars": bars, "silver_articles": articles}
    with staging() as materialize:
        if only_passed:
            quotes, bars, articles = (
                materialize(
                    screening.screen_files(
                        lake, table, df.drop(*star.SILVER_ONLY_COLUMNS)
                    )
                )
                for table, df in inputs.items()
            )
        Mart(lake).build(
            quotes,
            bars,
            classifier.classify(star.deduplicate_articles(articles)),
            filings,
        )


def import_silver(
    lake: Lake,
    quotes: Sequence[str] = (),
    bars: Sequence[str] = (),
    articles: Sequence[str] = (),
    classifier: TitleClassifier = TitleClassifier(),
    only_passed: bool = False,
) -> None:
    """Load directories of external silver files into the mart without modifying the files.

    Column types may differ between files; see ``read_silver_files``. Duplicate keys resolve to the
    earliest written file, and reimporting it is a no-op. With ``only_passed``, files are validated
    first, and any with an unparseable or missing required value are skipped.

    Date partitions are read a month at a time, but each table is still committed as a single load.
    """
    mart = Mart(lake)

    @contextmanager
    def stage_silver(table: str, paths: Sequence[str]) -> Iterator[DataFrame]:
        with staging() as materialize:
            batches = (
                materialize(
                    read_silver_files(
                        lake.spark,
                        table,
                        batch_paths,
                        skipping=star.SILVER_ONLY_COLUMNS,
                    )
                )
                for batch_paths in group_paths_by_days(lake.spark, paths)
            )
            df = with_run_metadata(reduce(DataFrame.union, batches), "import")
            yield (
                materialize(screening.screen_files(lake, table, df))
                if only_passed
                else df
            )

    def add_articles(df: DataFrame) -> None:
        mart.add_news(classifier.classify(star.deduplicate_articles(df)))

    for table, paths, add_to_mart in (
        ("silver_quotes", quotes, mart.add_quotes),
        ("silver_bars", bars, mart.add_bars),
        ("silver_articles", articles, add_articles),
    ):
        if paths:
            with stage_silver(table, paths) as df, lake.loading():
                add_to_mart(df)
    mart.publish(*filter(mart.has, VIEWS))


def daily_inventory(lake: Lake) -> DataFrame:
    """Return daily row, collection and stock counts and price totals for silver and fact tables."""
    silver, mart = lake.silver, lake.mart
    table_specs = [
        ("silver_quotes", silver.quotes, "price_date", "stock_code", "NULL"),
        ("silver_bars", silver.bars, "price_date", "stock_code", "NULL"),
        ("silver_articles", silver.articles, "published_date", "NULL", "NULL"),
        ("silver_disclosures", silver.filings, "event_at", "stock_code", "NULL"),
        (mart.quotes.name, mart.quotes, "price_date", "stock_id", "current_price"),
        (mart.bars.name, mart.bars, "price_date", "stock_id", "close_price"),
        (mart.events.name, mart.events, "event_at", "stock_id", "NULL"),
    ]
    projections = [
        table.read().selectExpr(
            f"'{name}' AS table_name",
            f"date({date_expr}) AS data_date",
            "collection_id",
            f"string({stock_expr}) AS stock",
            f"CAST({price_expr} AS DECIMAL(18,2)) AS price",
        )
        for name, table, date_expr, stock_expr, price_expr in table_specs
    ]
    return (
        reduce(DataFrame.union, projections)
        .groupBy("table_name", "data_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("collection_id").alias("collection_count"),
            F.count_distinct("stock").alias("stock_count"),
            F.sum("price").alias("price_total"),
        )
    )
