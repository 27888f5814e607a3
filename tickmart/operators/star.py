"""Transform silver rows into star schema rows, still identified by their natural keys.

Deduplication is first-write-wins throughout: for each key, keep the whole first row in load order.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.clock import floor_time
from tickmart.functions.money import to_price, to_rate, to_volume
from tickmart.functions.parsing import parse_seoul_time
from tickmart.operators import ledger
from tickmart.operators.disclosures import ENTRY_ORDER
from tickmart.operators.rows import (
    semi_join,
    first_per_key,
    null_safe_join,
    with_match_flag,
)
from tickmart.sources.scratch import stage

FILE_ORDER = ("processed_at", "silver_path")
BAR_ORDER = (*FILE_ORDER, "price_date")
# Unlike FILE_ORDER, this order does not depend on when or how often polls are processed.
COLLECTION_ORDER = ("collection_id",)
QUOTE_KEY = ("stock_code", "price_at")
STOCK_ATTRIBUTES = (
    "stock_name",
    "market_division_code",
    "market_name",
    "industry_name",
)

# Columns stored in silver but not in the mart. Loads drop them before any shuffle.
SILVER_ONLY_COLUMNS = """base_price change_value per pbr eps bps is_trading_halted
    is_credit_available author category_names label_scope label_driver label_direction""".split()

# The columns of the three serving views.
PRICE_TIMELINE_COLUMNS = (
    """stock_code price_at stock_name price_date current_price open_price
    high_price low_price change_rate volume_accumulated trade_amount_accumulated source
    collection_id collected_at""".split()
)
DAILY_PRICE_COLUMNS = (
    """stock_code price_date stock_name open_price high_price low_price
    close_price change_rate volume_accumulated trade_amount_accumulated source collection_id
    collected_at""".split()
)
EVENT_COLUMNS = (
    """event_id stock_code stock_name event_source_type event_scope event_at event_date
    event_title event_summary event_url source_record_id collection_id""".split()
)


class EventSource(NamedTuple):
    """A row of the source dimension. Its code is also the prefix of its event IDs."""

    event_source_code: str
    event_source_name: str
    event_source_type: str

    def columns(self) -> dict[str, Column]:
        return {name: F.lit(value) for name, value in self._asdict().items()}

    def event_id(self, record_id_col: str) -> Column:
        return F.concat(F.lit(f"{self.event_source_code}:"), record_id_col)

    def record_id(self, event_id_col: str) -> Column:
        """Extract the record ID from an event ID, or return null for another source's event."""
        prefix = f"{self.event_source_code}:"
        event_id = F.col(event_id_col)
        return F.when(
            event_id.startswith(prefix), F.substr(event_id, F.lit(len(prefix) + 1))
        )


NEWS_SOURCE = EventSource(ledger.NEWS, "News feeds", "news")
FILINGS_SOURCE = EventSource("filings", "Company filings", "disclosure")


def filter_by_stock(df: DataFrame, stock_code: str | None) -> DataFrame:
    """Filter to one stock, or return all rows if ``stock_code`` is None."""
    return df if stock_code is None else df.filter(F.col("stock_code") == stock_code)


def extract_stocks_from_quotes(
    quotes: DataFrame, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    return _extract_first_seen_stocks(quotes, order, "quotes", STOCK_ATTRIBUTES)


def extract_stocks_from_bars(
    bars: DataFrame, order: Sequence[str] = BAR_ORDER
) -> DataFrame:
    return _extract_first_seen_stocks(
        bars, order, "bars", ["stock_name", "market_division_code"]
    )


def extract_stocks_from_filings(filings: DataFrame) -> DataFrame:
    with_names = filings.withColumn("stock_name", F.coalesce("corp_name", "stock_code"))
    return _extract_first_seen_stocks(
        with_names, ENTRY_ORDER, "disclosures", ["stock_name"]
    )


def _extract_first_seen_stocks(
    df: DataFrame, order: Sequence[str], load_name: str, source_cols: Sequence[str]
) -> DataFrame:
    attributes = [
        name if name in source_cols else f"string(NULL) AS {name}"
        for name in STOCK_ATTRIBUTES
    ]
    first_seen = first_per_key(
        df.filter("stock_code IS NOT NULL"), ["stock_code"], order
    )
    return first_seen.selectExpr(
        "stock_code", *attributes, f"'{load_name}' AS first_load"
    )


def get_first_non_null_attributes(quotes: DataFrame) -> DataFrame:
    """Return the first non-null value of each attribute per stock, in file order."""
    sort_key = ", ".join(FILE_ORDER)
    aggs = [
        f"min_by({name}, struct({sort_key})) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in STOCK_ATTRIBUTES
    ]
    return (
        quotes.filter("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(*map(F.expr, aggs))
    )


def fill_missing_attributes(stocks: DataFrame, updates: DataFrame) -> DataFrame:
    """Fill only null attributes from ``updates`` and return the stocks that changed."""
    candidates = updates.select(
        "stock_code", F.struct(*STOCK_ATTRIBUTES).alias("offer")
    )
    can_fill = " OR ".join(
        f"{name} IS NULL AND offer.{name} IS NOT NULL" for name in STOCK_ATTRIBUTES
    )
    filled = {name: F.coalesce(name, f"offer.{name}") for name in STOCK_ATTRIBUTES}
    return (
        stocks.join(candidates, "stock_code")
        .filter(can_fill)
        .withColumns(filled)
        .drop("offer")
    )


def deduplicate_quotes(
    quotes: DataFrame, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Keep the first quote per stock and timestamp, dropping quotes without a stock code."""
    return first_per_key(quotes.filter("stock_code IS NOT NULL"), QUOTE_KEY, order)


def build_quote_facts(
    quotes: DataFrame, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Deduplicate quotes and cast them to mart types."""
    return deduplicate_quotes(quotes, order).withColumns(
        _mart_type_casts("current_price")
    )


def build_bar_facts(bars: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Keep the first bar with a valid close per stock and day, and cast it to mart types."""
    valid_bars = bars.filter(to_price(F.col("close_price")).isNotNull())
    deduplicated = first_per_key(valid_bars, ["stock_code", "price_date"], order)
    return deduplicated.withColumns(_mart_type_casts("close_price"))


def _mart_type_casts(price_col: str) -> dict[str, Column]:
    money_cols = [
        price_col,
        "open_price",
        "high_price",
        "low_price",
        "trade_amount_accumulated",
    ]
    return {name: to_price(F.col(name)) for name in money_cols} | {
        "change_rate": to_rate(F.col("change_rate")),
        "volume_accumulated": to_volume(F.col("volume_accumulated")),
    }


def deduplicate_articles(
    articles: DataFrame, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Keep the first row per article across all feeds and dates."""
    return first_per_key(articles, ["article_id"], order)


def build_news_events(classified_articles: DataFrame) -> DataFrame:
    """Convert classified articles to market-wide events, preserving their original columns."""
    events = classified_articles.selectExpr(
        "*",
        "'market' AS event_scope",
        "published_at AS event_at",
        "published_date AS event_date",
        "standardized_title AS event_title",
        "description AS event_summary",
        "article_url AS event_url",
        "article_id AS source_record_id",
    )
    return _with_source_columns(events, NEWS_SOURCE)


def build_filing_events(filings: DataFrame) -> DataFrame:
    """Build one event per filing and stock, marking filings without a stock code as unmatched."""
    events = first_per_key(
        filings, ["disclosure_id", "stock_code"], ENTRY_ORDER
    ).selectExpr(
        "*",
        "if(stock_code IS NULL, 'unmatched', 'stock') AS event_scope",
        "report_name AS event_title",
        "remark AS event_summary",
        "string(NULL) AS event_url",
        "string(NULL) AS source_feed",
        "disclosure_id AS source_record_id",
    )
    parsed_events = events.withColumn(
        "collected_at", parse_seoul_time(F.col("collected_at"))
    )
    return _with_source_columns(parsed_events, FILINGS_SOURCE)


def _with_source_columns(events: DataFrame, source: EventSource) -> DataFrame:
    event_cols = {
        "event_id": source.event_id("source_record_id"),
        "is_main_event": F.lit(True),
    }
    return events.withColumns(event_cols | source.columns())


def filter_to_latest_hours(
    quotes: DataFrame, min_quotes: int, key: Sequence[str] = ()
) -> DataFrame:
    """Filter to the latest hours needed to cover ``min_quotes`` distinct quotes per key.

    Each minute with data has at least one distinct quote. Counting those minutes in a bitmap
    lets a top-k report avoid shuffling the full history for deduplication. The window processes
    one row per key and hour, and the earliest required hour is pushed down to the scan.
    """
    valid_quotes = quotes.filter("stock_code IS NOT NULL")
    valid_quotes = valid_quotes.withColumn("_hour", floor_time(F.col("price_at"), 60))
    minute_count = F.expr(
        "bit_count(bit_or(shiftleft(1L, minute(price_at)))) AS minutes"
    )
    running_sum = F.sum("minutes").over(
        Window.partitionBy(*key).orderBy(F.desc("_hour"))
    )
    hours = (
        valid_quotes.groupBy(*key, "_hour")
        .agg(minute_count)
        .withColumn("so_far", running_sum)
    )
    required_hours = hours.filter(f"so_far - minutes < {min_quotes:d}")
    if not key:
        return _filter_since_earliest(valid_quotes, required_hours, "_hour").drop(
            "_hour"
        )
    required_hours = stage(required_hours)
    return semi_join(
        _filter_since_earliest(valid_quotes, required_hours, "_hour"),
        required_hours,
        [*key, "_hour"],
    ).drop("_hour")


def _filter_since_earliest(
    quotes: DataFrame, timestamps: DataFrame, time_col: str
) -> DataFrame:
    earliest = timestamps.agg(F.min(time_col).cast("string")).first()[0]
    return quotes.filter(F.col("price_at") >= F.lit(earliest).cast("timestamp_ntz"))


def build_price_timeline(quotes: DataFrame) -> DataFrame:
    """Build the intraday view directly from silver.

    Stock names are staged so that their size is known before the quotes are shuffled for the join.
    """
    return _join_stock_names(
        build_quote_facts(quotes),
        stage(_select_stock_names(extract_stocks_from_quotes(quotes))),
    )


def newest_quotes(quotes: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` intraday view rows, looking up names only for their stocks."""
    facts = build_quote_facts(
        filter_to_latest_hours(quotes, limit).drop(*SILVER_ONLY_COLUMNS)
    )
    latest_facts = stage(
        facts.orderBy(F.desc("price_at"), F.desc("stock_code")).limit(limit)
    )
    stock_codes = {code for (code,) in latest_facts.select("stock_code").collect()}
    stocks = extract_stocks_from_quotes(
        quotes.filter(F.col("stock_code").isin(stock_codes))
    )
    return _join_stock_names(latest_facts, _select_stock_names(stocks))


def get_latest_quote_candidates(quotes: DataFrame) -> DataFrame:
    """Return intraday view rows that include each stock's latest quote and latest non-null price.

    Rows contain the stock code, name, timestamp and price. A stock's earlier history is included
    only if deduplication drops its latest priced quote in favor of one with a null price.
    """
    valid_quotes = quotes.filter("stock_code IS NOT NULL")
    priced_at = F.when(to_price(F.col("current_price")).isNotNull(), F.col("price_at"))
    stocks = stage(
        valid_quotes.groupBy("stock_code").agg(
            F.min_by("stock_name", F.struct(*FILE_ORDER)).alias("stock_name"),
            F.coalesce(F.max(priced_at), F.max("price_at")).alias("since"),
        )
    )
    prices = valid_quotes.select(*QUOTE_KEY, *FILE_ORDER, "current_price")
    prices = prices.withColumn("current_price", to_price(F.col("current_price")))
    recent_prices = _filter_since_earliest(prices, stocks, "since").join(
        stocks, "stock_code"
    )
    latest = stage(deduplicate_quotes(recent_prices.filter("price_at >= since")))
    unresolved = latest.filter("price_at = since AND current_price IS NULL").select(
        *stocks.columns
    )
    if unresolved.isEmpty():
        return latest
    earlier_prices = prices.join(unresolved, "stock_code").filter("price_at < since")
    return latest.unionByName(deduplicate_quotes(earlier_prices))


def build_daily_prices(bars: DataFrame) -> DataFrame:
    """Build the daily view directly from silver."""
    return _join_stock_names(
        build_bar_facts(bars), _select_stock_names(extract_stocks_from_bars(bars))
    )


def build_all_events(classified_articles: DataFrame, filings: DataFrame) -> DataFrame:
    """Union the events built from deduplicated, classified articles and from filings."""
    return build_news_events(classified_articles).unionByName(
        build_filing_events(filings), allowMissingColumns=True
    )


def build_event_timeline(
    classified_articles: DataFrame, filings: DataFrame
) -> DataFrame:
    """Build the event view directly from silver: ``build_all_events`` plus stock names."""
    filing_events = _join_stock_names(
        build_filing_events(filings),
        _select_stock_names(extract_stocks_from_filings(filings)),
    )
    return build_news_events(classified_articles).unionByName(
        filing_events, allowMissingColumns=True
    )


def _select_stock_names(stocks: DataFrame) -> DataFrame:
    return stocks.select("stock_code", "stock_name")


def _join_stock_names(facts: DataFrame, stock_names: DataFrame) -> DataFrame:
    return null_safe_join(facts.drop(*STOCK_ATTRIBUTES), stock_names, ["stock_code"])


def with_loaded_flag(
    silver: DataFrame, ledger_entries: DataFrame, source: str
) -> DataFrame:
    """Add ``is_marked``: whether the ledger records the row's file as loaded for ``source``."""
    return with_match_flag(
        silver,
        ledger_entries.filter(F.col("source") == source),
        ["silver_path"],
        "is_marked",
    )


def find_unverified_quote_files(
    quote_files: DataFrame, mart_quotes: DataFrame
) -> DataFrame:
    """Return files whose quote is missing from the mart or was loaded from another collection."""
    mart_collections = mart_quotes.selectExpr(
        *QUOTE_KEY, "collection_id AS mart_collection_id"
    )
    return (
        null_safe_join(quote_files, mart_collections, QUOTE_KEY)
        .filter("NOT mart_collection_id <=> collection_id")
        .withColumn(
            "problem", F.expr("if(mart_collection_id IS NULL, 'missing', 'superseded')")
        )
    )


def verify_news_polls(articles: DataFrame, mart_articles: DataFrame) -> DataFrame:
    """Count each poll's articles that are missing from the mart or loaded from another poll."""
    mart_collections = mart_articles.selectExpr(
        "article_id", "collection_id AS mart_collection_id"
    )
    return (
        null_safe_join(articles, mart_collections, ["article_id"])
        .groupBy("collection_id")
        .agg(
            F.expr("count(*) AS expected_count"),
            F.expr(
                "count_if(NOT mart_collection_id <=> collection_id) AS missing_count"
            ),
            F.expr("count_if(mart_collection_id <> collection_id) AS superseded_count"),
        )
        .withColumn("status", F.expr("if(missing_count = 0, 'pass', 'fail')"))
    )
