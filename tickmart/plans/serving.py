"""Serving views and the queries for the price and event pages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.headlines.classifier import CLASSIFICATION_COLUMNS
from tickmart.jobs import serve
from tickmart.operators import events, prices, star
from tickmart.plans.dataset import Dataset
from tickmart.sources.scratch import new_scratch_path, stage

_BAR_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "price_change_rate",
)


def price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intraday view: one quote per stock and time, with mart types and stock names."""
    timeline = star.build_price_timeline(Dataset(spark, data_dir)["silver_quotes"])
    return timeline.selectExpr(*star.PRICE_TIMELINE_COLUMNS)


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily view: one bar per stock and day, with mart types and stock names."""
    daily = star.build_daily_prices(Dataset(spark, data_dir)["silver_bars"])
    return daily.selectExpr(*star.DAILY_PRICE_COLUMNS)


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event view: classified news and company filings in one timeline."""
    data = Dataset(spark, data_dir)
    timeline = star.build_event_timeline(data.classified_articles(), data.filings())
    return timeline.selectExpr(*star.EVENT_COLUMNS, *CLASSIFICATION_COLUMNS)


def serve_stock_prices(
    spark: SparkSession,
    data_dir: str,
    stock_code: str | None = None,
    range_name: str = "3y",
) -> DataFrame:
    """Return the price page response with each stock's last price. Unknown ranges default to 1m."""
    data = Dataset(spark, data_dir)
    if data["silver_bars"].isEmpty():
        return serve_intraday_prices(spark, data_dir, stock_code)
    daily = star.build_daily_prices(data["silver_bars"])
    stocks = prices.last_prices(prices.daily_chart(daily))
    return _flatten_price_response(
        serve.build_response_from_bars(daily, stocks, stock_code, range_name)
    )


def serve_intraday_prices(
    spark: SparkSession, data_dir: str, stock_code: str | None = None
) -> DataFrame:
    """Return the price page response for a mart without daily bars, using the latest 240 quotes."""
    quotes = Dataset(spark, data_dir)["silver_quotes"]
    latest_quotes = star.newest_quotes(
        star.filter_by_stock(quotes, stock_code), prices.TICK_COUNT
    )
    stocks = prices.last_prices(
        prices.intraday_chart(star.get_latest_quote_candidates(quotes))
    )
    return _flatten_price_response(
        serve.build_response_from_quotes(
            latest_quotes, stocks, stock_code, prices.DEFAULT_RANGE
        )
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest quotes across all stocks."""
    quotes = Dataset(spark, data_dir)["silver_quotes"]
    timeline = star.newest_quotes(quotes, prices.LATEST_PRICE_COUNT)
    latest = prices.latest_prices(prices.intraday_chart(timeline))
    return latest.select(
        "stock_code", "trade_date", "position", "stock_name", *_BAR_COLUMNS
    )


def recent_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intraday chart per stock and across all stocks (``requested_stock = '*'``)."""
    quotes = Dataset(spark, data_dir)["silver_quotes"]
    recent_quotes = star.filter_to_latest_hours(
        quotes, prices.TICK_COUNT, ["stock_code"]
    )
    ticks = prices.intraday_chart(star.build_quote_facts(recent_quotes))
    output_cols = [
        "stock_code",
        "trade_date",
        "position",
        "close_price",
        "volume",
        "price_change_rate",
    ]
    per_stock = stage(prices.recent_ticks_per_stock(ticks).select(*output_cols))
    # The overall latest quotes are a subset of the per-stock latest quotes.
    overall = prices.recent_ticks(per_stock).selectExpr(
        "'*' AS requested_stock", *output_cols
    )
    return per_stock.selectExpr(
        "stock_code AS requested_stock", *output_cols
    ).unionByName(overall)


def last_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's last trade time and last known price, from daily bars and from quotes."""

    def build_stock_list(basis, chart):
        return prices.last_prices(chart).selectExpr(
            f"'{basis}' AS basis",
            "stock_code",
            "stock_name",
            "CAST(last_trade_date AS TIMESTAMP_NTZ) AS last_trade_at",
            "last_close_price",
        )

    daily = build_stock_list("daily", prices.daily_chart(daily_prices(spark, data_dir)))
    candidate_quotes = star.get_latest_quote_candidates(
        Dataset(spark, data_dir)["silver_quotes"]
    )
    return daily.union(
        build_stock_list("intraday", prices.intraday_chart(candidate_quotes))
    )


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's bars for the chart ranges 1d, 5d, 1m and 6m."""
    ranges = prices.price_ranges(prices.daily_chart(daily_prices(spark, data_dir)))
    return ranges.select(
        "range_name",
        "stock_code",
        "trade_date",
        "price_rank",
        "stock_name",
        *_BAR_COLUMNS,
    )


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's daily closes as one date-ordered series."""
    return prices.price_series(prices.daily_chart(daily_prices(spark, data_dir)))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the low, high, change, trend and axis bounds per stock and range."""
    return prices.price_summary(
        prices.price_ranges(_get_bars_without_names(Dataset(spark, data_dir)))
    )


def price_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high, low and latest chart points per stock and range."""
    return prices.price_checkpoints(
        prices.price_ranges(_get_bars_without_names(Dataset(spark, data_dir)))
    )


def serve_stock_events(
    spark: SparkSession, data_dir: str, stock_code: str | None = None
) -> DataFrame:
    """Return the latest events per scope for each charted stock, optionally filtered to one stock."""
    data = Dataset(spark, data_dir)
    stocks = data["silver_bars"].filter("close_price IS NOT NULL")
    if stock_code is not None:
        stocks = stocks.filter(F.col("stock_code") == stock_code)
    output_cols = [
        "event_at",
        "event_title",
        "event_url",
        "driver_category",
        "impact_direction",
    ]
    timeline = events.filter_events_for_stock(data.events(), stock_code).select(
        "event_id", "stock_code", "event_scope", "impact_scope", *output_cols
    )
    top_events = events.top_events_per_stock(timeline, stocks)
    return top_events.select(
        "requested_stock", "event_id", "scope", "position", *output_cols
    )


def top_events_per_scope(
    spark: SparkSession, data_dir: str, scope: str | None = None
) -> DataFrame:
    """Return the 20 latest events per scope across all stocks, optionally filtered to one scope."""
    return events.top_events(Dataset(spark, data_dir).events(), scope).select(
        "scope",
        "scope_rank",
        "position",
        "event_id",
        "stock_code",
        "event_scope",
        "event_at",
        "event_title",
        "driver_category",
        "impact_direction",
        "matched_entities",
    )


def event_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event as a display card."""
    return events.build_event_cards(Dataset(spark, data_dir).events())


def event_scope_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day for each of the four scope tabs."""
    return events.count_events_by_scope(Dataset(spark, data_dir).events())


def events_or_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest filings, falling back to its one-month price checkpoints."""
    data = Dataset(spark, data_dir)
    one_month_bars = prices.price_ranges(
        _get_bars_without_names(data), [prices.DEFAULT_RANGE]
    )
    filings = star.build_filing_events(data.filings())
    return events.events_or_checkpoints(
        filings, prices.price_checkpoints(one_month_bars)
    )


def _flatten_price_response(response: serve.PriceResponse) -> DataFrame:
    response = replace(
        response, stocks=stage(response.stocks), items=stage(response.items)
    )
    response.write_json(new_scratch_path(response.items.sparkSession, "answer"))
    return response.items.join(response.stocks.drop("stock_name"), "stock_code").select(
        *serve.ITEM_COLUMNS,
        "last_trade_date",
        "last_close_price",
        F.lit(response.selected_range).alias("selected_range"),
    )


def _get_bars_without_names(data: Dataset) -> DataFrame:
    return prices.daily_chart(star.build_bar_facts(data["silver_bars"]))
