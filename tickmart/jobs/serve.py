"""Answers to the requests of the price and event pages. An absent mart answers with no rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from tickmart.functions.clock import iso_text
from tickmart.headlines.classifier import CLASSIFICATION_COLUMNS
from tickmart.jobs.mart import DAILY_PRICES, EVENT_TIMELINE, PRICE_TIMELINE, Mart
from tickmart.operators import events, prices, star

ITEM_COLUMNS = (
    "stock_code",
    "trade_date",
    "stock_name",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "price_change_rate",
    "source",
    "collected_at",
)
EVENT_PAGE_COLUMNS = (
    *star.EVENT_COLUMNS,
    *CLASSIFICATION_COLUMNS,
    "event_source_code",
    "event_source_name",
    "source",
)


@dataclass(frozen=True)
class PriceResponse:
    """The stock list and the chart rows of one request, both in API types."""

    stocks: DataFrame
    items: DataFrame
    selected_stock_code: str | None
    selected_range: str

    def write_json(self, folder: str) -> None:
        """Write JSON lines to new folders: ``stocks`` by name, ``items`` by date and code."""
        selection = {
            "selected_stock_code": F.lit(self.selected_stock_code).cast("string"),
            "selected_range": F.lit(self.selected_range),
        }
        parts = {
            "stocks": self.stocks.orderBy(F.asc_nulls_last("stock_name"), "stock_code"),
            "items": self.items.orderBy("trade_date", "stock_code").withColumns(
                selection
            ),
        }
        for name, rows in parts.items():
            rows.write.json(f"{folder}/{name}", ignoreNullFields=False)


def get_price_response(
    mart: Mart, stock_code: str | None = None, range_name: str = prices.DEFAULT_RANGE
) -> PriceResponse:
    """Daily bars of a range or, if the mart has none, the recent quotes.

    An unknown range counts as the default one. The stock list ignores ``stock_code``, and it comes
    from the one row per stock that the loads maintain.
    """
    if mart.has(DAILY_PRICES):
        daily = mart.read(DAILY_PRICES)
        stocks = mart.stock_list(DAILY_PRICES)
        return build_response_from_bars(daily, stocks, stock_code, range_name)
    newest = mart.newest_quotes(prices.TICK_COUNT, stock_code)
    return build_response_from_quotes(
        newest, mart.stock_list(PRICE_TIMELINE), stock_code, range_name
    )


def build_response_from_bars(
    daily: DataFrame, stocks: DataFrame, stock_code: str | None, range_name: str
) -> PriceResponse:
    """The answer from the rows of the daily view and the stocks' last prices."""
    chart = prices.daily_chart(daily)
    selected_range = _resolve_range(range_name)
    items = prices.price_ranges(
        star.filter_by_stock(chart, stock_code), [selected_range]
    )
    return _build_price_response(stocks, items, stock_code, selected_range)


def build_response_from_quotes(
    newest: DataFrame, stocks: DataFrame, stock_code: str | None, range_name: str
) -> PriceResponse:
    """The answer from the newest rows of the intraday view and the stocks' last prices."""
    items = prices.recent_ticks(
        star.filter_by_stock(prices.intraday_chart(newest), stock_code)
    )
    return _build_price_response(stocks, items, stock_code, _resolve_range(range_name))


def get_latest_prices(mart: Mart) -> DataFrame:
    """The front page: the newest quotes over all stocks."""
    newest = mart.newest_quotes(prices.LATEST_PRICE_COUNT)
    latest = prices.latest_prices(prices.intraday_chart(newest))
    return cast_to_api_types(latest.select("position", *ITEM_COLUMNS)).orderBy(
        "position"
    )


def get_events(
    mart: Mart, stock_code: str | None = None, scope: str | None = None
) -> DataFrame:
    """The newest events of each scope that a stock's page shows, in display order."""
    top = events.top_events(
        events.filter_events_for_stock(mart.read(EVENT_TIMELINE), stock_code), scope
    )
    return cast_to_api_types(
        top.select("position", "scope", *EVENT_PAGE_COLUMNS)
    ).orderBy("position")


def daily_totals(reader: SparkSession, schema: str, view: str) -> DataFrame:
    """What a published view shows for each day, asked by its name in plain SQL."""
    day, price, scope = {
        PRICE_TIMELINE: ("price_date", "current_price", "NULL"),
        DAILY_PRICES: ("price_date", "close_price", "NULL"),
        EVENT_TIMELINE: ("event_date", "CAST(NULL AS DECIMAL(18,2))", "impact_scope"),
    }[view]
    return reader.sql(f"""SELECT {day} AS data_date, count(*) AS row_count,
            count(DISTINCT stock_code) AS stock_count,
            count(DISTINCT collection_id) AS collection_count,
            count({scope}) AS classified_count, sum({price}) AS price_total
        FROM `{schema}`.{view}
        GROUP BY 1""")


def cast_to_api_types(rows: DataFrame) -> DataFrame:
    """Dates and times as ISO text and decimals as doubles, which is what JSON can carry."""
    converted = {}
    for field in rows.schema:
        if isinstance(field.dataType, (DateType, TimestampNTZType)):
            converted[field.name] = iso_text(F.col(field.name))
        elif isinstance(field.dataType, DecimalType):
            converted[field.name] = F.col(field.name).cast("double")
    return rows.withColumns(converted)


def _resolve_range(name: str) -> str:
    return name if name in prices.RANGES else prices.DEFAULT_RANGE


def _build_price_response(
    stocks: DataFrame, items: DataFrame, stock_code: str | None, selected_range: str
) -> PriceResponse:
    shown = cast_to_api_types(items.select(*ITEM_COLUMNS, "processed_at"))
    return PriceResponse(cast_to_api_types(stocks), shown, stock_code, selected_range)
