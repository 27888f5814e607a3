"""Transformations for the price pages. Daily bars and intraday quotes share one chart schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.money import price_text
from tickmart.operators.rows import top_n_per_key, top_n_rows

# Chart range predicates: short ranges use a bar count, long ranges use calendar months.
RANGES = {
    "1d": "price_rank <= 1",
    "5d": "price_rank <= 5",
    "1m": "trade_date >= add_months(latest_date, -1)",
    "6m": "trade_date >= add_months(latest_date, -6)",
}
DEFAULT_RANGE = "1m"
LATEST_PRICE_COUNT = 10
TICK_COUNT = 240

_CHART_COLUMN_RENAMES = {
    "volume_accumulated": "volume",
    "change_rate": "price_change_rate",
}


def daily_chart(daily_prices: DataFrame) -> DataFrame:
    """Rename the daily view's columns to match the chart schema."""
    return daily_prices.withColumnsRenamed(
        {"price_date": "trade_date"} | _CHART_COLUMN_RENAMES
    )


def intraday_chart(price_timeline: DataFrame) -> DataFrame:
    """Rename the intraday view's columns to match the chart schema."""
    renames = {"price_at": "trade_date", "current_price": "close_price"}
    return price_timeline.withColumnsRenamed(renames | _CHART_COLUMN_RENAMES)


def last_prices(chart: DataFrame, *aggregates: Column) -> DataFrame:
    """Return any ``aggregates``, the last trade time and the last non-null price per stock."""
    return chart.groupBy("stock_code", "stock_name").agg(
        *aggregates,
        F.expr("max(trade_date) AS last_trade_date"),
        F.expr(
            "max_by(close_price, nvl2(close_price, trade_date, NULL)) AS last_close_price"
        ),
    )


def latest_prices(ticks: DataFrame, limit: int = LATEST_PRICE_COUNT) -> DataFrame:
    """Return the latest ``limit`` quotes across all stocks; ``position`` 1 is the newest."""
    return top_n_rows(ticks, _newest_first(), limit, "position")


def recent_ticks(ticks: DataFrame, limit: int = TICK_COUNT) -> DataFrame:
    """Return the latest ``limit`` quotes across all stocks; ``position`` 1 is the oldest."""
    latest_ticks = ticks.orderBy(*_newest_first()).limit(limit)
    return top_n_rows(latest_ticks, ["trade_date", "stock_code"], limit, "position")


def recent_ticks_per_stock(ticks: DataFrame, limit: int = TICK_COUNT) -> DataFrame:
    """Return the latest ``limit`` quotes per stock; ``position`` 1 is the oldest."""
    latest_ticks = top_n_per_key(
        ticks, ["stock_code"], [F.desc("trade_date")], limit, "position"
    )
    oldest_first = Window.partitionBy("stock_code").orderBy("trade_date")
    return latest_ticks.withColumn("position", F.row_number().over(oldest_first))


def _newest_first() -> list[Column]:
    return [F.desc("trade_date"), F.desc("stock_code")]


def price_ranges(
    bars: DataFrame, range_names: Iterable[str] = tuple(RANGES)
) -> DataFrame:
    """Return one row per bar and matching range, relative to each stock's latest bar.

    A stock has at most one bar per day, which bounds the size of its window partition.
    """
    stock_window = Window.partitionBy("stock_code").orderBy(F.desc("trade_date"))
    ranked = bars.withColumns(
        {
            "price_rank": F.row_number().over(stock_window),
            "latest_date": F.first("trade_date").over(stock_window),
        }
    )
    range_exprs = ", ".join(
        f"if({RANGES[name]}, '{name}', NULL)" for name in range_names
    )
    exploded = ranked.selectExpr("*", f"explode(array({range_exprs})) AS range_name")
    return exploded.filter("range_name IS NOT NULL").drop("latest_date")


def price_series(bars: DataFrame) -> DataFrame:
    """Collect each stock's closing prices, at most one per day, into a date-ordered series."""
    return (
        bars.groupBy("stock_code", "stock_name")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(trade_date, close_price))) AS points"
            )
        )
        .selectExpr(
            "stock_code",
            "coalesce(nullif(stock_code, ''), nullif(stock_name, ''), 'unknown') AS series_key",
            "coalesce(nullif(stock_name, ''), series_key) AS display_name",
            "size(points) AS point_count",
            "CAST(points.trade_date AS ARRAY<STRING>) AS trade_dates",
            "CAST(points.close_price AS ARRAY<DOUBLE>) AS close_prices",
        )
    )


def price_summary(ranges: DataFrame) -> DataFrame:
    """Compute the min and max close, change, trend and padded axis bounds per stock and range."""
    # Axis margin: the largest of 18% of the price range, 3% of the highest close and one won.
    margin = (
        "greatest(0.18D * greatest(max_close - min_close, 1), 0.03D * max_close, 1D)"
    )
    return (
        ranges.groupBy("stock_code", "range_name")
        .agg(
            F.count("*").alias("bar_count"),
            F.min("close_price").alias("min_close"),
            F.max("close_price").alias("max_close"),
            F.min_by("close_price", "trade_date").alias("first_close"),
            F.max_by("close_price", "trade_date").alias("last_close"),
        )
        .selectExpr(
            "*",
            "try_cast(last_close - first_close AS DECIMAL(18,2)) AS change_value",
            "if(last_close >= first_close, 'up', 'down') AS trend",
            f"greatest(min_close - {margin}, 0D) AS axis_min",
            f"max_close + {margin} AS axis_max",
        )
    )


def price_checkpoints(ranges: DataFrame) -> DataFrame:
    """Return the distinct highest, lowest and latest bars per stock and range."""
    bar_struct = "struct(trade_date, close_price)"
    return (
        ranges.groupBy("stock_code", "range_name")
        .agg(
            F.expr(f"min_by({bar_struct}, struct(-close_price, trade_date)) AS high"),
            F.expr(f"min_by({bar_struct}, struct(close_price, trade_date)) AS low"),
            F.expr(f"max_by({bar_struct}, trade_date) AS latest"),
        )
        .selectExpr(
            "*",
            "posexplode(sort_array(array_distinct(array(high, low, latest)))) AS (index, bar)",
        )
        .selectExpr(
            "stock_code",
            "range_name",
            "bar.trade_date",
            "index + 1 AS point_no",
            "CASE bar WHEN high THEN 'high' WHEN low THEN 'low' ELSE 'latest' END AS note",
            "bar.close_price",
        )
        .withColumn("price_text", price_text(F.col("close_price")))
    )
