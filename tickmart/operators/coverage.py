"""Price data completeness checks: missing minutes and days, and later corrections."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import (
    add_minutes,
    compact_text,
    in_market_hours,
    is_weekday,
    minute_of_day,
)
from tickmart.functions.money import to_price
from tickmart.operators.star import FILE_ORDER


def find_polling_gaps(quotes_df: DataFrame) -> DataFrame:
    """Find ranges of missing market minutes between a stock's snapshots on the same day.

    Partial aggregation reduces each stock and day to at most 391 minutes before the shuffle.
    """
    price_at = F.col("price_at")
    day_start = F.col("day").cast("timestamp_ntz")
    return (
        quotes_df.filter(F.col("stock_code").isNotNull() & in_market_hours(price_at))
        .groupBy("stock_code", price_at.cast("date").alias("day"))
        .agg(F.sort_array(F.collect_set(minute_of_day(price_at))).alias("minutes"))
        .selectExpr(
            "stock_code",
            "day",
            """inline(zip_with(minutes, slice(minutes, 2, size(minutes)),
                (this, next) -> struct(this + 1 AS first_missed, next - 1 AS last_missed)))""",
        )
        .filter("first_missed <= last_missed")
        .select(
            "stock_code",
            add_minutes(day_start, F.col("first_missed")).alias("gap_start"),
            add_minutes(day_start, F.col("last_missed")).alias("gap_end"),
            F.expr("last_missed - first_missed + 1 AS missed_minutes"),
        )
    )


def build_backfill_requests(bars_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return the weekdays from ``start`` to ``end`` on which a known stock has no close price."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    weekdays = F.filter(F.sequence(F.lit(start), F.lit(end)), is_weekday)
    date_in_range = F.when(F.col("price_date").between(start, end), F.col("price_date"))
    return (
        bars_df.groupBy("stock_code")
        .agg(
            F.collect_set(date_in_range).alias("collected"),
            F.collect_set(
                F.when(F.col("close_price").isNotNull(), date_in_range)
            ).alias("closed"),
        )
        .withColumn("price_date", F.explode(F.array_except(weekdays, "closed")))
        .select(
            "stock_code",
            "price_date",
            compact_text(F.col("price_date")).alias("request_date"),
            F.when(F.array_contains("collected", F.col("price_date")), "no_close")
            .otherwise("never_collected")
            .alias("reason"),
        )
    )


def reconcile_daily_prices(
    quote_facts_df: DataFrame, bar_facts_df: DataFrame
) -> DataFrame:
    """Aggregate non-null quote prices by stock and day, and compare them with the broker's bars."""
    daily_quotes_df = (
        quote_facts_df.filter("current_price IS NOT NULL")
        .groupBy("stock_code", "price_date")
        .agg(
            F.count("*").alias("quote_count"),
            F.min("current_price").alias("quote_low"),
            F.max("current_price").alias("quote_high"),
            F.max_by("current_price", "price_at").alias("quote_last"),
        )
    )
    bars_df = bar_facts_df.selectExpr(
        "stock_code",
        "price_date",
        "low_price AS bar_low",
        "high_price AS bar_high",
        "close_price AS bar_close",
    )
    return daily_quotes_df.join(
        bars_df, ["stock_code", "price_date"], "left"
    ).selectExpr(
        "*",
        """CASE WHEN bar_close IS NULL THEN 'no_bar'
                WHEN quote_low < bar_low OR quote_high > bar_high THEN 'out_of_range'
                WHEN quote_last <> bar_close THEN 'close_differs'
                ELSE 'match' END AS status""",
    )


def find_adjusted_closes(bars_df: DataFrame) -> DataFrame:
    """Find days whose latest collected close differs from the first, which the mart retains.

    The broker restates past prices after a split or dividend; ``ratio`` is the adjustment factor.
    """
    version = F.struct("close_price", "collection_id")
    sort_key = F.struct(*FILE_ORDER)
    return (
        bars_df.withColumn("close_price", to_price(F.col("close_price")))
        .filter("close_price IS NOT NULL")
        .groupBy("stock_code", "price_date")
        .agg(
            F.min_by(version, sort_key).alias("held"),
            F.max_by(version, sort_key).alias("latest"),
        )
        .filter("held.close_price <> latest.close_price")
        .selectExpr(
            "stock_code",
            "price_date",
            "held.close_price AS mart_close",
            "latest.close_price AS latest_close",
            "latest.collection_id",
            "try_divide(double(latest_close), double(mart_close)) AS ratio",
        )
    )


def find_renamed_stocks(quotes_df: DataFrame) -> DataFrame:
    """Find stocks whose latest quoted name differs from the first, which the dimension retains."""
    sort_key = F.struct(*FILE_ORDER)
    sort_key_if_named = F.when(F.col("stock_name") != "", sort_key)
    return (
        quotes_df.filter("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(
            F.min_by("stock_name", sort_key).alias("mart_name"),
            F.max_by("stock_name", sort_key_if_named).alias("latest_name"),
            F.max_by("price_at", sort_key_if_named).alias("quoted_at"),
        )
        .filter("latest_name IS NOT NULL AND NOT mart_name <=> latest_name")
    )
