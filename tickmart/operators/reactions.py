"""Price reactions to news and filings, and news sentiment aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.clock import floor_time
from tickmart.operators.rows import null_safe_join
from tickmart.operators.sequences import with_adjacent_values
from tickmart.sources.scratch import stage

DIRECTIONS = ("positive", "negative", "mixed", "neutral")


def find_company_mentions(
    explained_articles: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return one row per article and stock whose name is among the article's company terms."""
    terms = explained_articles.selectExpr(
        "article_id",
        "published_at",
        "impact_direction",
        "explode(company_terms) AS stock_name",
    )
    mentions = terms.join(stocks.select("stock_name", "stock_code"), "stock_name")
    return mentions.select(
        "article_id", "stock_code", "published_at", "impact_direction"
    )


def with_surrounding_quotes(
    df: DataFrame, time_col: str, quote_facts: DataFrame
) -> DataFrame:
    """As-of join each row to its stock's last price at or before ``time_col`` and its next price.

    The distinct lookup timestamps are unioned with the quotes and windowed by stock and minute.
    This avoids a range join and limits skew: a heavily traded stock is split into one window
    partition per minute.
    """
    lookup_times = df.selectExpr(
        "stock_code", f"{time_col} AS at", "true AS is_asked"
    ).distinct()
    prices = (
        quote_facts.filter("current_price IS NOT NULL")
        .join(df.select("stock_code").distinct(), "stock_code", "left_semi")
        .selectExpr(
            "stock_code",
            "price_at AS at",
            "false AS is_asked",
            "current_price AS price",
        )
    )
    timeline = with_adjacent_values(
        stage(prices.unionByName(lookup_times, allowMissingColumns=True)),
        key=["stock_code"],
        order=["at", "is_asked"],
        slice_by=floor_time(F.col("at"), 1),
        value=F.expr("if(is_asked, NULL, struct(at, price))"),
    )
    as_of_prices = timeline.filter("is_asked").selectExpr(
        "stock_code",
        f"at AS {time_col}",
        "before.at AS before_at",
        "before.price AS before_price",
        "after.at AS after_at",
        "after.price AS after_price",
        "try_cast(after.price - before.price AS DECIMAL(18,2)) AS price_change",
    )
    return null_safe_join(df, as_of_prices, ["stock_code", time_col])


def compute_price_moves(stock_events: DataFrame, bar_facts: DataFrame) -> DataFrame:
    """Compute returns from each event's prior close to the first and fifth closes that follow it.

    Bars and distinct event dates share one window per stock, with at most two rows per day.
    """
    day_key = ["stock_code", "event_date"]
    events = stage(
        stock_events.filter("stock_code IS NOT NULL").select("event_id", *day_key)
    )
    by_stock = Window.partitionBy("stock_code")
    bars = bar_facts.selectExpr("stock_code", "price_date AS event_date", "close_price")
    # Event rows have a null close, so they sort just before the same day's bar.
    lookback = by_stock.orderBy("event_date", "close_price").rowsBetween(
        Window.unboundedPreceding, 0
    )
    over_clause = (
        "IGNORE NULLS OVER (PARTITION BY stock_code ORDER BY event_date, close_price)"
    )
    closes = (
        bars.unionByName(events.select(*day_key).distinct(), allowMissingColumns=True)
        .withColumns(
            {
                "close_before": F.last("close_price", ignorenulls=True).over(lookback),
                "close_first": F.expr(f"lead(close_price, 1) {over_clause}"),
                "close_fifth": F.expr(f"lead(close_price, 5) {over_clause}"),
            }
        )
        .filter("close_price IS NULL")
        .drop("close_price")
    )
    return null_safe_join(events, closes, day_key).selectExpr(
        "*",
        "try_divide(double(close_first - close_before), double(close_before)) AS move_first",
        "try_divide(double(close_fifth - close_before), double(close_before)) AS move_fifth",
    )


def daily_factor_sentiment(classified_articles: DataFrame) -> DataFrame:
    """Compute article counts by direction and net sentiment (-1 to 1) per day and driver."""
    return (
        classified_articles.groupBy("published_date", "driver_category")
        .agg(*_sentiment_counts(*DIRECTIONS))
        .withColumn(
            "balance", F.expr("(positive_count - negative_count) / article_count")
        )
    )


def sector_sentiment_and_returns(
    explained_articles: DataFrame, industries: DataFrame, bar_facts: DataFrame
) -> DataFrame:
    """Join each sector's daily sentiment counts to the mean daily change rate of its stocks."""
    sectors = "explode(array_distinct(filter(hits, hit -> hit.kind = 'sector').target)) AS sector"
    sentiment = (
        explained_articles.selectExpr("published_date", "impact_direction", sectors)
        .groupBy("sector", "published_date")
        .agg(*_sentiment_counts("positive", "negative"))
    )
    returns = (
        bar_facts.filter("change_rate IS NOT NULL")
        .join(
            industries.selectExpr("stock_code", "industry_name AS sector"), "stock_code"
        )
        .groupBy("sector", F.col("price_date").alias("published_date"))
        .agg(
            F.expr("count(*) AS stock_count"),
            F.expr(
                "CAST(sum(change_rate) / count(*) AS DECIMAL(9,4)) AS mean_change_rate"
            ),
        )
    )
    return sentiment.join(returns, ["sector", "published_date"], "left").fillna(
        0, ["stock_count"]
    )


def _sentiment_counts(*directions: str) -> list[Column]:
    return [F.count("*").alias("article_count")] + [
        F.count_if(F.col("impact_direction") == name).alias(f"{name}_count")
        for name in directions
    ]
