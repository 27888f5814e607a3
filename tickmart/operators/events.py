"""Build the datasets behind the event pages from the event timeline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.text import empty_to_null
from tickmart.headlines.classifier import COMPANY, SECTOR, WHOLE_MARKET
from tickmart.operators.rows import top_n_per_key
from tickmart.sources.scratch import stage

# UI labels: the unclassified events tab, the price notes tab and the missing-title placeholder.
UNCLASSIFIED = "미분류"
PRICE_NOTES_SCOPE = "가격"
UNTITLED = "제목 없음"

SCOPE_TABS = (WHOLE_MARKET, SECTOR, COMPANY, UNCLASSIFIED)
EVENTS_PER_SCOPE = 20


def filter_events_for_stock(timeline: DataFrame, stock_code: str | None) -> DataFrame:
    """Return a stock's events plus market-wide events, or all events if no stock is given."""
    if stock_code is None:
        return timeline
    return timeline.filter(
        (F.col("stock_code") == stock_code) | (F.col("event_scope") == "market")
    )


def top_events(
    timeline: DataFrame, scope: str | None = None, count: int = EVENTS_PER_SCOPE
) -> DataFrame:
    """Return the latest events per scope, or for one scope, with their display ``position``."""
    scoped_events = _with_scope(timeline)
    if scope is not None:
        scoped_events = scoped_events.filter(F.col("scope") == scope)
    return _with_position(_latest_per_scope(scoped_events, [], count), [])


def top_events_per_stock(
    timeline: DataFrame, stocks: DataFrame, count: int = EVENTS_PER_SCOPE
) -> DataFrame:
    """Return the event page for every stock in ``stocks``, keyed by ``requested_stock``.

    Every page shows the same market-wide events. They are limited to ``count`` per scope first,
    so only that small set is replicated for each stock.
    """
    requested_stocks = stocks.selectExpr("stock_code AS requested_stock").distinct()
    scoped_events = _with_scope(timeline)
    market_events = stage(
        _latest_per_scope(scoped_events.filter("event_scope = 'market'"), [], count)
    )
    market_event_array = market_events.agg(F.collect_list(F.struct("*"))).scalar()
    replicated_events = requested_stocks.withColumn(
        "events", market_event_array
    ).select("requested_stock", F.inline("events"))
    stock_events = (
        _latest_per_scope(
            scoped_events.filter("event_scope <> 'market'"), ["stock_code"], count
        )
        .withColumn("requested_stock", F.col("stock_code"))
        .join(requested_stocks, "requested_stock", "left_semi")
    )
    # A page has at most twice ``count`` candidates per scope, so one task can rank it.
    pages = replicated_events.unionByName(stock_events).repartition("requested_stock")
    return _with_position(
        _latest_per_scope(pages, ["requested_stock"], count), ["requested_stock"]
    )


def build_event_cards(timeline: DataFrame) -> DataFrame:
    """Format each event as a display card, with fallbacks for missing fields."""
    chips = [
        _first_non_empty(name)
        for name in ("impact_direction", "driver_category", "matched_entities")
    ]
    return _with_scope(timeline).select(
        "event_id",
        "stock_code",
        "scope",
        _first_non_empty("standardized_title", "event_title", default=UNTITLED).alias(
            "title"
        ),
        F.col("event_date").cast("string").alias("meta"),
        _first_non_empty(
            "scope_evidence", "driver_evidence", "direction_evidence"
        ).alias("evidence"),
        F.array_compact(F.array(*chips)).alias("chips"),
        "event_url",
    )


def count_events_by_scope(timeline: DataFrame) -> DataFrame:
    """Count events per day and scope tab, including tabs with no events."""
    counts = F.array(*[F.count_if(F.col("scope") == tab) for tab in SCOPE_TABS])
    return (
        _with_scope(timeline)
        .groupBy("event_date")
        .agg(counts.alias("counts"))
        .selectExpr("event_date", "posexplode(counts) AS (index, event_count)")
        .withColumn("scope", F.get(F.lit(list(SCOPE_TABS)), "index"))
        .selectExpr("event_date", "scope", "index + 1 AS scope_order", "event_count")
    )


def events_or_checkpoints(
    stock_events: DataFrame, checkpoints: DataFrame, count: int = EVENTS_PER_SCOPE
) -> DataFrame:
    """Return each charted stock's latest events, falling back to price notes if it has none."""
    order_by = [F.desc("event_date"), F.desc("event_id")]
    matched_events = stock_events.filter("stock_code IS NOT NULL")
    event_rows = top_n_per_key(
        matched_events, ["stock_code"], order_by, count, "card_no"
    ).select(
        "stock_code",
        "card_no",
        F.lit(UNCLASSIFIED).alias("scope"),
        F.col("event_date").alias("card_date"),
        _first_non_empty("event_title", default=UNTITLED).alias("title"),
        F.lit(None).cast("string").alias("note"),
        "event_id",
    )
    note_rows = checkpoints.selectExpr(
        "stock_code",
        "point_no AS card_no",
        f"'{PRICE_NOTES_SCOPE}' AS scope",
        "trade_date AS card_date",
        f"concat_ws(' ', string(trade_date), '{PRICE_NOTES_SCOPE}', price_text, '구간') AS title",
        "note",
    )
    stock_window = Window.partitionBy("stock_code")
    is_charted = F.count("note").over(stock_window) > 0
    has_events = F.count("event_id").over(stock_window) > 0
    return (
        event_rows.unionByName(note_rows, allowMissingColumns=True)
        .withColumn("is_shown", is_charted & (has_events == F.col("note").isNull()))
        .filter("is_shown")
        .drop("is_shown")
    )


def _first_non_empty(*columns: str, default: str | None = None) -> Column:
    return F.coalesce(*[empty_to_null(F.col(name)) for name in columns], F.lit(default))


def _with_scope(timeline: DataFrame) -> DataFrame:
    return timeline.withColumn(
        "scope", _first_non_empty("impact_scope", default=UNCLASSIFIED)
    )


def _latest_per_scope(
    scoped_events: DataFrame, page_keys: list[str], count: int
) -> DataFrame:
    order_by = [F.desc("event_at"), F.desc("event_id"), F.asc_nulls_last("stock_code")]
    return top_n_per_key(
        scoped_events, [*page_keys, "scope"], order_by, count, "scope_rank"
    )


def _with_position(ranked_events: DataFrame, page_keys: list[str]) -> DataFrame:
    """Add the display ``position`` within each page to events already limited to the top N."""
    tab_order = F.array_position(F.lit(list(SCOPE_TABS)), F.col("scope"))
    page_window = Window.partitionBy(*page_keys).orderBy(tab_order, "scope_rank")
    return ranked_events.withColumn("position", F.row_number().over(page_window))
