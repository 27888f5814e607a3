import json
from datetime import date
from decimal import Decimal
from pathlib import Path

from tests.made_up import (
    make_article,
    at,
    make_bar,
    make_filing,
    make_df,
    make_disclosure_page,
    make_quote,
    values,
)
from tickmart.headlines.classifier import TitleClassifier
from tickmart.jobs import serve
from tickmart.jobs.journal import with_run_metadata
from tickmart.jobs.mart import Mart
from tickmart.operators import disclosures, events, prices, reactions, star
from tickmart.plans.serving import serve_stock_prices


def read_json_lines(directory: Path) -> list[dict]:
    text = "".join(path.read_text() for path in sorted(directory.glob("part-*")))
    return [json.loads(line) for line in text.splitlines()]


def compute_price_ranges(spark, closes: dict[str, float]):
    bars_df = make_df(
        spark, "silver_bars", [make_bar(day, close) for day, close in closes.items()]
    )
    return prices.price_ranges(prices.daily_chart(star.build_daily_prices(bars_df)))


def test_price_response_falls_back_from_bars_to_quotes_to_empty(spark, lake, tmp_path):
    mart = Mart(lake)
    empty_response = serve.get_price_response(mart)
    assert (
        empty_response.stocks.count()
        == empty_response.items.count()
        == serve.get_events(mart).count()
        == 0
    )

    quotes = [make_quote("a", "09:00:00.500", 5.0), make_quote("b", "09:01", None)]
    mart.add_quotes(
        with_run_metadata(make_df(spark, "silver_quotes", quotes), "test", at("10:00"))
    )
    intraday_response = serve.get_price_response(mart)
    assert values(intraday_response.items, "trade_date") == [
        "2025-03-31T09:00:00.500000",
        "2025-03-31T09:01:00",
    ]
    assert values(intraday_response.stocks, "last_trade_date", "last_close_price") == [
        ("2025-03-31T09:01:00", 5.0)
    ]
    assert [row.close_price for row in serve.get_latest_prices(mart).collect()] == [
        None,
        5.0,
    ]

    bars = [
        make_bar("2025-03-31", stock_name="나"),
        make_bar("2025-03-28", stock_name="나"),
    ]
    bars.append(make_bar("2025-03-31", code="000200", stock_name="가"))
    mart.add_bars(
        with_run_metadata(make_df(spark, "silver_bars", bars), "test", at("19:00"))
    )
    serve.get_price_response(mart, "000100", "3y").write_json(f"{tmp_path}/answer")
    stocks = read_json_lines(tmp_path / "answer/stocks")
    items = read_json_lines(tmp_path / "answer/items")
    assert [stock["stock_name"] for stock in stocks] == ["가", None]
    assert [
        (row["trade_date"], row["stock_code"], row["selected_range"]) for row in items
    ] == [
        ("2025-03-28", "000100", "1m"),
        ("2025-03-31", "000100", "1m"),
    ]


def test_serve_stock_prices_falls_back_to_quotes_without_bars(spark, tmp_path):
    for table, rows in {
        "silver_bars": [],
        "silver_quotes": [make_quote("a", "09:00")],
    }.items():
        make_df(spark, table, rows).write.parquet(f"{tmp_path}/{table}.parquet")
    result_df = serve_stock_prices(spark, str(tmp_path))
    assert values(result_df, "trade_date", "selected_range") == [
        ("2025-03-31T09:00:00", "1m")
    ]


def test_latest_hours_filter_keeps_latest_quotes_despite_duplicate_keys(spark):
    noise_rows = [make_quote(f"rival{n}", "12:00") for n in range(9)] + [
        make_quote("none", "13:00", code=None)
    ]
    earlier_rows = [
        make_quote("a", "10:59"),
        make_quote("b", "10:00"),
        make_quote("c", "09:00", code="000200"),
    ]
    quotes_df = make_df(spark, "silver_quotes", noise_rows + earlier_rows)
    for limit, group_cols, expected_count in [
        (1, [], 9),
        (3, [], 11),
        (4, [], 12),
        (1, ["stock_code"], 10),
    ]:
        assert (
            star.filter_to_latest_hours(quotes_df, limit, group_cols).count()
            == expected_count
        )


def test_latest_hours_lower_bound_is_pushed_down_to_scan(spark, tmp_path):
    rows = [make_quote(time, time) for time in ("09:00", "10:30", "11:00")]
    make_df(spark, "silver_quotes", rows).write.parquet(f"{tmp_path}/quotes")
    for group_cols in ([], ["stock_code"]):
        recent_df = star.filter_to_latest_hours(
            spark.read.parquet(f"{tmp_path}/quotes"), 2, group_cols
        )
        plan = spark._jvm.PythonSQLUtils.explainString(
            recent_df._jdf.queryExecution(), "formatted"
        )
        assert "GreaterThanOrEqual(price_at,2025-03-31T10:00)" in plan


def test_newest_quotes_reads_only_required_date_partitions(spark, lake):
    days = [date(2025, 3, day) for day in range(24, 29)]
    rows = [make_quote(str(day), "09:00", price_at=at("09:00", day)) for day in days]
    rows.append(
        make_quote("ended", "09:00", code="000200", price_at=at("09:00", days[0]))
    )
    mart = Mart(lake)
    mart.add_quotes(with_run_metadata(make_df(spark, "silver_quotes", rows), "test"))
    assert values(mart.newest_quotes(2), "trade_day") == days[-2:]
    assert values(mart.newest_quotes(2, "000200"), "silver_path") == ["ended"]


def test_short_ranges_use_bar_counts_and_long_ranges_use_calendar_months(spark):
    days = [
        "2024-09-29",
        "2024-09-30",
        "2025-01-02",
        "2025-02-27",
        "2025-02-28",
        "2025-03-31",
    ]
    ranges_df = compute_price_ranges(spark, dict.fromkeys(days, 1.0))
    start_dates_df = ranges_df.groupBy("range_name").agg({"trade_date": "min"})
    assert {name: str(start) for name, start in start_dates_df.collect()} == {
        "1d": "2025-03-31",
        "5d": "2024-09-30",
        "1m": "2025-02-28",
        "6m": "2024-09-30",
    }


def test_price_checkpoints_break_ties_by_earliest_date(spark):
    closes = {
        "2025-03-25": 9.0,
        "2025-03-26": 1.0,
        "2025-03-27": 1.0,
        "2025-03-28": 9.0,
    }
    checkpoints_df = prices.price_checkpoints(
        compute_price_ranges(spark, closes)
    ).filter("range_name LIKE '%d'")
    assert values(checkpoints_df, "range_name", "point_no", "trade_date", "note") == [
        ("1d", 1, date(2025, 3, 28), "high"),
        ("5d", 1, date(2025, 3, 25), "high"),
        ("5d", 2, date(2025, 3, 26), "low"),
        ("5d", 3, date(2025, 3, 28), "latest"),
    ]


def test_top_events_per_stock_matches_individual_stock_queries(spark):
    articles_df = make_df(
        spark, "silver_articles", [make_article(f"a{n}", str(n)) for n in range(3)]
    )
    filings = [make_filing(str(n), f"2025040{n}", "000100") for n in (1, 2)] + [
        make_filing("9", "20250409")
    ]
    timeline_df = star.build_event_timeline(
        TitleClassifier().classify(articles_df),
        disclosures.filings(
            make_df(spark, "disclosure_pages", [make_disclosure_page("p", *filings)])
        ),
    )
    stocks_df = make_df(spark, "stock_code STRING", [("000100",), ("000200",)])
    actual = values(
        events.top_events_per_stock(timeline_df, stocks_df, 3),
        "requested_stock",
        "position",
        "event_id",
    )
    assert [event_id for *_, event_id in actual[:3]] == [
        "filings:2",
        "filings:1",
        "news_rss:2",
    ]
    assert actual == [
        (code, *row)
        for code in ("000100", "000200")
        for row in values(
            events.top_events(
                events.filter_events_for_stock(timeline_df, code), count=3
            ),
            "position",
            "event_id",
        )
    ]
    assert events.top_events(timeline_df, scope="기업").count() == 0


def test_quote_at_exact_timestamp_counts_as_before(spark):
    quotes = [
        make_quote("a", "09:00", 1.0),
        make_quote("b", "09:00:30", None),
        make_quote("c", "14:00", 3.0),
    ]
    lookups = [("000100", at(time)) for time in ("08:00", "09:00", "09:00", "15:00")]
    lookups_df = make_df(
        spark,
        "stock_code STRING, time TIMESTAMP_NTZ",
        [*lookups, ("000200", at("16:00"))],
    )
    facts_df = star.build_quote_facts(make_df(spark, "silver_quotes", quotes))
    result_df = reactions.with_surrounding_quotes(lookups_df, "time", facts_df).orderBy(
        "time"
    )
    assert [(row.before_price, row.after_price) for row in result_df.collect()] == [
        (None, Decimal(1)),
        (Decimal(1), Decimal(3)),
        (Decimal(1), Decimal(3)),
        (Decimal(3), None),
        (None, None),
    ]
