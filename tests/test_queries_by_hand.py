"""Test named queries on small synthetic inputs against hand-computed results."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.made_up import (
    MONDAY,
    make_arrow_table,
    make_article,
    at,
    make_bar,
    make_filing,
    make_manifest,
    make_load_marker,
    make_disclosure_page,
    make_quote,
    make_result_file,
)
from tickmart.plans import bookkeeping, classification, insights, quality, serving
from tickmart.sources.inputs import SCHEMAS

FRIDAY = date(2025, 3, 28)
SATURDAY = date(2025, 3, 29)
VOCABULARY = {
    "graph_edges": [
        (1, "ENTITY::유가", "maps_to_factor", "FACTOR::energy"),
        (2, "ENTITY::반도체", "maps_to_sector", "SECTOR::chips"),
        (3, "ENTITY::메모리", "maps_to_sector", "SECTOR::chips"),
    ],
    "title_rules": [(1, "positive_word", "반등"), (2, "negative_word", "우려")],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows; all other tables are empty."""

    def run_query(query, **tables):
        for name in SCHEMAS:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_query


def test_polling_gaps_span_missing_market_minutes_within_a_day(run):
    times = ["08:58", "09:00:59", "09:01", "09:01", "09:04", "15:30:59", "15:33"]
    quotes = [make_quote(time, time, None) for time in times]
    other_day_times = [
        at("09:00", SATURDAY),
        at("09:09", SATURDAY),
        at("15:00", FRIDAY),
    ]
    quotes += [
        make_quote(str(time), "09:00", price_at=time) for time in other_day_times
    ]
    quotes.append(make_quote("codeless", "09:02", code=None))
    expected = [
        ("000100", at("09:02"), at("09:03"), 2),
        ("000100", at("09:05"), at("15:29"), 385),
    ]
    assert_same_rows(
        run(bookkeeping.quote_polling_gaps, silver_quotes=quotes), expected
    )


def test_reconciliation_assigns_first_matching_status(run):
    quotes = [make_quote(code, "10:00", 10.005, code) for code in "ABCD"]
    quotes += [
        make_quote("early", "09:00", 9.0, "D"),
        make_quote("rival", "10:00", 99.0, "D", "11:00"),
    ]
    quotes += [
        make_quote("blank", "12:00", None, "D"),
        make_quote("hidden", "12:00", 99.0, "D", "13:00"),
    ]
    bars = [
        make_bar("2025-03-31", 9.0, "B", high_price=10.0),
        make_bar("2025-03-31", 9.0, "C"),
        make_bar("2025-03-31", 10.01, "D", low_price=9.0, high_price=10.01),
    ]
    reconciled_df = run(
        bookkeeping.reconcile_quotes_with_bars, silver_quotes=quotes, silver_bars=bars
    )
    assert_same_rows(
        reconciled_df.select("stock_code", "quote_count", "status"),
        zip("ABCD", [1, 1, 1, 2], ["no_bar", "out_of_range", "close_differs", "match"]),
    )


def test_backfill_requests_every_weekday_missing_a_close(run):
    bars = [
        make_bar("2024-01-01"),
        make_bar("2025-03-28", None),
        make_bar("2025-03-29"),
    ]
    bars += [make_bar("2025-03-27", None), make_bar("2025-03-27", written="20:00")]
    requests_df = run(bookkeeping.daily_backfill_requests, silver_bars=bars)
    assert requests_df.count() == 262 + 64 - 2
    assert_same_rows(
        requests_df.filter("request_date >= '20250327'").select(
            "request_date", "reason"
        ),
        [("20250328", "no_close"), ("20250331", "never_collected")],
    )


def test_price_moves_offset_by_bars_not_calendar_days(run):
    closes = {3: 0.0, 4: 100.0, 10: 110.0, 11: 1.0, 12: 1.0, 13: 1.0, 31: 50.0}
    bars = [make_bar(f"2025-03-{day:02}", close) for day, close in closes.items()]
    filing_dates = {"1": "20250305", "2": "20250304", "3": "20250401"}
    filings = [
        make_filing(number, day, "000100") for number, day in filing_dates.items()
    ]
    pages = [
        make_disclosure_page(
            "p", *filings, make_filing("4", code="000200"), make_filing("5")
        )
    ]
    moves_df = run(
        insights.disclosure_price_moves, silver_bars=bars, disclosure_pages=pages
    )
    assert_same_rows(
        moves_df.drop("stock_code", "event_date"),
        [
            ("filings:1", Decimal(100), Decimal(110), Decimal(50), 0.1, -0.5),
            ("filings:2", Decimal(0), Decimal(100), Decimal(1), None, None),
            ("filings:3", Decimal(50), None, None, None, None),
            ("filings:4", None, None, None, None, None),
        ],
    )


def test_sector_sentiment_deduplicates_articles_and_skips_null_change_rates(run):
    articles = [
        make_article("a", "1", "반도체 메모리 반등"),
        make_article("b", "1", "반도체 우려", "11:00"),
    ]
    articles += [
        make_article("c", "2", "메모리 반등 우려"),
        make_article("d", "3", "메모리", published_date=SATURDAY),
    ]
    quotes = [
        make_quote(code, "10:00", code=code, industry_name="chips") for code in "ABC"
    ]
    quotes.append(make_quote("early", "09:00", code="A"))
    quotes.append(make_quote("late", "11:00", code="B", industry_name="x"))
    rates = {"A": 1.0, "B": 0.0001, "C": None}
    bars = [
        make_bar("2025-03-31", code=code, change_rate=rate)
        for code, rate in rates.items()
    ]
    tables = {"silver_articles": articles, "silver_quotes": quotes, "silver_bars": bars}
    assert_same_rows(
        run(insights.sector_news_and_returns, **tables, **VOCABULARY),
        [
            ("chips", MONDAY, 2, 1, 0, 2, Decimal("0.5001")),
            ("chips", SATURDAY, 1, 0, 0, 0, None),
        ],
    )


def test_daily_sentiment_includes_null_factor_group(run):
    titles = ["유가 반등", "유가 반등", "유가 우려", "유가 반등 우려", None]
    articles = [make_article(str(n), str(n), title) for n, title in enumerate(titles)]
    assert_same_rows(
        run(insights.daily_driver_direction, silver_articles=articles, **VOCABULARY),
        [(MONDAY, "energy", 4, 2, 1, 1, 0, 0.25), (MONDAY, None, 1, 0, 0, 0, 1, 0.0)],
    )


def test_price_summary_uses_largest_of_three_axis_paddings(run):
    bars = [
        make_bar("2025-02-27", 1100.0),
        make_bar("2025-03-31", 100.0),
        make_bar("2025-03-31", 0.5, "000200"),
    ]
    summary_df = run(serving.price_summary, silver_bars=bars).filter(
        "range_name IN ('1m', '5d')"
    )
    assert_same_rows(
        summary_df.select(
            "stock_code", "range_name", "bar_count", "trend", "axis_min", "axis_max"
        ),
        [
            ("000100", "1m", 1, "up", 97.0, 103.0),
            ("000100", "5d", 2, "down", 0.0, 1280.0),
            ("000200", "1m", 1, "up", 0.0, 1.5),
            ("000200", "5d", 1, "up", 0.0, 1.5),
        ],
    )


def test_price_series_keeps_first_non_null_close_per_day_in_date_order(run):
    bars = [
        make_bar("2025-03-31", None, written="18:00", stock_name=""),
        make_bar("2025-03-31", 2.675),
    ]
    bars += [make_bar("2025-03-31", 9.0, written="20:00"), make_bar("2025-01-02", 1.0)]
    expected = [
        ("000100", "000100", "000100", 2, ["2025-01-02", "2025-03-31"], [1.0, 2.68])
    ]
    assert_same_rows(run(serving.price_series, silver_bars=bars), expected)


def test_recent_ticks_breaks_tie_at_limit_by_highest_stock_code(run):
    times = [f"{9 + minute // 60:02}:{minute % 60:02}" for minute in range(241)]
    quotes = [make_quote(time, time, None, "A") for time in times] + [
        make_quote("b", "09:01", code="B")
    ]
    ticks_df = run(serving.recent_ticks, silver_quotes=quotes * 2)
    assert ticks_df.count() == 240 + 1 + 240
    assert_same_rows(
        ticks_df.filter("position = 1").select(
            "requested_stock", "stock_code", "trade_date"
        ),
        [("A", "A", at("09:01")), ("B", "B", at("09:01")), ("*", "B", at("09:01"))],
    )


def test_last_price_skips_null_prices_and_dropped_duplicates(run):
    quotes = [
        make_quote("a1", "09:00", 1.0, "A", stock_name="first"),
        make_quote("a2", "10:00", None, "A"),
        make_quote("a3", "10:00", 3.0, "A", "10:05", stock_name="later"),
        make_quote("a4", "11:00", None, "A"),
        make_quote("b", "09:00", 5.0, "B", price_at=at("09:00", FRIDAY)),
        make_quote("c", "12:00", None, "C"),
    ]
    assert_same_rows(
        run(serving.last_prices, silver_quotes=quotes).drop("basis"),
        [
            ("A", "first", at("11:00"), Decimal(1)),
            ("B", None, at("09:00", FRIDAY), Decimal(5)),
            ("C", None, at("12:00"), None),
        ],
    )


def test_event_cards_use_defaults_and_every_day_has_four_scopes(run):
    articles = [make_article("a", "1", "유가 반등"), make_article("b", "2", None)]
    tables = {
        "silver_articles": articles,
        "disclosure_pages": [make_disclosure_page("p", make_filing("3", "20250328"))],
    }
    assert_same_rows(
        run(serving.event_cards, **tables, **VOCABULARY).drop(
            "stock_code", "event_url"
        ),
        [
            (
                "news_rss:1",
                "시장전체",
                "유가 반등",
                "2025-03-31",
                "유가",
                ["positive", "energy", "유가, 반등"],
            ),
            ("news_rss:2", "시장전체", "제목 없음", "2025-03-31", None, ["neutral"]),
            ("filings:3", "미분류", "제목 없음", "2025-03-28", None, []),
        ],
    )
    counts = {(MONDAY, 1): 2, (FRIDAY, 4): 1}
    assert_same_rows(
        run(serving.event_scope_counts, **tables, **VOCABULARY).drop("scope"),
        [
            (day, tab, counts.get((day, tab), 0))
            for day in (FRIDAY, MONDAY)
            for tab in (1, 2, 3, 4)
        ],
    )


def test_panel_shows_up_to_twenty_filings_or_falls_back_to_price_checkpoints(run):
    filings = [make_filing(f"{number:02}", code="000100") for number in range(21)]
    bars = [
        make_bar("2025-03-31"),
        make_bar("2025-03-28", 1250.5, "B"),
        make_bar("2025-03-31", 9.0, "B"),
    ]
    pages = [make_disclosure_page("p", *filings, make_filing("99", code="000300"))]
    panels_df = run(
        serving.events_or_checkpoints, silver_bars=bars, disclosure_pages=pages
    )
    expected = [
        ("000100", n, "제목 없음", None, f"filings:{21 - n:02}") for n in range(1, 21)
    ]
    expected.append(("B", 1, "2025-03-28 가격 1,250.5원 구간", "high", None))
    expected.append(("B", 2, "2025-03-31 가격 9원 구간", "low", None))
    assert_same_rows(panels_df.drop("scope", "card_date"), expected)


def test_quote_verification_ignores_load_markers_from_other_sources(run):
    quotes = [
        make_quote("early", "09:00"),
        make_quote("held", "09:00", written="09:01"),
    ] * 2
    quotes += [make_quote("alone", "10:00"), make_quote("codeless", "11:00", code=None)]
    markers = [
        make_load_marker("held", "09:02"),
        make_load_marker("codeless", "11:01"),
        make_load_marker("alone", "10:01", "news_rss"),
    ]
    result_df = run(
        quality.verify_quote_rows, silver_quotes=quotes, load_ledger=markers
    )
    assert_same_rows(
        result_df.select("silver_path", "problem", "mart_collection_id", "is_marked"),
        [
            ("early", "superseded", "of-held", False),
            ("alone", "missing", None, False),
            ("codeless", "missing", None, True),
        ],
    )


def test_news_verification_breaks_ties_by_path(run):
    articles = [
        make_article("a", "1"),
        *(make_article(p, n, collection_id="two") for p, n in ("b1", "c2")),
    ]
    markers = [make_load_marker(path, "10:10", "news_rss") for path in "abb"]
    assert_same_rows(
        run(quality.verify_news_rows, silver_articles=articles, load_ledger=markers),
        [("of-a", 1, 0, 0, "pass"), ("two", 2, 2, 1, "fail")],
    )


def test_ledger_verification_keeps_duplicate_paths_in_manifest_order(run):
    manifests = [make_manifest("a", "09:00", ["z", None, "twice", "b", "z"])]
    manifests.append(make_manifest("b", "09:00", None))
    markers = [
        make_load_marker("twice", "09:01"),
        make_load_marker("twice", "09:01"),
        make_load_marker("b", "09:01", "news_rss"),
    ]
    result_df = run(
        bookkeeping.verify_ledger, silver_manifests=manifests, load_ledger=markers
    )
    expected = [("a", 4, ["z", "b", "z"], 1, "fail"), ("b", 0, [], 0, "pass")]
    assert_same_rows(result_df.drop("source", "created_date"), expected)


def test_lineage_reports_latest_stage_per_file(run):
    lineage_df = run(
        bookkeeping.silver_file_lineage,
        silver_quotes=[make_quote(path, "09:00") for path in "abcc"],
        silver_manifests=[
            make_manifest("m", "09:02", ["b", "c", "c"]),
            make_manifest("n", "09:01", ["c"]),
        ],
        load_ledger=[
            make_load_marker("c", "09:05"),
            make_load_marker("c", "09:03"),
            make_load_marker("d", "09:04"),
        ],
    )
    assert_same_rows(
        lineage_df.select(
            "silver_path", "manifest_count", "first_listed_at", "run_id", "stage"
        ),
        [
            ("a", 0, None, None, "written"),
            ("b", 1, at("09:02"), None, "listed"),
            ("c", 2, at("09:01"), "09:03", "loaded"),
            ("d", 0, None, "09:04", "no_file"),
        ],
    )


def test_title_rules_are_evaluated_only_on_labeled_rows(run):
    examples = [
        ("유가", "energy"),
        ("유가", "energy"),
        ("조용", "energy"),
        ("유가", None),
    ]
    articles = [
        make_article(str(n), "1", title, label_driver=label)
        for n, (title, label) in enumerate(examples)
    ]
    direction_edges = [
        (n, "ARTICLE::1", "has_direction", f"D::{label}")
        for n, label in enumerate("xy", 8)
    ]
    tables = VOCABULARY | {"graph_edges": VOCABULARY["graph_edges"] + direction_edges}
    tables["graph_nodes"] = [(1, "ARTICLE::1", "article", "반등")]
    assert_same_rows(
        run(classification.evaluate_title_rules, silver_articles=articles, **tables),
        [
            ("silver", "driver", "energy", "energy", 2, 2 / 3),
            ("silver", "driver", "energy", "other", 1, 1 / 3),
            ("graph", "direction", "y", "positive", 1, 1.0),
        ],
    )


def test_load_run_summary_counts_files_first_marked_by_each_run(run):
    markers = [
        make_load_marker("a", "09:00"),
        make_load_marker("a", "09:00"),
        make_load_marker("a", "09:05"),
        make_load_marker("b", "09:05"),
    ]
    summary_df = run(bookkeeping.load_run_summary, load_ledger=markers)
    counts_df = summary_df.select("run_id", "file_count", "first_marked_count")
    assert_same_rows(counts_df, [("09:00", 1, 1), ("09:05", 2, 1)])


def test_adjustment_is_reported_only_when_first_and_last_close_differ(run):
    closes = {"A": [100.0, 50.0, None], "B": [7.0, 8.0, 7.001], "C": [0.0, 0.0, 1.0]}
    bars = [
        make_bar("2025-03-31", close, code, f"2{hour}:00")
        for code, versions in closes.items()
        for hour, close in enumerate(versions)
    ]
    adjusted_df = run(bookkeeping.adjusted_daily_closes, silver_bars=bars)
    assert_same_rows(
        adjusted_df.select("stock_code", "ratio"), [("A", 0.5), ("C", None)]
    )


def test_renamed_stocks_ignores_blank_names(run):
    names = {
        "A": ["old", "new", ""],
        "B": ["same", "other", "same"],
        "C": [None, None, "late"],
    }
    quotes = [
        make_quote(f"{code}{hour}", f"1{hour}:00", code=code, stock_name=name)
        for code, versions in names.items()
        for hour, name in enumerate(versions)
    ]
    expected = [("A", "old", "new", at("11:00")), ("C", None, "late", at("12:00"))]
    assert_same_rows(run(bookkeeping.renamed_stocks, silver_quotes=quotes), expected)


def test_graph_mapping_issues_reports_first_issue_per_line(run):
    edges = [
        (n, "ENTITY::a", "maps_to_factor", f"FACTOR::{factor}")
        for n, factor in enumerate("xyy")
    ]
    edges.append((3, "ENTITY::b", "maps_to_factor", "FACTOR::y"))
    nodes = [(1, "ENTITY::a", "entity", "a"), (2, "FACTOR::y", "factor", "y")]
    issues_df = run(
        classification.graph_mapping_issues, graph_edges=edges, graph_nodes=nodes
    )
    expected = [(0, "overridden"), (1, "repeated"), (3, "missing_node")]
    assert_same_rows(issues_df.select("line_no", "issue"), expected)


def test_hourly_check_reports_boundary_failures_twice_and_skips_resolved_ones(run):
    files = [
        make_result_file("sharp", "09:00:00", "PASS"),
        make_result_file("later", "09:00:01", None),
    ]
    files += [
        make_result_file("mended", "09:10:00", "fail"),
        make_result_file("mended", "09:20:00"),
    ]
    assert_same_rows(
        run(quality.hourly_quality_failures, quality_files=files).select(
            "check_at", "result_path"
        ),
        [(at("09:00"), "sharp"), (at("10:00"), "sharp"), (at("10:00"), "later")],
    )
