from datetime import date
from decimal import Decimal

import pytest

from tests.made_up import (
    MONDAY,
    make_article,
    at,
    make_bar,
    make_df,
    make_manifest,
    make_load_marker,
    make_quote,
    values,
)
from tickmart.jobs.journal import with_run_metadata
from tickmart.jobs.load import NewsLoader, QuoteLoader, get_loader_class
from tickmart.jobs.mart import EVENT_TIMELINE, PRICE_TIMELINE, Mart
from tickmart.operators import star
from tickmart.operators.checks import QualityError
from tickmart.sources.files import LockTimeout
from tickmart.sources.tables import KeyedTable


@pytest.fixture
def loader(spark, lake):
    quotes = [
        make_quote("old", "15:00"),
        make_quote("first", "15:28", 1.0),
        make_quote("first", "15:28", 1.0),
        make_quote("rival", "15:28", 2.0, written="15:29"),
        make_quote("nameless", "15:29", code=None),
    ]
    manifests = [
        make_manifest("a", "15:26:59.999999", ["old"]),
        make_manifest("b", "15:27", ["rival", "first", "first", None]),
        make_manifest("c", "15:30", ["nameless", "gone"]),
        make_manifest("d", "15:30", None),
    ]
    silver_df = make_df(spark, "silver_quotes", quotes)
    return QuoteLoader(lake, silver_df, make_df(spark, "silver_manifests", manifests))


def test_scheduled_run_reports_all_files_and_marks_only_loaded_files(lake, loader):
    assert loader.run_scheduled(at("15:30")) and loader.run_scheduled(at("15:30"))
    assert values(lake.ops.load_reports.read(), "silver_path", "outcome") == [
        ("first", "inserted"),
        ("gone", "rejected"),
        ("nameless", "rejected"),
        ("rival", "superseded"),
    ]
    run_metadata = (
        at("15:30"),
        "scheduled_load",
        "scheduled_load__2025-03-31T15:30:00+09:00",
    )
    load_markers = values(
        lake.ops.ledger.read(), "silver_path", "loaded_at", "dag_id", "run_id"
    )
    assert load_markers == [("first", *run_metadata), ("rival", *run_metadata)]
    published_df = lake.spark.table(Mart(lake).view_name(PRICE_TIMELINE))
    assert values(published_df, "current_price") == [Decimal(1)]


def test_recover_loads_files_in_manifest_order_up_to_max_files(lake, loader):
    loader.recover(max_files=0)
    loader.recover(date(2025, 3, 1), date(2025, 3, 30))
    assert not lake.ops.ledger.exists()
    loader.recover(MONDAY, MONDAY, max_files=2)
    assert values(lake.mart.quotes.read(), "silver_path") == ["old", "rival"]
    loader.recover(max_files=None)
    assert values(lake.mart.quotes.read(), "silver_path") == ["old", "rival"]
    assert values(lake.ops.ledger.read(), "silver_path") == ["first", "old", "rival"]


def test_catch_up_records_scheduled_run_time_and_stops_only_at_explicit_cutoff(
    spark, lake
):
    silver_df = make_df(
        spark,
        "silver_quotes",
        [make_quote("past", "09:00"), make_quote("future", "09:01")],
    )
    manifests = [make_manifest("a", "09:00:01", ["past"])]
    manifests.append(make_manifest("b", "09:00", ["future"], day=date(2999, 1, 1)))
    loader = QuoteLoader(lake, silver_df, make_df(spark, "silver_manifests", manifests))
    loader.catch_up(until=at("09:01"))
    assert values(lake.ops.ledger.read(), "silver_path", "loaded_at") == [
        ("past", at("09:01"))
    ]
    loader.catch_up()
    assert values(lake.ops.ledger.read(), "silver_path") == ["future", "past"]


def test_recovery_rejects_unknown_source_and_invalid_date_range(loader):
    with pytest.raises(ValueError, match="unknown source"):
        get_loader_class("weather")
    with pytest.raises(ValueError, match="before it starts"):
        loader.recover(MONDAY, date(2025, 3, 1))


def test_concurrent_writer_times_out_on_lock(lake, loader):
    with lake.loading(), pytest.raises(LockTimeout):
        loader.run_scheduled(at("15:30"))


def test_file_is_not_marked_loaded_when_row_is_missing_from_mart(
    lake, loader, monkeypatch
):
    monkeypatch.setattr(Mart, "add_quotes", lambda *_: None)
    loader.recover(max_files=1)
    assert values(lake.ops.load_reports.read(), "silver_path", "outcome") == [
        ("old", "missing")
    ]
    assert lake.ops.ledger.read().count() == 0


def test_news_load_runs_only_every_ten_minutes(lake):
    assert not NewsLoader(lake).run_scheduled(at("15:31"))
    assert NewsLoader(lake).run_scheduled(at("15:30"))


def test_load_recovers_from_interruption_after_each_write(spark, lake, monkeypatch):
    silver_df = make_df(
        spark,
        "silver_articles",
        [make_article("a", "1"), make_article("b", "1"), make_article("c", "2")],
    )
    manifests_df = make_df(
        spark,
        "silver_manifests",
        [make_manifest("m", "10:00", ["a", "b", "c"], "news_rss")],
    )
    original_write = KeyedTable._write
    interrupted_tables = []

    def write_and_interrupt_once(table, df, folder):
        original_write(table, df, folder)
        if table.name not in interrupted_tables:
            interrupted_tables.append(table.name)
            raise InterruptedError

    monkeypatch.setattr(KeyedTable, "_write", write_and_interrupt_once)
    for _ in range(7):
        assert not lake.loads.folders()
        with pytest.raises(InterruptedError):
            NewsLoader(lake, silver_df, manifests_df).run_scheduled(at("10:00"))
    NewsLoader(lake, silver_df, manifests_df).run_scheduled(at("10:00"))

    assert interrupted_tables[-2:] == ["ledger", "finished_loads"]
    timeline_df = Mart(lake).from_tables(EVENT_TIMELINE)
    assert values(timeline_df, "silver_path", "standardized_title") == [
        ("a", "제목"),
        ("c", "제목"),
    ]
    assert values(lake.ops.ledger.read(), "silver_path") == ["a", "b", "c"]
    assert lake.ops.load_reports.read().count() == 3


def test_restore_ignores_load_markers_from_other_sources(spark, lake, loader):
    load_markers = [
        make_load_marker("rival", "15:40"),
        make_load_marker("rival", "15:35"),
        make_load_marker("first", "15:35", "news_rss"),
    ]
    loader.restore(make_df(spark, "load_ledger", load_markers))
    assert values(lake.mart.quotes.read(), "silver_path", "loaded_at") == [
        ("rival", at("15:35"))
    ]


def test_stock_ids_are_contiguous_and_stable_after_attribute_backfill(spark, lake):
    mart = Mart(lake)
    codes = [f"{number:06}" for number in range(500, 999_999, 3_331)]
    bars_df = make_df(
        spark,
        "silver_bars",
        [make_bar("2025-03-31", code=code, stock_name="") for code in codes],
    )
    mart.add_stocks(star.extract_stocks_from_bars(bars_df))
    mart.add_stocks(star.extract_stocks_from_bars(bars_df))
    quotes = [
        make_quote("a", "09:00", code=codes[1], stock_name="later"),
        make_quote("b", "09:01", code=codes[1], market_name="MAIN"),
        make_quote("c", "09:01", code="000001"),
    ]
    mart.fill_stock_attributes(make_df(spark, "silver_quotes", quotes))
    stocks_df = lake.mart.stocks.read()
    assert dict(values(stocks_df, "stock_id", "stock_code")) == dict(
        enumerate([*codes, "000001"], 1)
    )
    assert values(stocks_df.filter("stock_id = 2"), "stock_name", "market_name") == [
        ("", "MAIN")
    ]
    mart.fill_stock_attributes(make_df(spark, "silver_quotes", quotes))
    assert sorted(lake.mart.stocks.read().collect()) == sorted(stocks_df.collect())


def test_orphaned_fact_fails_referential_integrity_check(spark, lake):
    mart = Mart(lake)
    mart.add_bars(
        with_run_metadata(
            make_df(spark, "silver_bars", [make_bar("2025-03-31")]), "test", at("19:00")
        )
    )
    mart.require_known_ids()
    lake.mart.stocks.replace(lake.mart.stocks.read().limit(0))
    with pytest.raises(QualityError, match="stock_id 1"):
        mart.require_known_ids()
