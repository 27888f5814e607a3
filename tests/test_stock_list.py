from datetime import date
from pathlib import Path

from tests.made_up import at, make_bar, make_df, make_quote, values
from tickmart.jobs import serve
from tickmart.jobs.journal import with_run_metadata
from tickmart.jobs.mart import PRICE_TIMELINE, Mart
from tickmart.operators import prices, star


def test_stock_list_matches_full_recompute_when_prices_are_replaced(spark, lake):
    def make_quote_on_day(day, code, price, written="10:05"):
        timestamp = at("10:00", date(2025, 3, day))
        return make_quote(
            f"{day}/{code}/{written}", "10:00", price, code, written, price_at=timestamp
        )

    def load_and_verify(*rows):
        batch_df = with_run_metadata(
            make_df(spark, "silver_quotes", list(rows)), "test"
        )
        mart.add_quotes(batch_df, displace_by=star.FILE_ORDER)
        stored_df = mart.stock_list(PRICE_TIMELINE)
        recomputed_df = prices.last_prices(
            prices.intraday_chart(mart.from_tables(PRICE_TIMELINE))
        )
        assert (actual := values(stored_df, *stored_df.columns)) == values(
            recomputed_df, *stored_df.columns
        )
        return {code: price for code, *_, price in actual}

    mart = Mart(lake)
    replaced_codes = ["far", "never", "newer", "repriced"]
    initial_quotes = [
        make_quote_on_day(3, "far", 1.0),
        make_quote_on_day(4, "ended", 2.0),
        make_quote_on_day(6, "repriced", None),
    ]
    load_and_verify(
        *initial_quotes, *(make_quote_on_day(5, code, 5.0) for code in replaced_codes)
    )
    replacements = [
        make_quote_on_day(5, code, 7.0 if code == "repriced" else None, "10:00")
        for code in replaced_codes
    ]
    assert load_and_verify(
        *replacements,
        make_quote_on_day(6, "newer", 6.0),
        make_quote_on_day(3, "ended", 9.0),
    ) == {
        "ended": 2,
        "far": 1,
        "never": None,
        "newer": 6,
        "repriced": 7,
    }


def test_price_response_stock_list_reads_one_materialized_row_per_stock(spark, lake):
    mart = Mart(lake)
    days = ["2025-03-27", "2025-03-31", "2025-03-28"]
    bars = [
        make_bar(day, float(day[-2:]), code)
        for day in days
        for code in ("000100", "000200")
    ]
    for batch in (bars[:4], bars[3:]):
        mart.add_bars(with_run_metadata(make_df(spark, "silver_bars", batch), "test"))
    stocks_df = serve.get_price_response(mart, "000100").stocks
    assert (
        values(stocks_df, "last_trade_date", "last_close_price")
        == [("2025-03-31", 31.0)] * 2
    )
    input_path_parts = {
        part for path in stocks_df.inputFiles() for part in Path(path).parts
    }
    assert "last_prices" in input_path_parts and not any(
        part.startswith("fact_") for part in input_path_parts
    )
    assert lake.mart.last_prices.read().count() == 2
