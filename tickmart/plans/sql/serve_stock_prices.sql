-- uses: daily_prices
-- The answer from daily bars; serve_intraday_prices states the fallback to quotes.
SELECT stock_code, price_date::TEXT AS trade_date, stock_name,
    COLUMNS('(open|high|low|close)_price')::DOUBLE,
    volume_accumulated AS volume, change_rate::DOUBLE AS price_change_rate, source,
    replace(strftime(collected_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS collected_at,
    (max(price_date) OVER stock)::TEXT AS last_trade_date,
    (arg_max(close_price, price_date) OVER stock)::DOUBLE AS last_close_price,
    '1m' AS selected_range
FROM daily_prices
WINDOW stock AS (PARTITION BY stock_code)
QUALIFY price_date >= max(price_date) OVER stock - INTERVAL 1 MONTH
