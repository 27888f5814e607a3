-- uses: price_timeline last_prices
WITH newest AS (
    SELECT *, [replace(strftime(t, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        FOR t IN [price_at, collected_at, last_trade_at]] AS times
    FROM price_timeline JOIN (SELECT * EXCLUDE (stock_name) FROM last_prices
        WHERE basis = 'intraday') USING (stock_code)
    ORDER BY price_at DESC, stock_code DESC
    LIMIT 240
)
SELECT stock_code, times[1] AS trade_date, stock_name, COLUMNS('(open|high|low)_price')::DOUBLE,
    current_price::DOUBLE AS close_price, volume_accumulated AS volume,
    change_rate::DOUBLE AS price_change_rate, source,
    times[2] AS collected_at, times[3] AS last_trade_date,
    last_close_price::DOUBLE AS last_close_price, '1m' AS selected_range
FROM newest
