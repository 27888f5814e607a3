-- uses: price_timeline daily_prices
WITH days AS (
    SELECT stock_code, price_date, count(*) AS quote_count, min(current_price) AS quote_low,
        max(current_price) AS quote_high, arg_max(current_price, price_at) AS quote_last
    FROM price_timeline WHERE current_price IS NOT NULL GROUP BY ALL
)
SELECT days.*, low_price AS bar_low, high_price AS bar_high, close_price AS bar_close,
    CASE
        WHEN close_price IS NULL THEN 'no_bar'
        WHEN quote_low < low_price OR quote_high > high_price THEN 'out_of_range'
        WHEN quote_last = close_price THEN 'match'
        ELSE 'close_differs'
    END AS status
FROM days LEFT JOIN daily_prices USING (stock_code, price_date)
