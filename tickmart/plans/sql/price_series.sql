-- uses: daily_prices
SELECT stock_code, coalesce(nullif(stock_code, ''), nullif(stock_name, ''),
    'unknown') AS series_key,
    coalesce(nullif(stock_name, ''), series_key) AS display_name, count(*)::INT AS point_count,
    list(price_date::TEXT ORDER BY price_date) AS trade_dates,
    list(close_price::DOUBLE ORDER BY price_date) AS close_prices
FROM daily_prices
GROUP BY stock_code, stock_name
