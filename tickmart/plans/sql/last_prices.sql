-- uses: daily_prices price_timeline
SELECT 'daily' AS basis, stock_code, stock_name, max(price_date)::TIMESTAMP AS last_trade_at,
    arg_max(close_price, price_date) AS last_close_price
FROM daily_prices GROUP BY stock_code, stock_name
UNION ALL
SELECT 'intraday', stock_code, stock_name, max(price_at), arg_max(current_price, price_at)
FROM price_timeline GROUP BY stock_code, stock_name
