WITH days AS (
    SELECT stock_code, unnest(generate_series(DATE '2024-01-01', DATE '2025-03-31',
        INTERVAL 1 DAY))::DATE AS price_date
    FROM (SELECT DISTINCT stock_code FROM silver_bars)
)
SELECT stock_code, price_date, strftime(price_date, '%Y%m%d') AS request_date,
    if(count(silver_path) > 0, 'no_close', 'never_collected') AS reason
FROM days LEFT JOIN silver_bars USING (stock_code, price_date)
WHERE isodow(price_date) <= 5
GROUP BY stock_code, price_date
HAVING count(close_price) = 0
