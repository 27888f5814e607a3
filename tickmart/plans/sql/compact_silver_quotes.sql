SELECT price_date, stock_code, count(*) AS row_count, count(current_price) AS priced_count,
    min(price_at) AS first_price_at, max(price_at) AS last_price_at
FROM (SELECT DISTINCT * FROM silver_quotes)
GROUP BY ALL
