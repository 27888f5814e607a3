-- uses: stock_dimension price_timeline daily_prices event_timeline
SELECT 'dim_stock' AS table_name, count(*) AS row_count, count(*) AS stock_count,
    NULL::DATE AS first_date, NULL::DATE AS last_date
FROM stock_dimension
UNION ALL SELECT 'dim_event_source', 2, 0, NULL, NULL
UNION ALL SELECT 'fact_stock_price', count(*), count(DISTINCT stock_code), min(price_date),
    max(price_date) FROM price_timeline
UNION ALL SELECT 'fact_stock_price_daily', count(*), count(DISTINCT stock_code), min(price_date),
    max(price_date) FROM daily_prices
UNION ALL SELECT 'fact_market_event', count(*), count(DISTINCT stock_code), min(event_date),
    max(event_date) FROM event_timeline
UNION ALL SELECT 'fact_market_event_classification', count(DISTINCT article_id), 0, NULL, NULL
FROM silver_articles
