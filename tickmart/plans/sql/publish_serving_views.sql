-- uses: typed_quotes daily_prices event_timeline
WITH quotes AS (
    SELECT * FROM typed_quotes
    QUALIFY row_number()
        OVER (PARTITION BY stock_code, price_at ORDER BY processed_at, silver_path) = 1
), bars AS (
    SELECT stock_code, price_date, min(processed_at) AS processed_at
    FROM silver_bars
    WHERE try_cast(close_price::TEXT AS DECIMAL(18, 2)) IS NOT NULL
    GROUP BY ALL
), articles AS (
    SELECT 'news_rss:' || article_id AS event_id, min(processed_at) AS processed_at
    FROM silver_articles
    GROUP BY ALL
), shown (view_name, data_date, stock_code, impact_scope, price, processed_at) AS (
    SELECT 'v_stock_price_timeline', price_date, stock_code, NULL, current_price, processed_at
    FROM quotes
    UNION ALL
    SELECT 'v_stock_price_daily', price_date, stock_code, NULL, close_price, processed_at
    FROM daily_prices JOIN bars USING (stock_code, price_date)
    UNION ALL
    SELECT 'v_stock_event_timeline', event_date, stock_code, impact_scope, NULL, processed_at
    FROM event_timeline LEFT JOIN articles USING (event_id)
)
SELECT load_no, view_name, data_date, count(*) AS row_count,
    count(DISTINCT stock_code) AS stock_count, count(impact_scope) AS classified_count,
    sum(price) AS price_total
FROM shown JOIN (VALUES (1), (2)) AS loads (load_no)
    ON load_no = 2 OR processed_at < TIMESTAMP '2025-03-25 12:00:00'
GROUP BY ALL
