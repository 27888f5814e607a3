-- The files that can be loaded, with the key of the fact that each would become.
SELECT 'broker_quote' AS source, silver_path, processed_at,
    stock_code || '@' || price_at AS fact_key
FROM silver_quotes WHERE stock_code IS NOT NULL
UNION
SELECT 'news_rss', silver_path, processed_at, article_id FROM silver_articles
