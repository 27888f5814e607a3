-- Each silver quote or article file, under the source that loads it.
SELECT 'broker_quote' AS source, silver_path, collection_id, processed_at FROM silver_quotes
UNION
SELECT 'news_rss', silver_path, collection_id, processed_at FROM silver_articles
