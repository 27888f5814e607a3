-- uses: typed_quotes file_listings files_after_scheduled_run
WITH recovered AS (
    SELECT source AS loader, silver_path, 4 AS step, created_date, collection_id AS listed_by, place
    FROM file_listings
    QUALIFY row_number() OVER (PARTITION BY source, silver_path ORDER BY created_date,
        collection_id, place) = 1
), taken AS (
    SELECT loader, silver_path, if(is_new, 3, 1) AS step FROM files_after_scheduled_run
    UNION ALL BY NAME
    FROM recovered
), loadable (loader, silver_path, processed_at, fact_key, data_date, collection_id, price) AS (
    SELECT 'broker_quote', silver_path, processed_at, stock_code || '@' || price_at, price_date,
        collection_id, current_price
    FROM typed_quotes
    UNION ALL
    SELECT 'news_rss', silver_path, processed_at, article_id, published_date, collection_id, NULL
    FROM silver_articles
), facts AS (
    FROM loadable JOIN taken USING (loader, silver_path)
    QUALIFY row_number() OVER (PARTITION BY loader, fact_key
        ORDER BY step, created_date, listed_by, place, processed_at, silver_path) = 1
)
SELECT moment, loader AS source, data_date, count(*) AS row_count,
    count(DISTINCT collection_id) AS collection_count,
    count(*) FILTER (loader = 'news_rss') AS classified_count, sum(price) AS price_total
FROM facts
JOIN (VALUES ('start', 1), ('failed', 2), ('scheduled', 3), ('recovered', 4)) AS t (moment, reached)
    ON step <= reached
GROUP BY ALL
