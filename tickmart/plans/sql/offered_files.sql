-- The verdict on each silver file by its own rows: no required value may be null.
WITH gaps AS (
    SELECT 'broker_quote' AS source, silver_path, concat_ws(', ',
        if(bool_or(stock_code IS NULL), 'stock_code', NULL),
        if(bool_or(price_at IS NULL), 'price_at', NULL),
        if(bool_or(current_price IS NULL OR isnan(current_price)), 'current_price', NULL),
        if(bool_or(collection_id IS NULL), 'collection_id', NULL)) AS names
    FROM silver_quotes GROUP BY silver_path
    UNION ALL SELECT 'broker_daily', silver_path, concat_ws(', ',
        if(bool_or(stock_code IS NULL), 'stock_code', NULL),
        if(bool_or(price_date IS NULL), 'price_date', NULL),
        if(bool_or(collection_id IS NULL), 'collection_id', NULL))
    FROM silver_bars GROUP BY silver_path
    UNION ALL SELECT 'news_rss', silver_path, concat_ws(', ',
        if(bool_or(article_id IS NULL), 'article_id', NULL),
        if(bool_or(published_at IS NULL), 'published_at', NULL),
        if(bool_or(collection_id IS NULL), 'collection_id', NULL))
    FROM silver_articles GROUP BY silver_path
)
SELECT source, silver_path, if(names = '', 'pass', 'fail') AS status,
    nullif(names, '') AS null_columns
FROM gaps
