-- uses: classify_titles files_after_scheduled_run
SELECT 'news_rss:' || article_id AS event_id, 'market' AS event_scope, published_at AS event_at,
    published_date AS event_date,
    standardized_title AS event_title, description AS event_summary, article_url AS event_url,
    collection_id,
    impact_scope, driver_category, impact_direction, is_new
FROM silver_articles JOIN classify_titles USING (silver_path, article_id)
JOIN files_after_scheduled_run USING (silver_path)
WHERE loader = 'news_rss'
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY is_new, processed_at, silver_path) = 1
