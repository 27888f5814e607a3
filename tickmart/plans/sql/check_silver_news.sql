-- uses: file_listings
WITH polls AS (
    SELECT m.collection_id, m.created_date, count(l.silver_path) AS path_count,
        count(a.silver_path) AS row_count,
        coalesce(list(l.silver_path ORDER BY place) FILTER (place > 0 AND a.silver_path IS NULL),
            []) AS invalid_paths
    FROM silver_manifests m
    LEFT JOIN file_listings l USING (source, created_date, collection_id)
    LEFT JOIN silver_articles a ON a.silver_path = l.silver_path
    WHERE m.source = 'news_rss'
    GROUP BY ALL
)
SELECT collection_id, created_date,
    if(path_count > 0 AND len(invalid_paths) = 0, 'pass', 'fail') AS status,
    CASE WHEN path_count = 0 THEN 'no_paths' WHEN len(invalid_paths) > 0
        THEN 'invalid_files' END AS reason,
    path_count, row_count, invalid_paths
FROM polls
