WITH mart AS (
    SELECT article_id, first(collection_id ORDER BY processed_at, silver_path) AS held_from
    FROM silver_articles
    WHERE silver_path IN (SELECT silver_path FROM load_ledger WHERE source = 'news_rss')
    GROUP BY ALL
)
SELECT collection_id, count(*) AS expected_count,
    count(*) FILTER (held_from IS DISTINCT FROM collection_id) AS missing_count,
    count(*) FILTER (held_from <> collection_id) AS superseded_count,
    if(missing_count = 0, 'pass', 'fail') AS status
FROM silver_articles LEFT JOIN mart USING (article_id)
GROUP BY collection_id
