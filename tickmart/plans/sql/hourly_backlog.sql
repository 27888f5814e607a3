-- uses: file_listings
WITH candidates AS (
    SELECT *, date_trunc('hour', created_at) + to_hours(unnest([0, 1, 2])) AS check_at
    FROM silver_manifests WHERE source IN ('broker_quote', 'news_rss')
), seen AS (
    FROM candidates WHERE created_at BETWEEN check_at - INTERVAL 120 MINUTE AND check_at
), grid AS (
    SELECT DISTINCT check_at, unnest(['broker_quote', 'news_rss']) AS source FROM seen
), listed AS (
    SELECT seen.*, silver_path,
        silver_path IS NOT NULL AND coalesce(loaded_at > check_at, true) AS is_pending
    FROM seen LEFT JOIN file_listings USING (source, created_date, collection_id)
)
SELECT check_at, source, count(DISTINCT created_date || collection_id) AS manifest_count,
    count(silver_path) AS silver_file_count,
    count(*) FILTER (is_pending) AS pending_count,
    min(created_at) FILTER (is_pending) AS oldest_pending_created_at,
    coalesce(date_sub('minute', oldest_pending_created_at, check_at), 0) AS pending_age_minutes,
    pending_age_minutes >= 60 AS is_stale
FROM grid LEFT JOIN listed USING (check_at, source)
GROUP BY check_at, source
