-- uses: file_listings
SELECT source, silver_path, min(created_at) AS first_listed_at, loaded_at,
    if(loaded_at IS NULL, 'never_loaded', 'loaded_late') AS state
FROM file_listings
WHERE lookback IS NOT NULL
GROUP BY source, silver_path, loaded_at, lookback
HAVING loaded_at IS NULL OR loaded_at > min(created_at) + lookback
