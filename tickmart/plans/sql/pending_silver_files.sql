-- uses: file_listings
SELECT source, silver_path,
    first(collection_id ORDER BY created_date, collection_id) AS collection_id,
    first(created_at ORDER BY created_date, l.collection_id) AS created_at,
    count(*) AS listing_count,
    CASE
        WHEN bool_or(TIMESTAMP '2025-03-31 15:30:00' BETWEEN l.created_at
            AND l.created_at + lookback) THEN 'due'
        WHEN bool_or(l.created_at > TIMESTAMP '2025-03-31 15:30:00') THEN 'upcoming'
        ELSE 'late'
    END AS timing
FROM file_listings l
WHERE loaded_at IS NULL AND lookback IS NOT NULL
GROUP BY source, silver_path
