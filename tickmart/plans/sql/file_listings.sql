-- Every time that a manifest names a file, with the first time that the file was loaded.
WITH entries AS (
    SELECT * EXCLUDE (silver_paths), unnest(silver_paths) AS silver_path,
        generate_subscripts(silver_paths, 1) AS place
    FROM silver_manifests
), marks AS (
    SELECT source, silver_path, min(loaded_at) AS loaded_at, count(*) AS mark_count FROM load_ledger
    GROUP BY ALL
)
SELECT *, to_minutes(CASE source WHEN 'broker_quote' THEN 3 WHEN 'news_rss' THEN 20 END) AS lookback
FROM entries LEFT JOIN marks USING (source, silver_path)
WHERE silver_path IS NOT NULL
