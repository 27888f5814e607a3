-- uses: file_listings loadable_files
WITH listed AS (
    SELECT source, silver_path, min(created_at) AS listed_at,
        to_minutes(if(source = 'news_rss', 10, 1)) AS period
    FROM file_listings WHERE lookback IS NOT NULL GROUP BY source, silver_path
), runs AS (
    SELECT *, time_bucket(period, listed_at + period - INTERVAL 1 MICROSECOND) AS run_at
    FROM listed LEFT JOIN loadable_files USING (source, silver_path)
), firsts AS (
    SELECT *, min(run_at) OVER (PARTITION BY source, fact_key) AS first_run FROM runs
)
SELECT source, run_at, count(*) AS file_count,
    count(DISTINCT fact_key) FILTER (run_at = first_run) AS inserted_count,
    count(fact_key) - inserted_count AS superseded_count,
    count(*) - count(fact_key) AS rejected_count
FROM firsts
GROUP BY source, run_at
