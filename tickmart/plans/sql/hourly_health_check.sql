-- uses: results_by_hour hourly_backlog
WITH failures AS (
    SELECT check_at, count(*) FILTER (is_failure) AS failed FROM results_by_hour GROUP BY ALL
), waiting AS (
    SELECT check_at, sum(pending_count)::BIGINT AS pending,
        string_agg(source, ', ' ORDER BY source) FILTER (is_stale) AS stale_sources
    FROM hourly_backlog GROUP BY ALL
)
SELECT check_at, coalesce(failed, 0) AS failure_count, coalesce(pending, 0) AS pending_count,
    stale_sources,
    CASE WHEN failed > 0 THEN 'quality_failure' WHEN stale_sources IS NOT NULL THEN 'stale_backlog'
        ELSE 'ok' END AS verdict
FROM failures FULL JOIN waiting USING (check_at)
