-- uses: check_attempts
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT is_failure) OVER earlier AS passes_before
    FROM check_attempts WHERE checked_at IS NOT NULL
    WINDOW earlier AS (PARTITION BY result_path ORDER BY written_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT result_path, first(source ORDER BY written_at) AS source,
    first(stage ORDER BY written_at) AS stage, first(check_name ORDER BY written_at) AS check_name,
    first(message ORDER BY written_at) AS message,
    first(checked_at ORDER BY written_at) AS opened_at,
    last(checked_at ORDER BY written_at) FILTER (is_failure) AS last_failed_at,
    count(*) FILTER (is_failure) AS failure_count,
    min(checked_at) FILTER (NOT is_failure) AS resolved_at
FROM numbered GROUP BY result_path, passes_before HAVING failure_count > 0
