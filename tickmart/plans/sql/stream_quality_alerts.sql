-- uses: check_attempts
SELECT date_trunc('hour', checked_at) AS hour_start, source, stage, count(*) AS attempt_count,
    count(*) FILTER (is_failure) AS failure_count,
    min(checked_at) FILTER (is_failure) AS first_failure_at
FROM check_attempts
WHERE checked_at IS NOT NULL
GROUP BY ALL
HAVING bool_or(is_failure)
