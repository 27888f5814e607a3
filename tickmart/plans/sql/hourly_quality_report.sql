-- uses: results_by_hour
WITH named AS (
    SELECT check_at, result_path, is_failure,
        coalesce(COLUMNS('^(source|stage|status|check_name|message)$'), 'None')
    FROM results_by_hour
), stages AS (
    SELECT check_at, source, stage, string_agg(status || '=' || n, ', ' ORDER BY status) AS pairs
    FROM (SELECT check_at, source, stage, status, count(*) AS n FROM named GROUP BY ALL)
    GROUP BY ALL
), counts AS (
    SELECT check_at, list(source || '/' || stage || ': ' || pairs ORDER BY source,
        stage) AS count_lines FROM stages GROUP BY ALL
), failures AS (
    SELECT check_at, count(*) FILTER (is_failure) AS failure_count,
        list(printf('failure: %s/%s/%s - %s', source, stage, check_name, message)
            ORDER BY result_path) FILTER (is_failure) AS failure_lines
    FROM named GROUP BY ALL
)
SELECT check_at, failure_count, array_to_string(list_concat([
    '[Pipeline quality hourly summary]',
    strftime(check_at - INTERVAL 1 HOUR, 'checked_from: %Y-%m-%dT%H:%M:%S+09:00'),
    strftime(check_at, 'checked_to: %Y-%m-%dT%H:%M:%S+09:00'),
    'failure_count: ' || failure_count], count_lines, failure_lines[1:5]), chr(10)) AS report
FROM counts JOIN failures USING (check_at)
