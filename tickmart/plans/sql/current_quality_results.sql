-- uses: check_attempts
SELECT * EXCLUDE (written_at), count(*) OVER (PARTITION BY result_path) AS write_count
FROM check_attempts
QUALIFY written_at = max(written_at) OVER (PARTITION BY result_path) AND checked_at IS NOT NULL
