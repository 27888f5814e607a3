WITH covered AS (
    SELECT DISTINCT stock_code, date_trunc('minute', price_at) AS tick
    FROM silver_quotes
    WHERE stock_code IS NOT NULL AND isodow(price_at) <= 5
        AND strftime(price_at, '%H:%M') BETWEEN '09:00' AND '15:30'
), steps AS (
    SELECT *, lead(tick) OVER (PARTITION BY stock_code, tick::DATE ORDER BY tick) AS next_tick
    FROM covered
)
SELECT stock_code, tick + INTERVAL 1 MINUTE AS gap_start, next_tick - INTERVAL 1 MINUTE AS gap_end,
    (date_diff('minute', tick, next_tick) - 1)::INT AS missed_minutes
FROM steps
WHERE missed_minutes > 0
