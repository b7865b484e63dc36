-- uses: readings
SELECT name, reading_time AS silent_from, coalesce(next_time, TIMESTAMP '2025-02-03') AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS seconds, next_time IS NULL AS ongoing
FROM (
    SELECT name, reading_time, lead(reading_time) OVER (PARTITION BY name ORDER BY reading_time) AS next_time
    FROM readings
    WHERE reading_time >= '2025-01-20' AND reading_time < '2025-02-03'
)
WHERE silent_until > silent_from + INTERVAL 60 MINUTES
