-- uses: readings
SELECT name, count(*) AS readings, count(*) FILTER (reading_time < '2025-01-20') AS unset,
    count(*) FILTER (reading_time > landed_at) AS ahead,
    max(epoch_us(reading_time) - epoch_us(landed_at)) FILTER (reading_time > landed_at) // 1000000 AS max_seconds_ahead,
    max(landed_at) FILTER (reading_time NOT BETWEEN '2025-01-20' AND landed_at) AS last_landed_at
FROM readings
GROUP BY name
HAVING unset + ahead > 0
