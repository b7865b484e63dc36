-- uses: readings
SELECT location_name, count(*) AS readings, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 28800) AS over_8h, count(*) FILTER (delay > 86400) AS over_24h,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
    max(delay) AS max_seconds
FROM (SELECT location_name, floor((epoch_us(landed_at) - epoch_us(reading_time)) / 1e6)::BIGINT AS delay FROM readings)
GROUP BY location_name
