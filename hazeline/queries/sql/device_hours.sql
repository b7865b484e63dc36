-- Hourly means per device. Whole millionths add up exactly.
-- uses: readings
WITH millionths AS (
    SELECT location_name, name, date_trunc('hour', reading_time) AS hour_timestamp,
        (try_cast(COLUMNS('^pm\d+_\d$')::VARCHAR AS DECIMAL(18, 6))::DECIMAL(30, 6) * 1000000)::BIGINT
    FROM readings
)
SELECT location_name, name, hour_timestamp, count(*) AS readings,
    round(sum(pm1_0) / (count(pm1_0) * 1e4)) / 100 AS avg_pm1_0,
    round(sum(pm2_5) / (count(pm2_5) * 1e4)) / 100 AS avg_pm2_5,
    round(sum(pm10_0) / (count(pm10_0) * 1e4)) / 100 AS avg_pm10_0
FROM millionths
GROUP BY ALL
