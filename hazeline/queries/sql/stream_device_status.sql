-- uses: readings
SELECT name, count(*) AS readings, min(reading_time) AS first_seen, max(reading_time) AS last_seen,
    first(location_name ORDER BY time_nano DESC, location_name DESC) AS location_name,
    first(pm2_5 ORDER BY time_nano DESC, pm2_5 DESC) FILTER (pm2_5 IS NOT NULL) AS last_pm2_5
FROM readings
WHERE reading_time <= landed_at
GROUP BY name
