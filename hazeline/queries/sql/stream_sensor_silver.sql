-- uses: readings
SELECT object_key, coalesce(kept, 0) AS kept, lines - coalesce(kept, 0) AS rejected, first_time, last_time
FROM (SELECT object_key, count(*) AS lines FROM sensor_readings GROUP BY ALL)
LEFT JOIN (
    SELECT object_key, count(*) AS kept, min(reading_time) AS first_time, max(reading_time) AS last_time
    FROM readings
    GROUP BY ALL
) USING (object_key)
