-- uses: readings
WITH breaks AS (
    SELECT name, reading_time,
        if(reading_time <= lag(reading_time) OVER (PARTITION BY name ORDER BY reading_time) + INTERVAL 60 MINUTES, 0, 1)
            AS starts
    FROM readings
)
SELECT name, min(reading_time) AS session_start, max(reading_time) AS session_end, count(*) AS readings
FROM (SELECT *, sum(starts) OVER (PARTITION BY name ORDER BY reading_time) AS session FROM breaks)
GROUP BY name, session
