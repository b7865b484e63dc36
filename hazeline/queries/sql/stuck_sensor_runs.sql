-- uses: reading_corrections_merge
WITH breaks AS (
    SELECT *, if(pm2_5 = lag(pm2_5) OVER w AND time_nano - lag(time_nano) OVER w <= 7200000000000, 0, 1) AS starts
    FROM reading_corrections_merge
    WHERE pm2_5 IS NOT NULL
    WINDOW w AS (PARTITION BY name ORDER BY time_nano)
)
SELECT name, min(time_nano) AS first_nano, max(time_nano) AS last_nano, pm2_5, count(*) AS readings
FROM (SELECT *, sum(starts) OVER (PARTITION BY name ORDER BY time_nano) AS run FROM breaks)
GROUP BY name, run, pm2_5
HAVING count(*) >= 8 AND last_nano - first_nano >= 10800000000000
