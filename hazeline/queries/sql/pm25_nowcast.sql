-- uses: location_hourly_pm
WITH history AS (
    SELECT n.location_name, n.hour_timestamp, p.pm2_5, date_diff('hour', p.hour_timestamp, n.hour_timestamp) AS age
    FROM location_hourly_pm n
    LEFT JOIN location_hourly_pm p ON p.location_name = n.location_name AND p.pm2_5 >= 0
        AND p.hour_timestamp BETWEEN n.hour_timestamp - INTERVAL 11 HOURS AND n.hour_timestamp
), weights AS (
    SELECT location_name, hour_timestamp, count(pm2_5)::INTEGER AS hours_used,
        CASE WHEN count(*) FILTER (age <= 2) < 2 THEN NULL WHEN max(pm2_5) = 0 THEN 1
            ELSE greatest(min(pm2_5) / max(pm2_5), 0.5) END AS weight
    FROM history
    GROUP BY location_name, hour_timestamp
)
SELECT location_name, hour_timestamp, hours_used, weight,
    sum(pm2_5 * pow(weight, age)) / sum(pow(weight, age)) AS nowcast
FROM history JOIN weights USING (location_name, hour_timestamp)
GROUP BY ALL
