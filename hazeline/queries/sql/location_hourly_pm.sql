-- uses: device_hours
SELECT location_name, hour_timestamp, count(*) AS devices,
    round(sum(round(avg_pm2_5 * 100)) / count(avg_pm2_5)) / 100 AS pm2_5,
    round(sum(round(avg_pm10_0 * 100)) / count(avg_pm10_0)) / 100 AS pm10,
    min(avg_pm2_5) AS min_pm2_5, max(avg_pm2_5) AS max_pm2_5
FROM device_hours
GROUP BY ALL
