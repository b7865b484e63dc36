-- uses: readings
SELECT location_name, date + to_hours(hour(reading_time) // 8 * 8 - age) AS window_start, count(*) AS readings,
    count(pm2_5) AS pm25_values, avg(pm2_5) AS mean_pm2_5, max(pm2_5) AS max_pm2_5
FROM (SELECT *, unnest([0, 8, 16]) AS age FROM readings)
GROUP BY ALL
