-- uses: location_hourly_pm
SELECT location_name, isodow(hour_timestamp) >= 6 AS weekend, hour(hour_timestamp)::INTEGER AS hour_of_day,
    count(*) AS hours, round(sum(round(pm2_5 * 100)) / count(*)) / 100 AS mean_pm2_5,
    median(pm2_5) AS median_pm2_5, max(pm2_5) AS max_pm2_5
FROM location_hourly_pm
WHERE pm2_5 IS NOT NULL
GROUP BY ALL
