-- uses: readings
SELECT name, date, count(time_nano) AS readings, count(DISTINCT time_nano) AS instants,
    count(DISTINCT hour(reading_time))::INTEGER AS hours_reported,
    (count(DISTINCT hour(reading_time)) FILTER (pm2_5 IS NOT NULL))::INTEGER AS hours_with_pm25,
    hours_with_pm25 >= 18 AS complete
FROM (SELECT name, DATE '2025-01-20' + unnest(range(14))::INTEGER AS date FROM (SELECT DISTINCT name FROM readings))
LEFT JOIN readings USING (name, date)
GROUP BY name, date
