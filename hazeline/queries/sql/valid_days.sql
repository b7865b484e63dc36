-- The daily means of locations, for the days on which at least 18 hours have a value.
-- uses: location_hourly_pm
SELECT location_name, pollutant, hour_timestamp::DATE AS date, round(sum(round(value * 100)) / count(value)) AS cents
FROM (SELECT *, unnest(['PM2.5', 'PM10']) AS pollutant, unnest([pm2_5, pm10]) AS value FROM location_hourly_pm)
GROUP BY ALL
HAVING count(value) >= 18
