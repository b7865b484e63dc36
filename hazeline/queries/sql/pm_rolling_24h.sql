-- uses: device_hours, standard_bands
WITH rolled AS (
    SELECT location_name, name, hour_timestamp,
        (count(avg_pm2_5) OVER w)::INTEGER AS pm25_hours, (count(avg_pm10_0) OVER w)::INTEGER AS pm10_hours,
        if(pm25_hours >= 18, round(sum(round(avg_pm2_5 * 100)) OVER w / pm25_hours) / 100, NULL) AS pm25_24h,
        if(pm10_hours >= 18, round(sum(round(avg_pm10_0 * 100)) OVER w / pm10_hours) / 100, NULL) AS pm10_24h
    FROM device_hours
    WINDOW w AS (PARTITION BY location_name, name ORDER BY hour_timestamp RANGE INTERVAL 23 HOURS PRECEDING)
)
SELECT r.*,
    if(pm25_24h > 55.4, 200, round(a.slope * (pm25_24h - a.c_lo) + a.i_lo)) AS pm25_index_24h,
    if(pm10_24h > 254, 200, round(b.slope * (pm10_24h - b.c_lo) + b.i_lo)) AS pm10_index_24h
FROM rolled r
LEFT JOIN standard_bands a ON a.pollutant = 'PM2.5' AND pm25_24h > a.above AND pm25_24h <= a.c_hi
LEFT JOIN standard_bands b ON b.pollutant = 'PM10' AND pm10_24h > b.above AND pm10_24h <= b.c_hi
