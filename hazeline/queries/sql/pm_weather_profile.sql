-- uses: readings
SELECT least(floor(dht11measurement_humidity / 10) * 10, 90)::INTEGER AS humidity_from,
    (floor(bmp280measurement_temperature / 5) * 5)::INTEGER AS temperature_from,
    count(*) AS readings, count(DISTINCT name) AS devices, avg(pm2_5) AS mean_pm2_5, stddev_samp(pm2_5) AS stddev_pm2_5
FROM readings
WHERE pm2_5 BETWEEN 0 AND 1000 AND dht11measurement_humidity BETWEEN 0 AND 100
    AND bmp280measurement_temperature BETWEEN -50 AND 60
GROUP BY ALL
