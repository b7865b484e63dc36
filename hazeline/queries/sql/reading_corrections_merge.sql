-- uses: readings
SELECT name, time_nano, location_name, reading_time, landed_at, pm1_0, pm2_5, pm10_0,
    count(*) OVER (PARTITION BY name, time_nano) AS versions
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY name, time_nano ORDER BY landed_at DESC, pm2_5 DESC, pm10_0 DESC, pm1_0 DESC, location_name DESC
) = 1
