-- The sensor rows that silver keeps, with short names for the measurements.
-- uses: typed_rows
SELECT
    * EXCLUDE (raw),
    pms7003measurement_pm10atmo AS pm1_0,
    pms7003measurement_pm25atmo AS pm2_5,
    pms7003measurement_pm100atmo AS pm10_0,
    make_timestamp(time_nano // 1000) AS reading_time,
    reading_time::DATE AS date
FROM typed_rows
WHERE time_nano IS NOT NULL AND location_latitude IS NOT NULL AND location_longitude IS NOT NULL
    AND location_name IS NOT NULL AND name IS NOT NULL
