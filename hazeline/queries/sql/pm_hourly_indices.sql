-- uses: device_hours, standard_bands
SELECT h.*,
    coalesce(round(a.slope * (avg_pm2_5 - a.c_lo) + a.i_lo), 200) AS pm25_index,
    coalesce(round(b.slope * (avg_pm10_0 - b.c_lo) + b.i_lo), 200) AS pm10_index
FROM device_hours h
LEFT JOIN standard_bands a ON a.pollutant = 'PM2.5' AND avg_pm2_5 > a.above AND avg_pm2_5 <= a.c_hi
LEFT JOIN standard_bands b ON b.pollutant = 'PM10' AND avg_pm10_0 > b.above AND avg_pm10_0 <= b.c_hi
