-- uses: daily_aqi_summary
SELECT *, CASE WHEN avg_index <= 100 THEN 'Moderate' WHEN avg_index <= 150 THEN 'Unhealthy for Sensitive Groups'
    ELSE 'Unhealthy' END AS aqi_health_category
FROM (
    SELECT location_name, unnest(['AQI', 'PM2.5', 'PM10', 'NO2', 'O3', 'SO2', 'CO']) AS pollutant, unnest([
        avg_final_aqi, avg_pm25_index, avg_pm10_index, avg_no2_index, avg_ozone_index, avg_so2_index, avg_co_index
    ]) AS avg_index
    FROM daily_aqi_summary
)
WHERE avg_index > 50
