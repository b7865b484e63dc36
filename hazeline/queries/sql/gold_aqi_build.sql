-- uses: pm_hourly_indices, gas_hourly_indices
SELECT *,
    greatest(pm25_index, pm10_index, no2_index, so2_index, ozone_index, co_index) AS final_aqi,
    CASE WHEN final_aqi <= 50 THEN 'Good' WHEN final_aqi <= 100 THEN 'Moderate'
        WHEN final_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' ELSE 'Unhealthy' END AS aqi_health_category,
    CASE final_aqi WHEN pm25_index THEN 'PM2.5' WHEN pm10_index THEN 'PM10' WHEN no2_index THEN 'NO2'
        WHEN ozone_index THEN 'O3' WHEN so2_index THEN 'SO2' WHEN co_index THEN 'CO' END AS dominant_pollutant,
    hour_timestamp::DATE AS date
FROM (
    SELECT location_name, name, hour_timestamp, avg_pm1_0, avg_pm2_5, avg_pm10_0,
        carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide, pm25_index, pm10_index,
        coalesce(no2_index, 150) AS no2_index, coalesce(so2_index, 200) AS so2_index,
        coalesce(ozone_index, 201) AS ozone_index, coalesce(co_index, 150) AS co_index
    FROM pm_hourly_indices LEFT JOIN gas_hourly_indices USING (hour_timestamp)
)
