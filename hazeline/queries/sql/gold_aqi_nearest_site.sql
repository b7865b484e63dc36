-- uses: pm_hourly_indices, location_gas_sites, point_hours
SELECT location_name, name, hour_timestamp, site_latitude, site_longitude,
    carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide, list_max(indices) AS final_aqi,
    CASE WHEN final_aqi <= 50 THEN 'Good' WHEN final_aqi <= 100 THEN 'Moderate'
        WHEN final_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' ELSE 'Unhealthy' END AS aqi_health_category,
    ['PM2.5', 'PM10', 'NO2', 'O3', 'SO2', 'CO'][list_position(indices, final_aqi)] AS dominant_pollutant
FROM (
    SELECT *, [
        pm25_index, pm10_index, coalesce(no2_index, 150), coalesce(ozone_index, 201), coalesce(so2_index, 200),
        coalesce(co_index, 150)
    ] AS indices
    FROM pm_hourly_indices
    LEFT JOIN location_gas_sites USING (location_name)
    LEFT JOIN (SELECT *, latitude AS site_latitude, longitude AS site_longitude FROM point_hours)
        USING (site_latitude, site_longitude, hour_timestamp)
)
