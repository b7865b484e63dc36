-- uses: gold_aqi_build
SELECT *,
    greatest(pm25_index, pm10_index, no2_index, so2_index, ozone_index, co_index) AS final_aqi,
    CASE WHEN final_aqi <= 50 THEN 'Good' WHEN final_aqi <= 100 THEN 'Moderate'
        WHEN final_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN final_aqi > 150 THEN 'Unhealthy'
    END AS aqi_health_category,
    CASE final_aqi WHEN pm25_index THEN 'PM2.5' WHEN pm10_index THEN 'PM10' WHEN no2_index THEN 'NO2'
        WHEN ozone_index THEN 'O3' WHEN so2_index THEN 'SO2' WHEN co_index THEN 'CO' END AS dominant_pollutant,
    hour_timestamp::DATE AS date
FROM (
    SELECT * EXCLUDE (final_aqi, aqi_health_category, dominant_pollutant, date) REPLACE (
        if(avg_pm2_5 IS NULL, NULL, pm25_index) AS pm25_index,
        if(avg_pm10_0 IS NULL, NULL, pm10_index) AS pm10_index,
        if(nitrogen_dioxide IS NULL, NULL, no2_index) AS no2_index,
        if(sulphur_dioxide IS NULL, NULL, so2_index) AS so2_index,
        if(ozone IS NULL, NULL, ozone_index) AS ozone_index,
        if(carbon_monoxide IS NULL, NULL, co_index) AS co_index
    )
    FROM gold_aqi_build
)
