-- uses: gold_aqi_build
SELECT location_name, name, hour_timestamp, final_aqi, aqi_health_category, dominant_pollutant
FROM gold_aqi_build
ORDER BY hour_timestamp DESC, location_name, name
LIMIT 1
