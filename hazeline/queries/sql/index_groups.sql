-- The gold rows of a location and hour that agree on every index, and how many they are.
-- uses: gold_aqi_build
SELECT date, location_name, hour_timestamp, dominant_pollutant, final_aqi, COLUMNS('_index'), count(*) AS devices
FROM gold_aqi_build
GROUP BY ALL
