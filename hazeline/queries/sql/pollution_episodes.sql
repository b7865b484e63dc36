-- uses: gold_aqi_skip_missing
SELECT location_name, min(hour_timestamp) AS start_hour, max(hour_timestamp) AS end_hour,
    count(DISTINCT hour_timestamp) AS hours, max(final_aqi) AS peak_aqi,
    first(hour_timestamp ORDER BY final_aqi DESC, hour_timestamp, name) AS peak_hour,
    first(dominant_pollutant ORDER BY final_aqi DESC, hour_timestamp, name) AS peak_pollutant
FROM (
    SELECT *,
        epoch(hour_timestamp) / 3600 - dense_rank() OVER (PARTITION BY location_name ORDER BY hour_timestamp) AS spell
    FROM gold_aqi_skip_missing
    WHERE final_aqi > 100
)
GROUP BY location_name, spell
HAVING hours >= 3
