-- uses: gold_aqi_build
WITH worst AS (
    SELECT *, count(*) OVER (PARTITION BY location_name, hour_timestamp) AS devices
    FROM gold_aqi_build
    WHERE hour_timestamp < '2025-02-03'
    QUALIFY row_number() OVER (PARTITION BY location_name, hour_timestamp ORDER BY final_aqi DESC, name) = 1
)
SELECT n.location_name, n.hour_timestamp, n.devices, n.name, n.final_aqi, n.aqi_health_category, n.dominant_pollutant,
    n.final_aqi - y.final_aqi AS change_24h, n.hour_timestamp < '2025-02-02 16:00:00' AS stale
FROM worst n
LEFT JOIN worst y ON y.location_name = n.location_name AND y.hour_timestamp = n.hour_timestamp - INTERVAL 24 HOURS
QUALIFY n.hour_timestamp = max(n.hour_timestamp) OVER (PARTITION BY n.location_name)
