-- uses: gold_aqi_build
SELECT ['location_date', 'location', 'date', 'all'][grouping(location_name, date) + 1] AS level, location_name, date,
    count(*) AS gold_rows, count(DISTINCT name) AS devices, avg(final_aqi) AS avg_aqi, max(final_aqi) AS max_aqi,
    count(*) FILTER (aqi_health_category = 'Good') AS good,
    count(*) FILTER (aqi_health_category = 'Moderate') AS moderate,
    count(*) FILTER (aqi_health_category = 'Unhealthy for Sensitive Groups') AS sensitive,
    count(*) FILTER (aqi_health_category = 'Unhealthy') AS unhealthy
FROM gold_aqi_build
GROUP BY CUBE (location_name, date)
HAVING count(*) > 0
