-- uses: gold_aqi_build
SELECT location_name, dominant_pollutant, count(*) AS occurrence_count,
    count(*) / sum(count(*)) OVER (PARTITION BY location_name) AS share,
    row_number() OVER (PARTITION BY location_name ORDER BY count(*) DESC, dominant_pollutant) = 1 AS is_top
FROM gold_aqi_build
GROUP BY location_name, dominant_pollutant
