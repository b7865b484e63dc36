-- uses: gold_aqi_build
SELECT location_name, round(sum(final_aqi) * 100 / count(*)) / 100 AS avg_final_aqi,
    first(dominant_pollutant ORDER BY occurrences DESC, dominant_pollutant) AS dominant_pollutant,
    min(hour_timestamp) AS start_date, max(hour_timestamp) AS end_date,
    round(sum(COLUMNS('.*_index')) * 100 / count(*)) / 100 AS "avg_\0",
    max(occurrences) AS occurrence_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY location_name, dominant_pollutant) AS occurrences
    FROM gold_aqi_build
    WHERE hour_timestamp >= '2025-02-02'
)
GROUP BY location_name
