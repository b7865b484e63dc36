-- uses: index_groups
SELECT date, location_name, round(sum(final_aqi) * 100 / count(*)) / 100 AS avg_final_aqi,
    first(dominant_pollutant ORDER BY devices DESC, hour_timestamp DESC, dominant_pollutant) AS dominant_pollutant,
    min(hour_timestamp) AS start_date, max(hour_timestamp) AS end_date,
    round(sum(COLUMNS('.*_index')) * 100 / count(*)) / 100 AS "avg_\0"
FROM index_groups
GROUP BY date, location_name
