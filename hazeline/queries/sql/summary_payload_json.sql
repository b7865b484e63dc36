-- uses: aqi_summary_backfill
SELECT location_name, count(*) AS records, to_json(list(exported ORDER BY start_date))::VARCHAR AS payload
FROM (
    SELECT location_name, printf('%.2f', avg_final_aqi) AS avg_final_aqi, dominant_pollutant,
        COLUMNS('_date')::VARCHAR, COLUMNS('_index')::DECIMAL(20, 2)::VARCHAR
    FROM aqi_summary_backfill
) exported
GROUP BY location_name
