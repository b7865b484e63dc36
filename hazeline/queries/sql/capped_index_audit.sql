-- uses: gold_aqi_build, gold_aqi_skip_missing
SELECT location_name, g.date, count(*) AS gold_rows,
    count(*) FILTER (g.avg_pm2_5 IS NULL OR g.avg_pm10_0 IS NULL) AS missing_pm,
    count(*) FILTER (list_count([g.carbon_monoxide, g.nitrogen_dioxide, g.ozone, g.sulphur_dioxide]) < 4)
        AS missing_gas,
    count(*) FILTER (s.final_aqi IS NULL OR s.final_aqi < g.final_aqi) AS inflated,
    count(*) FILTER (s.aqi_health_category IS DISTINCT FROM g.aqi_health_category) AS category_changed
FROM gold_aqi_build g JOIN gold_aqi_skip_missing s USING (location_name, name, hour_timestamp)
GROUP BY ALL
