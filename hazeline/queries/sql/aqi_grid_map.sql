-- uses: gold_aqi_build, positions
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
    floor(longitude * cells_per_degree)::INTEGER AS cell_x, date,
    count(DISTINCT location_name) AS locations, count(*) AS gold_rows, avg(final_aqi) AS avg_aqi,
    max(final_aqi) AS max_aqi, first(location_name ORDER BY final_aqi DESC, location_name) AS worst_location
FROM gold_aqi_build JOIN (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM positions) USING (location_name)
GROUP BY ALL
