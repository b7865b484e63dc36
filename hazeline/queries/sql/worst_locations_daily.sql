-- uses: aqi_summary_backfill
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY date ORDER BY avg_final_aqi DESC, location_name))::INTEGER AS place
    FROM aqi_summary_backfill
)
SELECT n.date, n.place, n.location_name, n.avg_final_aqi, n.dominant_pollutant, y.place AS previous_place
FROM ranked n LEFT JOIN ranked y ON y.location_name = n.location_name AND y.date = n.date - 1
WHERE n.place <= 10
