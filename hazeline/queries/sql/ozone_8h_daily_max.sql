-- uses: point_hours
WITH windows AS (
    SELECT latitude, longitude, hour_timestamp - to_hours(age) AS window_start,
        round(sum(round(ozone * 1e6)) / (count(ozone) * 1e4)) / 100 AS mean
    FROM (SELECT *, unnest(range(8)) AS age FROM point_hours)
    GROUP BY ALL
    HAVING count(ozone) >= 6
)
SELECT latitude, longitude, w.window_start::DATE AS date, count(*)::INTEGER AS valid_windows,
    max(mean) AS max_ozone_8h, first(w.window_start ORDER BY mean DESC, w.window_start) AS window_start
FROM windows w
GROUP BY ALL
