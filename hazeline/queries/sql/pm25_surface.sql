-- Up to 85 degrees, two kilometres are fewer than 16 nodes of longitude.
-- uses: location_hourly_pm, positions
WITH reach AS (
    SELECT location_name, round(latitude * 64)::INTEGER + dy::INTEGER AS node_y,
        (round(longitude * 64)::INTEGER + dx::INTEGER + 34560) % 23040 - 11520 AS node_x,
        2 * 6371 * asin(sqrt(abs(sin(radians(node_y / 64 - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(node_y / 64)) * sin(radians(node_x / 64 - longitude) / 2) ^ 2
        ))) AS km
    FROM positions, range(-3, 4) y (dy), range(-16, 17) x (dx)
), daily AS (
    SELECT location_name, hour_timestamp::DATE AS date, avg(pm2_5) AS value
    FROM location_hourly_pm
    WHERE pm2_5 IS NOT NULL
    GROUP BY ALL
)
SELECT node_y, node_x, date, count(*) AS sources,
    sum(value / greatest(km, 0.1) ^ 2) / sum(1 / greatest(km, 0.1) ^ 2) AS pm2_5
FROM reach JOIN daily USING (location_name)
WHERE km <= 2 AND abs(node_y) <= 85 * 64
GROUP BY ALL
