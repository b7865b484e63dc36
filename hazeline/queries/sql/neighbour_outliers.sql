-- uses: location_hourly_pm, location_neighbours
SELECT own.location_name, own.hour_timestamp, own.pm2_5, count(*) AS neighbours,
    list(other.pm2_5 ORDER BY other.pm2_5)[(count(*) + 1) // 2] AS neighbour_median
FROM location_hourly_pm own
JOIN location_neighbours n ON n.location_name = own.location_name
JOIN location_hourly_pm other ON other.location_name = n.neighbour_name AND other.hour_timestamp = own.hour_timestamp
WHERE other.pm2_5 IS NOT NULL
GROUP BY own.location_name, own.hour_timestamp, own.pm2_5
HAVING neighbours >= 2 AND own.pm2_5 > 35.4 AND own.pm2_5 > 2 * neighbour_median
