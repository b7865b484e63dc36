-- uses: positions, observations
SELECT location_name, b.latitude AS site_latitude, b.longitude AS site_longitude,
    round(2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))))::BIGINT AS site_metres
FROM positions a, (
    SELECT DISTINCT latitude, longitude
    FROM observations
    WHERE "timestamp" IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
) b
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY site_metres, site_latitude, site_longitude) = 1
