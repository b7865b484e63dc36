-- Where each location is.
-- uses: readings
SELECT location_name,
    list(location_latitude ORDER BY location_latitude)[(count(*) + 1) // 2] AS latitude,
    list(location_longitude ORDER BY location_longitude)[(count(*) + 1) // 2] AS longitude
FROM readings
WHERE abs(location_latitude) <= 90 AND abs(location_longitude) <= 180
    AND NOT (location_latitude = 0 AND location_longitude = 0)
GROUP BY location_name
