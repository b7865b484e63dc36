-- uses: positions
SELECT a.location_name, b.location_name AS neighbour_name, a.latitude, a.longitude,
    2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS distance_km
FROM positions a JOIN positions b ON a.location_name != b.location_name
WHERE distance_km <= 2
