-- One observation per polled point and hour.
-- uses: scored_observations
SELECT * FROM scored_observations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY precedence = min(precedence) OVER (PARTITION BY latitude, longitude, hour_timestamp)
