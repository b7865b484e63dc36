-- uses: valid_days
SELECT location_name, count(DISTINCT date) + 1 AS days, median(slope) AS slope_per_day,
    count(*) FILTER (slope > 0) AS rising_pairs, count(*) FILTER (slope < 0) AS falling_pairs
FROM (
    SELECT location_name, a.date, (b.cents - a.cents) / (b.date - a.date) / 100 AS slope
    FROM valid_days a JOIN valid_days b USING (location_name, pollutant)
    WHERE pollutant = 'PM2.5' AND a.date < b.date
)
GROUP BY location_name
