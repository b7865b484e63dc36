-- uses: valid_days
WITH judged AS (
    SELECT *, cents > if(pollutant = 'PM2.5', 3540, 15400) AS exceeds FROM valid_days
), streaks AS (
    SELECT *,
        date - (row_number() OVER (PARTITION BY location_name, pollutant, exceeds ORDER BY date))::INTEGER AS streak
    FROM judged
)
SELECT location_name, pollutant, count(*) AS valid_days, count(*) FILTER (exceeds) AS exceedance_days,
    max(if(exceeds, days, 0)) AS longest_streak, max(cents) / 100 AS worst_value,
    first(date ORDER BY cents DESC, date) AS worst_date
FROM (SELECT *, count(*) OVER (PARTITION BY location_name, pollutant, exceeds, streak) AS days FROM streaks)
GROUP BY ALL
