-- uses: reading_corrections_merge
SELECT name, time_nano, pm2_5, local_median,
    list_sort(list_transform(around, lambda v: abs(v - local_median)))[4] AS local_spread
FROM (
    SELECT *, list_sort(around)[4] AS local_median
    FROM (
        SELECT *,
            list(pm2_5) OVER (PARTITION BY name ORDER BY time_nano ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS around
        FROM reading_corrections_merge
        WHERE pm2_5 IS NOT NULL
    )
)
WHERE len(around) = 7 AND abs(pm2_5 - local_median) > greatest(10, 5 * local_spread)
