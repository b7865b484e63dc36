-- uses: location_hourly_pm, gas_hourly_indices
SELECT location_name, gas, lag_hours, count(*) AS pairs,
    if(count(DISTINCT pm2_5) > 1 AND count(DISTINCT value) > 1, corr(pm2_5, value), NULL) AS correlation
FROM location_hourly_pm p
JOIN (
    SELECT *, unnest([0, 1, 3, 6]) AS lag_hours
    FROM gas_hourly_indices UNPIVOT (value FOR gas IN (carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide))
) g ON p.hour_timestamp = g.hour_timestamp + to_hours(lag_hours)
WHERE pm2_5 IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 12
