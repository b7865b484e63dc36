-- uses: gas_hourly_indices
WITH hours AS (
    SELECT *
    FROM range(TIMESTAMP '2025-01-20', TIMESTAMP '2025-02-03', INTERVAL 1 HOUR) calendar (hour_timestamp)
    LEFT JOIN gas_hourly_indices USING (hour_timestamp)
), counted AS (
    SELECT gas, hour_timestamp, value, count(value) OVER (PARTITION BY gas ORDER BY hour_timestamp) AS known_so_far
    FROM hours UNPIVOT INCLUDE NULLS (value FOR gas IN (carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide))
)
SELECT gas, min(hour_timestamp) AS start_hour, max(hour_timestamp) AS end_hour, count(*) AS hours
FROM counted
WHERE value IS NULL
GROUP BY gas, known_so_far
