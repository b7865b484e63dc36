-- uses: point_hours
WITH known AS (
    SELECT latitude, longitude, gas, hour_timestamp, value, lead(value) OVER w AS next_value,
        date_diff('hour', hour_timestamp, lead(hour_timestamp) OVER w) AS apart
    FROM point_hours UNPIVOT (value FOR gas IN (carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide))
    WINDOW w AS (PARTITION BY latitude, longitude, gas ORDER BY hour_timestamp)
)
SELECT latitude, longitude, gas, hour_timestamp, value, false AS filled FROM known
UNION ALL
SELECT latitude, longitude, gas, hour_timestamp + to_hours(step), value + (next_value - value) * step / apart, true
FROM (SELECT *, unnest(range(1, apart)) AS step FROM known WHERE apart <= 7)
