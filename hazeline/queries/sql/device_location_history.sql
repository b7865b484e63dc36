-- uses: reading_corrections_merge
WITH moves AS (
    SELECT *, location_name IS DISTINCT FROM lag(location_name) OVER (PARTITION BY name ORDER BY time_nano) AS moved
    FROM reading_corrections_merge
), numbered AS (
    SELECT *, (sum(moved::INTEGER) OVER (PARTITION BY name ORDER BY time_nano))::INTEGER AS stay_no FROM moves
)
SELECT name, stay_no, location_name, min(reading_time) AS valid_from,
    lead(min(reading_time)) OVER (PARTITION BY name ORDER BY stay_no) AS valid_to, count(*) AS readings
FROM numbered
GROUP BY name, stay_no, location_name
