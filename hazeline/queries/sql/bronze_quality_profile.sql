-- uses: typed_rows
WITH cells AS (
    SELECT landed_at::DATE AS landed_date, column_name, to_json(raw) ->> column_name AS text, number
    FROM (
        SELECT landed_at, raw, COLUMNS('time_nano|itude|measurement')::DOUBLE,
            NULL::DOUBLE AS location_name, NULL::DOUBLE AS name
        FROM typed_rows
    ) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (landed_at, raw))))
)
SELECT landed_date, column_name, count(*) AS row_count,
    count(*) FILTER (coalesce(text, '') = '') AS missing,
    count(*) FILTER (text != '' AND number IS NULL AND column_name NOT LIKE '%name') AS malformed,
    min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY ALL
