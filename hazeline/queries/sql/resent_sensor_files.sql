WITH files AS (
    SELECT object_key, make_timestamp(epoch_us(min(landed_at))) AS landed_at, count(*) AS lines,
        list_sort(list(list_value(*COLUMNS(* EXCLUDE (object_key, landed_at))))) AS content
    FROM sensor_readings
    GROUP BY object_key
)
SELECT object_key, landed_at, lines,
    first_value(object_key) OVER (PARTITION BY content ORDER BY landed_at, object_key) AS original_key
FROM files
QUALIFY object_key != original_key
