-- Every raw sensor row, typed. `raw` holds its original text.
SELECT
    object_key,
    make_timestamp(epoch_us(landed_at)) AS landed_at,
    r AS raw,
    try_cast(regexp_extract(time_nano, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS time_nano,
    nullif(location_name, '') AS location_name,
    nullif(name, '') AS name,
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS('itude|measurement'), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
    ) AS DOUBLE), 'inf'), '-inf')
FROM sensor_readings r
