-- uses: csv_text_records
SELECT object_key, record_no, time_nano, COLUMNS('itude'), location_name, name, COLUMNS('measurement')
FROM (
    SELECT object_key, record_no,
        try_cast(regexp_extract(time_nano, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS time_nano,
        nullif(COLUMNS('name'), ''),
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS('itude|measurement'), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
        ) AS DOUBLE), 'inf'), '-inf')
    FROM csv_text_records
    WHERE store = 'source'
)
