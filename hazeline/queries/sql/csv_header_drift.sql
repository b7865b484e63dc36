-- uses: csv_lines
WITH files AS (
    SELECT arg_min(fields, line_no) AS names, max(line_no) AS records, any_value(written_at) AS modified_at, [
        'time_nano', 'location_latitude', 'location_longitude', 'location_name', 'name',
        'pms7003Measurement_pm10Atmo', 'pms7003Measurement_pm25Atmo', 'pms7003Measurement_pm100Atmo',
        'bmp280Measurement_temperature', 'bmp280Measurement_pressure', 'dht11Measurement_humidity'
    ] AS expected
    FROM csv_lines
    WHERE store = 'source'
    GROUP BY object_key
)
SELECT array_to_string(names, '|') AS header, count(*) AS files, sum(records)::BIGINT AS records,
    coalesce(array_to_string(list_filter(expected, lambda n: n NOT IN names), '|'), '') AS missing_columns,
    coalesce(array_to_string(list_filter(names, lambda n: n NOT IN expected), '|'), '') AS extra_columns,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM files
GROUP BY names, expected
