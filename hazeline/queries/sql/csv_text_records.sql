-- The records of the CSV files, with the sensor columns picked by each file's header.
-- uses: csv_lines
SELECT store, object_key, r.written_at, r.line_no::INTEGER AS record_no,
    r.fields[list_position(h.fields, 'time_nano')] AS time_nano,
    r.fields[list_position(h.fields, 'location_latitude')] AS location_latitude,
    r.fields[list_position(h.fields, 'location_longitude')] AS location_longitude,
    r.fields[list_position(h.fields, 'location_name')] AS location_name,
    r.fields[list_position(h.fields, 'name')] AS name,
    r.fields[list_position(h.fields, 'pms7003Measurement_pm10Atmo')] AS pms7003measurement_pm10atmo,
    r.fields[list_position(h.fields, 'pms7003Measurement_pm25Atmo')] AS pms7003measurement_pm25atmo,
    r.fields[list_position(h.fields, 'pms7003Measurement_pm100Atmo')] AS pms7003measurement_pm100atmo,
    r.fields[list_position(h.fields, 'bmp280Measurement_temperature')] AS bmp280measurement_temperature,
    r.fields[list_position(h.fields, 'bmp280Measurement_pressure')] AS bmp280measurement_pressure,
    r.fields[list_position(h.fields, 'dht11Measurement_humidity')] AS dht11measurement_humidity
FROM csv_lines r JOIN csv_lines h USING (store, object_key)
WHERE h.line_no = 0 AND r.line_no > 0
