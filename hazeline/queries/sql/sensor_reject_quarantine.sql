-- uses: typed_rows
SELECT object_key, landed_at, raw.time_nano, raw.location_latitude, raw.location_longitude, raw.location_name,
    raw.name,
    concat_ws(',',
        if(t.time_nano IS NULL, 'time_nano:' || if(raw.time_nano != '', 'malformed', 'missing'), NULL),
        if(t.location_latitude IS NULL,
            'location_latitude:' || if(raw.location_latitude != '', 'malformed', 'missing'), NULL),
        if(t.location_longitude IS NULL,
            'location_longitude:' || if(raw.location_longitude != '', 'malformed', 'missing'), NULL),
        if(t.location_name IS NULL, 'location_name:missing', NULL),
        if(t.name IS NULL, 'name:missing', NULL)
    ) AS reasons
FROM typed_rows t
WHERE reasons != ''
