-- Every poll, whether it succeeded, and the fields of its answer.
WITH parsed AS (
    SELECT poll_id, site_id, http_status, make_timestamp(epoch_us(polled_at)) AS polled_at,
        if(json_valid(body), body, 'null')::JSON AS document
    FROM gas_responses
), fields AS (
    SELECT *, document -> 'latitude' AS latitude, document -> 'longitude' AS longitude,
        document -> '$.current.carbon_monoxide' AS carbon_monoxide,
        document -> '$.current.nitrogen_dioxide' AS nitrogen_dioxide,
        document -> '$.current.sulphur_dioxide' AS sulphur_dioxide,
        document -> '$.current.ozone' AS ozone
    FROM parsed
)
SELECT poll_id, site_id, http_status, polled_at,
    coalesce(http_status BETWEEN 200 AND 299, false) AND json_type(document) = 'OBJECT'
        AND coalesce(json_type(document, '$.current'), 'OBJECT') = 'OBJECT' AS succeeded,
    'bronze/gas/' || site_id || strftime(polled_at, '/%d-%m-%Y/weather_%H-%M.json') AS object_key,
    if(json_type(document, '$.current.time') = 'VARCHAR', document ->> '$.current.time', NULL) AS time,
    try_cast(COLUMNS('itude|oxide|ozone')::VARCHAR AS DOUBLE)
FROM fields
