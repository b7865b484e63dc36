-- uses: poll_outcomes
SELECT object_key, replace(strftime(polled_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ingested_at,
    latitude, longitude, time, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone
FROM poll_outcomes
WHERE succeeded
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY polled_at DESC, poll_id DESC) = 1
