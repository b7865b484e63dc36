-- The operator's objects that an import considers, with their keys in bronze.
SELECT *, 'bronze/sensor/' || object_key[21:] AS dest_key, try_strptime(object_key[21:30], '%d-%m-%Y')::DATE AS day
FROM source_objects
WHERE regexp_matches(object_key, '^sensor/Town Air Net/\d\d-\d\d-\d{4}/') AND object_key NOT LIKE '%/'
    AND day IS NOT NULL
