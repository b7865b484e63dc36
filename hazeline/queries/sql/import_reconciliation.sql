-- uses: eligible_objects
SELECT coalesce(s.dest_key, l.object_key) AS dest_key,
    CASE
        WHEN s.body = l.body THEN 'same'
        WHEN s.body != l.body THEN 'changed'
        WHEN s.body IS NULL THEN 'orphan'
        WHEN epoch_us(s.modified_at) >= epoch_us(s.day + 1) THEN 'stranded'
        ELSE 'missing'
    END AS state,
    strlen(s.body) AS source_bytes, strlen(l.body) AS landed_bytes
FROM eligible_objects s FULL JOIN landed_objects l ON s.dest_key = l.object_key
