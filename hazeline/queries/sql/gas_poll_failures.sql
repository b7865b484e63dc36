-- uses: poll_outcomes
SELECT poll_id, site_id, polled_at, 500 AS status,
    CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status // 100 = 2 THEN 'bad_body' ELSE 'http_error' END
        AS reason,
    http_status, polled_at::DATE AS date
FROM poll_outcomes
WHERE NOT succeeded
