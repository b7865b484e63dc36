-- uses: poll_outcomes
SELECT site_id, polled_at::DATE AS date, count(*) AS polls,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status NOT BETWEEN 200 AND 299) AS http_errors,
    count(*) FILTER (http_status BETWEEN 200 AND 299 AND NOT succeeded) AS bad_bodies,
    count(*) FILTER (
        succeeded AND (time IS NULL OR list_count([carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide]) < 4)
    ) AS incomplete,
    max(polled_at) FILTER (succeeded) AS last_success
FROM poll_outcomes
GROUP BY ALL
