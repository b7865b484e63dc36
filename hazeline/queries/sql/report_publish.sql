-- uses: reply_texts
SELECT location_name,
    first(reply_id ORDER BY received_at DESC, reply_id DESC) FILTER (text IS NOT NULL) AS reply_id,
    first(text ORDER BY received_at DESC, reply_id DESC) FILTER (text IS NOT NULL) AS text,
    count(*) - count(text) AS rejected
FROM reply_texts
WHERE location_name IS NOT NULL
GROUP BY location_name
