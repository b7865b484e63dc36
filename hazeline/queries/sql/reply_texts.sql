-- Each reply of the text model once, with its usable text or null.
SELECT DISTINCT reply_id, location_name, received_at,
    if(json_type(block) = 'VARCHAR', nullif(block ->> '$', ''), NULL) AS text
FROM (
    SELECT *, if(json_valid(body), body, 'null')::JSON -> '$.output.message.content[0].text' AS block FROM model_replies
)
