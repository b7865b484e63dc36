-- The unquoted fields of every non-empty line of the CSV files in both stores. Line 0 is the header.
SELECT store, object_key, written_at, line_no,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (
        SELECT store, object_key, make_timestamp(epoch_us(written_at)) AS written_at, list_filter(
            regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'), lambda line: line != ''
        ) AS lines
        FROM (
            SELECT 'source' AS store, object_key, modified_at AS written_at, body FROM source_objects
            UNION ALL
            SELECT 'landed', object_key, landed_at, body FROM landed_objects
        )
        WHERE object_key LIKE '%.csv'
    )
)
