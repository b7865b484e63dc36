WITH arguments AS (
    SELECT DISTINCT request_id,
        if(action_group IS NULL, db_name, list_filter(params, lambda p: p.name = 'database')[-1].value) AS arg_database,
        if(action_group IS NULL, table_name, list_filter(params, lambda p: p.name = 'table')[-1].value) AS arg_table,
        if(action_group IS NULL, query_text, list_filter(params, lambda p: p.name = 'query')[-1].value) AS arg_query
    FROM sql_requests
), trimmed AS (
    SELECT request_id, nullif(trim(COLUMNS('arg_'), E' \t\r\n'), '') FROM arguments
), statements AS (
    SELECT *, if(arg_database IS NULL, NULL, replace(arg_query, '{table}', arg_table)) AS statement,
        regexp_replace(statement, '(?s)--[^\n]*|/\*.*?\*/|''[^'']*''|"[^"]*"|`[^`]*`', ' ', 'g') AS code,
        list_transform(regexp_extract_all(code, '\w+'), lambda word: upper(word)) AS words
    FROM trimmed
)
SELECT request_id,
    CASE
        WHEN arg_database IS NULL THEN 'missing_database'
        WHEN arg_table IS NULL THEN 'missing_table'
        WHEN arg_query IS NULL THEN 'missing_query'
        WHEN words[1] IN ('SELECT', 'WITH') AND NOT regexp_matches(code, '/\*|[''"`]|;\s*\S') AND NOT list_has_any(
            words, ['INSERT', 'UPDATE', 'DELETE', 'MERGE', 'DROP', 'ALTER', 'CREATE', 'TRUNCATE']
        ) THEN 'accepted'
        ELSE 'refused'
    END AS status,
    statement
FROM statements
