-- Every gas snapshot, typed.
SELECT
    make_timestamp(epoch_us(landed_at)) AS landed_at,
    nullif(nullif(nullif(COLUMNS('itude|oxide|ozone'), 'inf'), '-inf'), 'nan'),
    CASE WHEN regexp_full_match(time, '\d{4}-\d\d-\d\dT\d\d:\d\d') THEN try_strptime(time, '%Y-%m-%dT%H:%M') END
        AS "timestamp",
    "timestamp"::DATE AS date
FROM gas_snapshots
