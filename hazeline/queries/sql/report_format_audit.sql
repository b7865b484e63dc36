-- uses: reply_texts
SELECT reply_id, text IS NOT NULL AS usable,
    text LIKE replace(
        'TIME PERIOD~~%~~~WARNINGS~~%~~~AIR QUALITY SUMMARY~~%~~~HEALTH TIPS & RECOMMENDATIONS~~%', '~', chr(10)
    ) AS sections_ok,
    regexp_matches(text, '(?i)\[insert|<location>|yyyy-mm-dd') AS has_placeholder,
    contains(text, '```') AS has_code_block,
    if(text IS NULL, NULL, coalesce(contains(text, location_name), false)) AS names_location
FROM reply_texts
