SELECT *,
    if(coalesce(id, '') IN ('', 'NULL', 'null', 'NaN', 'nan'), 'missing_id', 'malformed_id')
        AS reason
FROM raw_transactions
WHERE NOT regexp_full_match(coalesce(id, ''), '[\t-\r\x85\pZ]*[0-9a-fA-F]{40}[\t-\r\x85\pZ]*')
