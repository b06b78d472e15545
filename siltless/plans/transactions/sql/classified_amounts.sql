-- uses: export_text
SELECT status, paid_at,
    CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN coalesce(try_cast(amount AS DOUBLE), if(amount[1] = '-', -1e308, 1e308))
    END AS number,
    CASE
        WHEN amount IS NULL THEN 'null'
        WHEN number >= 1e9 OR regexp_full_match(amount, '[+-]?(inf|infinity)', 'i') THEN 'outlier'
        WHEN number < 0 THEN 'negative'
        WHEN number IS NULL THEN 'unparsed'
        ELSE 'valid'
    END AS kind
FROM export_text
