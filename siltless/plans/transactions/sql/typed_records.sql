-- uses: text_records, parsed_dates
SELECT r.* EXCLUDE (amount, created_at, paid_at),
    CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS amount,
    created.day AS created_at,
    paid.day AS paid_at
FROM text_records r
LEFT JOIN parsed_dates created ON created.text = r.created_at
LEFT JOIN parsed_dates paid ON paid.text = r.paid_at
