-- uses: text_records
-- Every date text that spells an existing day.
WITH texts AS (
    SELECT created_at AS text FROM text_records UNION SELECT paid_at FROM text_records
),
spelled AS (
    SELECT text,
        CASE
            WHEN regexp_full_match(text, '\d{8}') THEN 'compact'
            WHEN regexp_full_match(text, '\d{4}-\d{1,2}-\d{1,2}') THEN 'dashed'
            WHEN regexp_full_match(text, '\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}')
                THEN 'with_time'
        END AS date_format,
        try_cast(
            if(date_format = 'compact', [text[1:4], text[5:6], text[7:8]],
                regexp_extract_all(text, '\d+'))
            AS INT[]
        ) || [0, 0, 0] AS n
    FROM texts
)
SELECT text, date_format, try(make_date(n[1], n[2], n[3])) AS day
FROM spelled
WHERE date_format IS NOT NULL AND n[1] > 0 AND n[4] < 24 AND n[5] < 60 AND n[6] < 60
    AND day IS NOT NULL
