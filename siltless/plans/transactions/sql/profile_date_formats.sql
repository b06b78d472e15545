-- uses: export_text, parsed_dates
WITH cells AS (
    SELECT 'created_at' AS column_name, created_at AS text FROM export_text
    UNION ALL
    SELECT 'paid_at', paid_at FROM export_text
)
SELECT column_name,
    coalesce(parsed.date_format, if(text IS NULL, 'missing', 'unparsed')) AS date_format,
    count(*) AS row_count, min(day) AS min_date, max(day) AS max_date
FROM cells LEFT JOIN parsed_dates parsed USING (text)
GROUP BY 1, 2
