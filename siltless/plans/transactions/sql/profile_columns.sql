-- uses: export_text
WITH cells AS (FROM export_text UNPIVOT (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, row_count, row_count - filled AS null_count,
    (row_count - filled) / nullif(row_count, 0) AS null_share, distinct_count
FROM (
    SELECT column_name, (SELECT count(*) FROM raw_transactions) AS row_count,
        count(value) AS filled, count(DISTINCT value) AS distinct_count
    FROM (SELECT column_name FROM (DESCRIBE raw_transactions)) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
