-- uses: classified_amounts
SELECT status, count(*) AS row_count,
    count(*) FILTER (kind = 'outlier') AS outlier_rows,
    count(*) - count(paid_at) AS null_paid_at_rows
FROM classified_amounts
GROUP BY ALL
