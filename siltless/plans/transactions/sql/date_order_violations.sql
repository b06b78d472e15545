-- uses: transactions_silver, transactions_bronze
SELECT count(*) AS checked_rows,
    count(*) FILTER (paid_at < created_at) AS violations,
    (SELECT count(*) FROM transactions_bronze WHERE paid_at < created_at) AS source_violations
FROM transactions_silver
WHERE created_at IS NOT NULL AND paid_at IS NOT NULL
