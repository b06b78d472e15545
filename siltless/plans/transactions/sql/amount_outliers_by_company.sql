-- uses: transactions_silver
WITH limits AS (
    SELECT company_id,
        list(amount ORDER BY amount)[(99 * count(*) + 99) // 100] AS company_p99,
        count(*) AS company_rows
    FROM transactions_silver
    WHERE amount IS NOT NULL
    GROUP BY company_id
)
SELECT id, company_id, amount, status, company_p99, company_rows
FROM transactions_silver JOIN limits USING (company_id)
WHERE amount > company_p99
