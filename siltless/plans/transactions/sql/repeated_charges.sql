-- uses: transactions_silver
SELECT name, company_id, amount, created_at,
    count(DISTINCT id) AS id_count,
    count(*) AS row_count,
    count(DISTINCT id) FILTER (status = 'paid') AS paid_id_count,
    min(id) AS first_id
FROM transactions_silver
WHERE name IS NOT NULL AND company_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
HAVING id_count > 1
