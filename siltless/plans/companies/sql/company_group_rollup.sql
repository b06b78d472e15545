-- uses: transactions_silver
WITH RECURSIVE owned AS (
    SELECT company_id, company_id AS root_company_id, 0 AS depth
    FROM companies c ANTI JOIN companies parent ON parent.company_id = c.parent_company_id
    UNION ALL
    SELECT c.company_id, root_company_id, depth + 1
    FROM companies c JOIN owned ON owned.company_id = c.parent_company_id
),
paid AS (
    SELECT company_id, sum(amount) AS amount
    FROM transactions_silver
    WHERE status = 'paid'
    GROUP BY ALL
)
SELECT company_id, root_company_id, depth, coalesce(amount, 0) AS paid_amount,
    if(depth IS NULL, NULL, count(*) OVER owner) AS group_size,
    if(depth IS NULL, NULL, sum(coalesce(amount, 0)) OVER owner) AS group_paid_amount
FROM companies LEFT JOIN owned USING (company_id) LEFT JOIN paid USING (company_id)
WINDOW owner AS (PARTITION BY root_company_id)
