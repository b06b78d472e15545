-- uses: transactions_silver, company_events
WITH days AS (
    SELECT company_id, created_at, count(*) AS n, sum(amount) AS amount
    FROM transactions_silver
    WHERE status = 'paid' AND created_at IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT days.*, if(op = 'd', NULL, sector) AS sector, if(op = 'd', NULL, territory) AS territory
    FROM days LEFT JOIN company_events e
        ON e.company_id = days.company_id AND coalesce(changed_at, '-infinity') < created_at
    QUALIFY row_number() OVER (PARTITION BY days.company_id, created_at ORDER BY step DESC) = 1
)
SELECT date_trunc('month', created_at)::DATE AS month, sector, territory,
    sum(n)::BIGINT AS paid_count, coalesce(sum(amount), 0) AS paid_amount,
    count(DISTINCT company_id) AS company_count
FROM placed
GROUP BY ALL
