-- uses: transactions_silver
WITH days AS (
    SELECT name, created_at, coalesce(sum(amount), 0) AS paid_amount, count(*) AS paid_count
    FROM transactions_silver
    WHERE status = 'paid' AND name IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT name,
    row_number() OVER (PARTITION BY name ORDER BY round(paid_amount, 2) DESC, created_at)::INT
        AS day_rank,
    created_at, paid_amount, paid_count
FROM days
QUALIFY day_rank <= 10
