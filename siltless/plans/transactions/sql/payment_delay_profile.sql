-- uses: transactions_silver
WITH delays AS (
    SELECT company_id, list((paid_at - created_at)::INT ORDER BY paid_at - created_at) AS days
    FROM transactions_silver
    WHERE created_at IS NOT NULL AND paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT company_id, len(days) AS payment_count,
    len([day FOR day IN days IF day = 0]) AS same_day_count,
    list_avg(days) AS mean_days,
    days[(len(days) + 1) // 2] AS median_days,
    days[(9 * len(days) + 9) // 10] AS p90_days,
    days[-1] AS max_days
FROM delays
